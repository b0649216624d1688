"""Place documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own. The shards take
turns claiming their next free slot until the table is full, so all get nearly the same
number of slots, and adding or removing a shard moves little more than its own share. The
table has a fixed size, is broadcast, and gives a document its shard in one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots of the lookup table: a prime, at least a hundred times the number of shards.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot. ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) >= size:
        raise ValueError("shard names must be distinct, at least one, and fewer than slots")
    preferences = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        start, step = int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:]) % (size - 1) + 1
        preferences.append([start, step])
    table, free = [-1] * size, size
    while free:
        for shard, preference in enumerate(preferences):
            slot, step = preference
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot], preference[0] = shard, (slot + step) % size
            free -= 1
            if not free:
                break
    return table


def shard_documents(
    docs: DataFrame, shards: list[str], id_col: str = "doc_id", text_col: str = "text", size: int = TABLE_SIZE
) -> DataFrame:
    """Append ``shard``, the name of the shard that holds the document.

    The id alone decides, so a document stays where it is when its text changes, and rows
    that repeat an id stay together. Rows with a null id are placed by their text. An
    existing ``shard`` column is replaced.
    """
    slots = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))], "slot bigint, shard string"
    )
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text_col))
    return (
        docs.drop("shard")
        .withColumn("__slot", F.pmod(key, F.lit(size)))
        .join(F.broadcast(slots.withColumnRenamed("slot", "__slot")), "__slot")
        .drop("__slot")
    )
