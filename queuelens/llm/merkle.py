"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows become leaves, ordered by id within their group (for example a source). Every three
consecutive nodes are hashed into a parent, level by level, until a group has one node; the
groups' nodes form one more tree in the same way. When a parent is hashed, a copy of the hash
state is retained before each child goes in. Checking a row then resumes the state of its
slot with the row's present digest and the siblings to the right of it only; what lies to the
left has been hashed already.

A group of any size is cut into blocks of 3^8 neighbouring nodes. Each block is built by one
task, and the blocks' tops are the nodes of the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.tables import written

CHILDREN = 3
BLOCK_LEVELS = 8
BLOCK = CHILDREN**BLOCK_LEVELS

PROOF = "array<struct<left:string,right:string>>"
NODE = "tree string, place bigint, total bigint, digest string"
FOLLOWED = f"id bigint, tree string, place bigint, digest string, proof {PROOF}, subroot string, root string, folded_root string"
# Rows handed over at a time.
BATCH_ROWS = 5_000


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value with its byte length before it, so that no two rows read the same; null is ``-``."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def with_places(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Append ``place``, the position of a row within its ``tree``, and ``total``, the tree's number of rows.

    Rows are sorted over all tasks by range. Their number in each task then gives the offset
    of the next one, so no task needs a whole tree.
    """
    by = [F.col("tree").asc_nulls_first(), *order]
    spots = written(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("spot", F.monotonically_increasing_id()), "sorted-nodes"
    )
    task = F.shiftright("spot", 33)
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task and tree in it.
    starts = (
        spots.groupBy(F.col("tree").alias("of"), task.alias("task"))
        .agg(F.min("spot").alias("first"), F.count("*").alias("n"))
        .withColumnRenamed("of", "tree")
        .select(F.col("tree").alias("of"), "task", (F.col("first") - before).alias("start"), F.sum("n").over(tree).alias("total"))
    )
    placed = spots.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task")))
    return placed.withColumn("place", F.col("spot") - F.col("start")).drop("of", "task", "start", "spot")


def by_block(nodes: DataFrame) -> DataFrame:
    """Rows of one block next to each other, in order."""
    blocks = nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return blocks.select("tree", "block", *(c for c in nodes.columns if c not in ("tree", "block")))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, int, list[tuple]]]:
    """The rows of each block, without its name."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (tree, block), run in groupby(rows, key=lambda row: row[:2]):
        yield tree, block, [row[2:] for row in run]


def levels(total: int) -> int:
    """Levels above ``total`` nodes."""
    n = 0
    while total > 1:
        total, n = -(-total // CHILDREN), n + 1
    return n


def parents(nodes: list[bytes]) -> tuple[list[bytes], list]:
    """The next level, and for each node a copy of its parent's hash state before the node went in."""
    above, states = [], []
    for i in range(0, len(nodes), CHILDREN):
        state = sha256()
        for child in nodes[i : i + CHILDREN]:
            states.append(state.copy())
            state.update(child)
        above.append(state.hexdigest().encode())
    return above, states


def block_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (place, total, digest) nodes to the one node above each."""
    found = []
    for tree, block, rows in blocks(batches):
        total, nodes = rows[0][1], [digest.encode() for _, _, digest in rows]
        for _ in range(min(BLOCK_LEVELS, levels(total))):
            nodes, _ = parents(nodes)
        found.append((tree, block, -(-total // BLOCK), nodes[0].decode()))
        if len(found) == BATCH_ROWS:
            yield node_batch(found)
            found = []
    yield node_batch(found)


def node_batch(nodes: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    columns = zip(*nodes) if nodes else ([] for _ in kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["tree", "place", "total", "digest"])


class Followed:
    """Finished rows on their way out. Proofs are kept flat, level after level."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.ends, self.left, self.right = [0], [], []

    def add(self, row: tuple, steps: list[tuple[bytes, bytes]]) -> None:
        self.rows.append(row)
        self.left.extend(left for left, _ in steps)
        self.right.extend(right for _, right in steps)
        self.ends.append(len(self.left))

    def batch(self) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4)
        columns = [pa.array(c, k) for c, k in zip(zip(*self.rows) if self.rows else ([] for _ in kinds), kinds)]
        texts = [pa.array(c, pa.binary()).cast(pa.string()) for c in (self.left, self.right)]
        proofs = pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), pa.StructArray.from_arrays(texts, names=["left", "right"]))
        columns.insert(4, proofs)
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in FOLLOWED.replace(PROOF, "").split(", ")])


def follow_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow every node to the root: its proof, and the root that its claimed digest leads to.

    The first row of a block tells what lies above it.
    """
    out = Followed()
    for tree, _, rows in blocks(batches):
        _, total, *_, proof, subroot, root = rows[0]
        nodes = [row[3].encode() for row in rows[1:]]
        above = [(step["left"].encode(), step["right"].encode()) for step in proof]
        resumed = [(sha256(left), right) for left, right in above]
        tree_levels = []
        for _ in range(min(BLOCK_LEVELS, levels(total))):
            next_nodes, states = parents(nodes)
            sides = []
            for i in range(len(nodes)):
                first = i - i % CHILDREN
                sides.append((b"".join(nodes[first:i]), b"".join(nodes[i + 1 : first + CHILDREN])))
            tree_levels.append((states, sides))
            nodes = next_nodes
        for at, (place, _, key, digest, claimed, *_) in enumerate(rows[1:]):
            steps, folded = [], (digest if claimed is None else claimed).encode()
            for states, sides in tree_levels:
                steps.append(sides[at])
                state = states[at].copy()
                state.update(folded + sides[at][1])
                folded, at = state.hexdigest().encode(), at // CHILDREN
            for before, right in resumed:
                state = before.copy()
                state.update(folded + right)
                folded = state.hexdigest().encode()
            out.add((key, tree, place, digest, subroot, root, folded.decode()), steps + above)
            if len(out.rows) == BATCH_ROWS:
                yield out.batch()
                out = Followed()
    yield out.batch()


def tops(nodes: DataFrame) -> DataFrame:
    """The node above each block; its place is the block's number."""
    rows = nodes.select("tree", F.expr(f"place div {BLOCK}").alias("block"), "place", "total", "digest")
    return written(by_block(rows).mapInArrow(block_tops, NODE), "tops")


def follow(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Follow nodes through their block and on along what ``above`` tells of it (:data:`FOLLOWED`)."""
    block = F.expr(f"place div {BLOCK}").alias("block")
    totals = nodes.groupBy("tree", block).agg(F.max("total").alias("total"))
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("above"))
    heads = totals.join(above.select(F.col("tree").alias("of"), F.col("place").alias("above"), "proof", "subroot", "root"), same)
    rows = nodes.select("tree", block, "place", "total", "id", "digest", "claimed")
    heads = heads.select("tree", "block", F.lit(-1).cast("bigint").alias("place"), "total", "proof", "subroot", "root")
    return by_block(rows.unionByName(heads, allowMissingColumns=True)).mapInArrow(follow_blocks, FOLLOWED)


def paths(nodes: DataFrame) -> DataFrame:
    """Proof and root of every node of :data:`NODE` rows; the root of its tree is also its subroot."""
    if nodes.where("total > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    empty = {"id": F.lit(None).cast("bigint"), "claimed": F.lit(None).cast("string")}
    return written(follow(nodes.withColumns(empty), paths(tops(nodes))).select("tree", "place", "proof", "subroot", "root"), "paths")


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Build the manifest of a dataset and check rows against it.

    ``leaves`` has ``tree`` (name of the row's group, null for one of its own), ``id``,
    ``digest`` and ``claimed``, the digest of the row as it is found now (null: unchanged).
    Returns for each row, besides ``id``, ``tree`` and ``digest``:

    * ``place`` in its group, by ascending id (null first; equal ids by digest);
    * ``proof``, the hashed siblings to the left and right at every level up to the root;
    * ``subroot`` of its group and ``root`` of everything, groups in byte order, null first;
    * ``folded_root``, to which the claimed digest leads. It equals ``root`` if nothing changed.

    An empty table has no row and so no root.
    """
    # Sorting by range reads its input twice; digests are worked out once.
    nodes = written(with_places(written(leaves, "digests"), F.col("id").asc_nulls_first(), "digest"), "leaves")
    within = paths(tops(nodes))
    groups = written(within.groupBy("tree").agg(F.first("subroot").alias("digest")), "subroots")
    ordered = with_places(groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), F.col("name").asc_nulls_first())
    ordered = written(ordered, "ordered-subroots")
    over = ordered.select("name", "place").join(
        paths(ordered.select("tree", "place", "total", "digest")).select("place", F.col("proof").alias("rest"), F.col("root").alias("top")), "place"
    )
    above = within.join(over.drop("place"), F.col("tree").eqNullSafe(F.col("name"))).select(
        "tree", "place", F.concat("proof", "rest").alias("proof"), "subroot", F.col("top").alias("root")
    )
    return follow(nodes, above)
