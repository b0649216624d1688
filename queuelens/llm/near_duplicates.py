"""Near-duplicate documents by a chosen-path set similarity join.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. Candidates come from several independent trees. A tree sends each
document down a path chosen by its own minwise tokens: a node holds the documents that
agree on the first tokens of the path. Nodes with few documents are compared exhaustively;
larger ones are first tied together in blocks, which is enough for a crowd of near copies. Where
much is still apart, they branch again on two more tokens, in as many trees as a pair at the
threshold needs to meet at that depth; else what is apart is compared with the whole node. No
pair in a node is left out. All links are confirmed on full sets.

Documents with equal sets form a class beforehand, and only one of each class is searched
for, so a group of copies costs no more than one document however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.components import connected_components
from queuelens.llm.tables import thinned, written
from queuelens.llm.words import scramble, seeds, shingle_sets

# Minwise tokens kept for each document, 2 bytes each.
TOKENS = 128
# Tokens on the path at each level. Among documents that share half their shingles, a node of
# the last level stays under ``NODE_DOCS`` up to 68 million documents.
PATHS = (2, 4, 6, 8, 10, 12)
# Trees at the first level; a deeper one has as many as ``RECALL`` takes.
TREES = 16
# Share of the pairs at the threshold that meet in a node, at every level.
RECALL = 0.99
# Documents in a node that is compared exhaustively.
NODE_DOCS = 128


def _minwise(shingle_set: np.ndarray, multipliers: np.ndarray) -> bytes:
    """The smallest value of each of ``TOKENS`` hash functions over the set, as 16-bit numbers."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingle_set), 4096):
        part = shingle_set[i : i + 4096]
        np.minimum(low, (part[None, :] * multipliers[:, None]).min(axis=1), out=low)
    return (scramble(low) >> np.uint64(48)).astype("<u2").tobytes()


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) rows to their set size, a key equal for equal sets, and minwise tokens."""
    multipliers = seeds(TOKENS, 3)
    for batch in batches:
        sizes, keys, tokens = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            keys.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            tokens.append(_minwise(s, multipliers) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.binary())],
            names=["id", "n_shingles", "set_key", "tokens"],
        )


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) rows to their whole shingle sets."""
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            sets = [s.tobytes() for s in shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "members"])


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """Runs of equal keys in sorted (key, id, value) rows, also where they cross batches."""
    key, ids, values = None, [], []
    for batch in batches:
        for k, i, v in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                if ids:
                    yield key, ids, values
                key, ids, values = k, [], []
            ids.append(i)
            values.append(v)
    if ids:
        yield key, ids, values


class Forest:
    """Disjoint sets of positions, each known by its smallest member."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def likely_pairs(tokens: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Pairs of rows that agree on ``least`` tokens or more, best first."""
    found = []
    for i in range(len(tokens) - 1):
        same = (tokens[i + 1 :] == tokens[i]).sum(axis=1)
        found += [(-int(same[j]), i, i + 1 + int(j)) for j in np.flatnonzero(same >= least)]
    return sorted(found)


def compare_nodes(least: int):
    """Split sorted (node, id, tokens) rows into groups of documents that seem alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, members = [], []

        def full() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(members, pa.int64())], names=["alike", "id"]
            )
            names.clear()
            members.clear()
            return batch

        for _, ids, values in groups(batches):
            # The first document of a large node comes twice in its own block.
            ids, order = np.unique(np.asarray(ids, dtype=np.int64), return_index=True)
            forest = Forest(len(ids))
            table = np.frombuffer(b"".join(values[i] for i in order), dtype="<u2").reshape(len(ids), -1)
            for _, i, j in likely_pairs(table, least):
                forest.join(i, j)
            roots = np.array([forest.root(i) for i in range(len(ids))])
            for root in np.flatnonzero(np.bincount(roots) > 1):
                own = ids[roots == root]
                # Trees that find the same documents give the group the same name.
                names.extend([blake2b(own.tobytes(), digest_size=12).digest()] * len(own))
                members.extend(own.tolist())
            if len(names) > 10_000:
                yield full()
        yield full()

    return run


def confirm_links(similarity: float, least: int):
    """Link the documents of each sorted (group, id, set) run whose full sets are similar enough.

    Pairs are tried from the likeliest down, and a pair that earlier links already connect
    is skipped: every connection is kept, in at most one link for each document.
    """
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = seeds(TOKENS, 3)
        for _, ids, values in groups(batches):
            # A repeated id stands for its first row.
            ids, order = np.unique(np.asarray(ids, dtype=np.int64), return_index=True)
            sets = [np.frombuffer(values[i], dtype=np.uint64) for i in order]
            forest = Forest(len(ids))
            table = np.frombuffer(b"".join(_minwise(s, multipliers) for s in sets), dtype="<u2").reshape(len(ids), -1)
            for _, i, j in likely_pairs(table, least):
                x, y = sets[i], sets[j]
                if forest.root(i) == forest.root(j) or 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    continue
                both = np.concatenate((x, y))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    forest.join(i, j)
            linked = [(ids[i], ids[r]) for i in range(len(ids)) if (r := forest.root(i)) != i]
            if linked:
                a, b = zip(*linked)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def trees_needed(length: int, similarity: float) -> int:
    """Trees in which a pair at ``similarity`` shares a path of ``length`` tokens with probability ``RECALL``."""
    chances = [
        (comb(TOKENS, same) * similarity**same * (1 - similarity) ** (TOKENS - same), comb(same, length) / comb(TOKENS, length))
        for same in range(TOKENS + 1)
    ]
    trees = TREES
    while sum(p * (1 - shared) ** trees for p, shared in chances) > 1 - RECALL:
        trees += 1
    return trees


def branch(length: int, before: int, trees: int):
    """Nodes of (id, tokens, trees) rows after ``length`` tokens: in the trees listed, and in those from ``before`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every tree reads the tokens in an order of its own.
        places = np.array([np.argsort(seeds(TOKENS, 100 + tree))[:length] for tree in range(trees)])
        weights = seeds(length, 4)
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                table = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype="<u2").reshape(len(part), TOKENS)
                listed = part.column(2).to_pylist()
                row = np.repeat(np.arange(len(part)), [len(own) + trees - before for own in listed])
                tree = np.array([t for own in listed for t in (*own, *range(before, trees))], dtype=np.int64)
                path = table[row[:, None], places[tree]].astype(np.uint64)
                name = (path * weights).sum(axis=1, dtype=np.uint64) + (tree * TOKENS + length).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(tree, pa.int32()), pa.array(scramble(name).view(np.int64))],
                    names=["id", "tree", "node"],
                )

    return run


def compared(nodes: DataFrame, tokens: DataFrame, least: int) -> DataFrame:
    """Groups of documents that seem alike within (node, id) rows: columns ``alike`` and ``id``."""
    return (
        nodes.join(tokens, "id")
        .select("node", "id", "tokens")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(compare_nodes(least), "alike binary, id bigint")
        .distinct()
    )


def tied_blocks(crowds: DataFrame) -> DataFrame:
    """Blocks of crowded nodes that all hold their node's first document: columns ``node`` and ``id``.

    Near copies, which crowd a node above all, are so tied together in linear time.
    """
    blocks = F.ceil(F.col("docs") / NODE_DOCS)
    heads = crowds.where("id = head").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    block = F.pmod(F.xxhash64("id"), blocks)
    return crowds.select(F.xxhash64("node", block).alias("node"), "id").union(
        heads.select(F.xxhash64("node", "block").alias("node"), "id")
    )


def with_parts(crowds: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of the crowded nodes that are not connected as a whole.

    Appends ``part`` (a document's component), ``largest`` (that of most documents in the node)
    and ``others``, the number of documents outside it.
    """
    members = crowds.join(components, "id", "left").select(
        "node", "tree", "id", "docs", F.coalesce("component", "id").alias("part")
    )
    parts = members.groupBy("node", "part").agg(F.count("*").alias("size"))
    split = parts.groupBy("node").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"), (F.sum("size") - F.max("size")).alias("others")
    )
    return members.join(split.where("others > 0"), "node")


def untied_pairs(members: DataFrame) -> DataFrame:
    """Small nodes in which all documents of a crowded node meet that are not connected yet.

    ``members`` comes from :func:`with_parts`. The largest component of a node needs no
    comparison within itself, so blocks of the other documents are paired with blocks of all
    documents. That is linear where few documents are outside it.
    """
    rows = members.withColumns(
        {"blocks": F.ceil(F.col("docs") * 2 / NODE_DOCS), "rest": F.ceil(F.col("others") * 2 / NODE_DOCS)}
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.pmod(F.xxhash64("id"), F.col("rest"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    first = rows.select("node", "id", block.alias("block"), every("rest").alias("other"))
    second = rows.where("part <> largest").select("node", "id", every("blocks").alias("block"), other.alias("other"))
    return first.union(second).select(F.xxhash64("node", "block", "other").alias("node"), "id")


def linked_components(tokens: DataFrame, similarity: float, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of the documents that meet in a node of any tree and are linked.

    ``tokens`` holds ``id`` and ``tokens``; ``links`` finds the links within (node, id) rows.

    Every level counts the documents of each node. A document alone in its node is done there,
    and a small node is compared as a whole. The large nodes of the first level are tied together
    before anything else. If few documents of a large node are then apart from the rest, they are
    compared with all of it. Otherwise its documents branch again, and also enter the trees that
    the next level adds. What is still apart in a node after the last level is compared, however
    much it is.
    """
    rows = tokens.withColumn("trees", F.array().cast("array<int>"))
    before, components, waiting = 0, None, []
    for length in PATHS:
        trees = trees_needed(length, similarity)
        keyed = rows.mapInArrow(branch(length, before, trees), "id bigint, tree int, node bigint")
        crowded = keyed.groupBy("node").agg(F.count("*").alias("docs"), F.min("id").alias("head")).where("docs > 1")
        level = written(keyed.join(crowded, "node"), "nodes")
        waiting.append(level.where(F.col("docs") <= NODE_DOCS).select("node", "id"))
        large = level.where(F.col("docs") > NODE_DOCS)
        if large.isEmpty():
            break
        last = length == PATHS[-1]
        if components is None or last:
            components = _connected(components, links(reduce(DataFrame.union, [*waiting, tied_blocks(large)])))
            waiting = []
        members = written(with_parts(large, components), "members")
        mixed = members.where(F.lit(not last) & (F.col("others") > NODE_DOCS))
        waiting.append(untied_pairs(members.where(F.lit(last) | (F.col("others") <= NODE_DOCS))))
        if mixed.isEmpty():
            break
        before = trees
        rows = tokens.join(mixed.groupBy("id").agg(F.collect_list("tree").alias("trees")), "id")
    rest = written(reduce(DataFrame.union, waiting), "nodes")
    return components if components is not None and rest.isEmpty() else _connected(components, links(rest))


def _connected(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after more links."""
    if components is not None:
        links = components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links)
    return connected_components(links)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents; one row per input row.

    Returns ``id_col``, ``n_shingles`` (size of the shingle set), ``component_id`` (smallest
    id reachable over links, the own one included) and ``kept`` (true for that smallest id).

    A text of one to four words is one shingle; null texts and texts without words are
    linked with nothing. Rows that repeat an id share its fate. A row with a null id is
    left out of the search and kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = written(
        texts.mapInArrow(sketch_batches, "id bigint, n_shingles bigint, set_key binary, tokens binary"), "sketches"
    )
    classes = written(
        sketches.where("set_key is not null and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"), F.first("tokens").alias("tokens")),
        "classes",
    )
    # Five standard deviations below the expected share of equal tokens.
    least = int(TOKENS * similarity - 5 * (TOKENS * similarity * (1 - similarity)) ** 0.5)
    tokens = classes.select("id", "tokens")

    def links(nodes: DataFrame) -> DataFrame:
        alike = written(compared(nodes, tokens, least), "alike")
        sets = thinned(texts, alike, "id").mapInArrow(set_batches, "id bigint, members binary")
        return (
            alike.join(sets, "id")
            .select("alike", "id", "members")
            .repartition("alike")
            .sortWithinPartitions("alike")
            .mapInArrow(confirm_links(similarity, least), "a bigint, b bigint")
        )

    components = linked_components(tokens, similarity, links)
    named = written(
        classes.join(components, "id", "left")
        .where("last > id or component is not null")
        .select("set_key", F.coalesce("component", "id").alias("component")),
        "named",
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(named, "set_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
