"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from queuelens.llm.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest id among them.

    ``links`` holds (a, b); each ``a`` is linked to the smallest of itself and its ``b``s.
    The join back is on ``a``: one row per node against its links, so a node with very many
    links can be split over tasks.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def _state(edges: DataFrame) -> Row:
    """Number of links and a sum over them that changes when any link does."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has two columns of ids. Alternates two steps until nothing changes: link each
    node's larger neighbours to the smallest one, then each node's smaller neighbours. The
    rows never outnumber the first links, and a chain halves in length with every turn.
    """
    a, b = links.columns
    edges = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links"
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        edges = written(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct(),
            "links",
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
