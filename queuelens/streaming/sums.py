"""Sums that each task takes of the rows it reads, ahead of a stateful step.

A keyed step on a stream gets every row of a key in one task, and Spark takes no aggregation
before it. Most of the adding up needs no state, though: what is left for the keyed step is one row
per task and key, however many rows there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Rows that a task holds before it adds them up.
HELD_ROWS = 200_000


def summed_by_task(rows: DataFrame, keys: list[str], sums: list[str], most: list[str]) -> DataFrame:
    """``sums`` and the largest values of ``most`` by ``keys``, for the rows of each task alone.

    Set the watermark on the result, since columns lose theirs here. The largest of a time column
    moves it just as the single rows would.
    """
    # Ship the function by value so that Python workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    names = [*keys, *sums, *most]
    how = [*((name, "sum") for name in sums), *((name, "max") for name in most)]

    def add_up(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables, promote_options="default").group_by(keys, use_threads=False).aggregate(how)
        return found.select([*keys, *(f"{name}_{kind}" for name, kind in how)]).rename_columns(names)

    def add_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += batch.num_rows
            if size > HELD_ROWS:
                held = [add_up(held)]
                size = len(held[0])
                # Adding up does not help with so many keys.
                if size > HELD_ROWS // 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if size:
            yield from add_up(held).to_batches()

    columns = rows.select(*names)
    return columns.mapInArrow(add_all, columns.schema)
