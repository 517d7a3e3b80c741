"""Python functions over bounded blocks of rows that share a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of every run of equal keys."""
    differs = np.zeros(len(table), bool)
    differs[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        differs[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(differs)


def in_blocks(rows: DataFrame, keys: list[str], columns: list[str], run: Callable[[pa.Table], pa.Table], schema: str, together: bool = False) -> DataFrame:
    """Apply ``run`` to the rows of each block, as one Arrow table.

    The keys must be numbers without nulls that split the rows into blocks of
    bounded size. Many blocks share a task, which holds one at a time; this
    costs far less for each block than a grouped Pandas function. Where most
    blocks are tiny, ``together`` hands many whole blocks over in one table.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            starts = changes(pa.concat_tables([held[-1].slice(len(held[-1]) - 1).select(keys), table.select(keys)]), keys)[1:] - 1 if held else changes(table, keys)[1:]
            if not len(starts):
                held.append(table)
                continue
            if together:
                yield from run(pa.concat_tables([*held, table.slice(0, starts[-1])])).combine_chunks().to_batches()
                held = [table.slice(starts[-1])]
                continue
            done = [run(pa.concat_tables([*held, table.slice(0, starts[0])]))]
            done += [run(table.slice(i, j - i)) for i, j in zip(starts[:-1], starts[1:])]
            held = [table.slice(starts[-1])]
            yield from pa.concat_tables(done).combine_chunks().to_batches()
        if held:
            yield from run(pa.concat_tables(held)).combine_chunks().to_batches()

    return rows.select(*keys, *columns).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(stream, schema)
