"""Number all rows of a table in a given order without bringing them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartsift.session import keep

#: ``monotonically_increasing_id`` counts a task's rows in the lower 33 bits.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``rows`` with ``name``: their numbers from 0, without gaps, in ``order``.

    The rows are sorted by ranges, so one value may hold any share of them as
    long as later parts of the order tell them apart. Each task numbers its own
    rows; only their counts, one for each task, are summed and sent to all.
    ``rows`` is read twice and should be cheap to read.
    """
    placed = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", _ROW_BITS)
    counts = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_task", F.coalesce(earlier, F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.withColumn("_task", task).join(F.broadcast(starts), "_task").select(*rows.columns, number.alias(name))
