"""Select rows by a long list of ids without moving the other rows.

The ids set bits in a map of fixed size, which every task can hold. Rows whose
bit is not set are surely not listed, so only the others are joined exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 16 million, in at most 262,144 rows of 64.
_BITS = 1 << 24


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_listed``: false only where ``doc_id`` surely isn't in ``ids``."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_BITS))
    words = ids.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("_word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("_set"))
    marked = rows.withColumn("_word", F.floor(bit / 64)).withColumn("_bit", (bit % 64).cast("int")).join(F.broadcast(words), "_word", "left")
    return marked.withColumn("_listed", F.coalesce(F.getbit("_set", "_bit") == 1, F.lit(False))).select(*rows.columns, "_listed")


def listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` joined with ``ids`` (``doc_id``, ...), which name no id twice."""
    return _marked(rows, ids).where("_listed").drop("_listed").join(ids, "doc_id")


def unlisted(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``ids``, or null."""
    marked = _marked(rows, ids)
    return marked.where("not _listed").drop("_listed").unionByName(marked.where("_listed").drop("_listed").join(ids, "doc_id", "left_anti"))


def chosen(docs: DataFrame, judged: Callable[[DataFrame], DataFrame], condition: str | Column) -> DataFrame:
    """The rows of ``docs`` that meet ``condition``, which may name columns that ``judged`` adds.

    The rows come back whole, also where they have columns of these names themselves.
    """
    own = {c: f"_own_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return judged(docs.withColumnsRenamed(own)).where(condition).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
