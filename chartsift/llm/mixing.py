"""Mix sources to target weights by capped water-filling, with seeded repetitions.

Every source asks for words in proportion to its weight, but none may be read
more than a given number of times. Sources at that cap are clamped and what
they leave is shared out again by weight. The mix then takes each document a
whole number of times, and once more if it comes early enough in a seeded order
of its source. Of the document where the target is reached, a share is counted;
the mix itself has it whole or not at all, whichever comes nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.session import keep

WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
#: Parts of a source's seeded order that are summed before single documents are looked at.
ORDER_PARTS = 65536


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """Where a document stands in the seeded order."""
    return F.xxhash64(F.lit(seed), "doc_id")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row for each source.

    Sources sorted by code point, null last, get ``weights`` in turn. In the
    order in which they reach their caps, the level that fills the mix is the
    largest one that any source sees after the earlier ones were clamped.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    sources = sources.withColumn("cap", max_epochs * F.col("source_size"))
    later = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.sum("cap").over(every) + F.sum("cap").over(later)
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(every))
    return sources.select("source", "source_size", target.alias("target"))


def _plan(rows: DataFrame, **options) -> DataFrame:
    """For each source: whole repetitions, and how far its seeded order is read once more.

    ``rows`` has ``place``, ``source`` and ``size``. Sums over parts of the
    order find the part where the target is reached, so single documents are
    only put in order within that part.
    """
    sources = keep(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **options))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole).withColumn("more", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
    placed = rows.select("source", "size", "place").withColumn("part", F.pmod(F.shiftright("place", 40), F.lit(ORDER_PARTS)))

    def reached(table: DataFrame, by: str) -> DataFrame:
        """The first row of each source, ordered by ``by``, with which the words so far reach ``more``."""
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return table.withColumn("before", before).where("before < more and before + words >= more")

    sums = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = reached(sums.join(sources.select(F.col("source").alias("s"), "more"), F.col("source").eqNullSafe(F.col("s"))), "part")
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("last_part"), (F.col("more") - F.col("before")).alias("more"))
    inside = placed.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("last_part")))
    last = reached(inside.groupBy("source", "last_part", "more", "place").agg(F.sum("size").alias("words")), "place")
    last = last.select(F.col("source").alias("s"), "last_part", F.col("place").alias("last_place"), ((F.col("more") - F.col("before")) / F.col("words")).alias("last_share"))
    return keep(sources.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "more").withColumnRenamed("source", "planned_source"))


def _once_more(last: Column) -> Column:
    """1 for a row that the mix takes once more after the whole repetitions, ``last`` where the target is reached, else 0."""
    place = F.col("place")
    part = F.pmod(F.shiftright(place, 40), F.lit(ORDER_PARTS))
    earlier = (part < F.col("last_part")) | ((part == F.col("last_part")) & (place < F.col("last_place")))
    return F.when(earlier, 1).when(place == F.col("last_place"), last).otherwise(0)


def mixture(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` (the source's) and ``taken``. A null source is a source of its
    own. Rows that share a doc_id stand at one place of the order and are taken
    alike. Other columns are ignored; the same rows and seed give the same mix.
    """
    rows = keep(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), _place(seed).alias("place")))
    plan = _plan(rows, **options)
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
    taken = (F.col("whole") * F.col("size") + F.round(_once_more(F.col("last_share")) * F.col("size"))).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, always whole.

    Rows without a doc_id are placed by their text. Documents without words carry nothing into the mix and stay once.
    """
    names = docs.columns
    place = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(_place(seed)).alias("place")
    size = word_count(F.col("text")).alias("size")
    plan = _plan(keep(docs.select("source", size, place)), **options)
    joined = docs.select(F.struct(*names).alias("row"), "source", size, place).join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
    again = _once_more((F.col("last_share") >= 0.5).cast("int"))
    times = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + again).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table: half as many words again, sources weighing 5, 2 and 1 in turn, each read twice at most."""
    return mixture(spark.read.parquet(f"{sf_dir}/documents.parquet"))
