"""Session helpers: shared work folders and input spreading."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that must cut lineage or keep progress (streaming checkpoints,
    restartable outputs) work below this folder, so that it is shared by all
    executors. It is read from the session. Only a local-mode session (one
    machine, so a local folder is shared by definition) without the setting
    gets a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartsift-ckpt-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared "
            "checkpoint folder (SparkContext.setCheckpointDir)"
        )
    return path.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def keep(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder (the normal case on a cluster) the rows are
    written once as Parquet below it and read back, so a lost executor does
    not force recomputing them and the plan runs a single time (an eager
    ``checkpoint()`` of an unpersisted plan would compute it twice). Without
    one (a bare local session) the rows are persisted in memory and on disk.
    ``compression`` is Parquet's, by default the session's; "zstd" saves disk where tables are large.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        path = scratch_dir(spark, "kept")
        df.write.parquet(path, compression=compression)
        return spark.read.parquet(path)
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


#: Bytes a broadcast hash table needs per row of a single 64-bit key, a
#: conservative figure used to turn a row count into a broadcast size.
BYTES_PER_KEY_ROW = 32


def broadcast_rows_limit(spark: SparkSession) -> int:
    """Most single-key rows worth broadcasting, from the session's broadcast threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)i?b?", str(raw).strip().lower()).groups()
    return max(0, int(number) * 1024 ** " kmgtp".index(unit or " ")) // BYTES_PER_KEY_ROW


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/chartsift/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before heavy text work.

    Large inputs already arrive in many file splits and are left alone (no
    shuffle). A small input that sits in one or two file splits would leave
    most cores idle during regular-expression work, so it is redistributed
    round-robin once.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the input as it is.
        return df
    if current < target:
        return df.repartition(target)
    return df


#: Tasks for each core in ``deal_out``; several even out rows that take long.
TASKS_PER_CORE = 2


def deal_out(df: DataFrame) -> DataFrame:
    """Deal rows out evenly over the cluster's cores before heavy text work.

    For batches whose rows sit in few of the input's splits, however many it
    has: one period of a table in order of time, or a few files of very
    different sizes.
    """
    return df.repartition(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
