"""Writers: CSV run folders, catalog tables, databases and restartable stages.

Files are written through Spark's commit protocol, so a table's folder only
shows its part files once the whole write has committed (then ``_SUCCESS``
appears); a job that fails first leaves no visible data files. A restarted
run treats a folder with ``_SUCCESS`` as done and completes one without it
by writing into it again; nothing is ever deleted. A folder holding data
files but no ``_SUCCESS`` (a crash in the middle of the final commit) cannot
be completed safely and stops the run with an error naming it.
"""

from __future__ import annotations

import datetime as _dt

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def run_stamp(now: _dt.datetime | None = None) -> str:
    """One stamp per run, local time, YYYYMMDD_HHMMSS."""
    return (now or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file through the Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as the file ``path`` below ``folder``, from the task that holds the row.

    The folder must be shared by all executors, on storage that PyArrow can
    open (a mounted disk, HDFS, S3 and others). Paths should differ; of several
    rows with one path, any may be the one that stays.
    """

    def write(rows) -> None:
        system, root = FileSystem.from_uri(folder)
        for row in rows:
            path = f"{root}/{row['path']}"
            system.create_dir(path.rsplit("/", 1)[0])
            with system.open_output_stream(path) as out:
                out.write(row["content"])

    files.select("path", "content").foreachPartition(write)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a report or marker)."""
    write_file(spark, path, text.encode("utf-8"))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds files that readers would see (not ``_``- or ``.``-prefixed)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def resume_mode(spark: SparkSession, path: str) -> str | None:
    """How to write ``path`` in a possibly restarted run: None when it is done already.

    "errorifexists" for a new folder, "append" for one a failed write left
    without data files; a folder with data files but no commit marker is an
    error, since completing it would need removing files.
    """
    if is_complete(spark, path):
        return None
    if not path_exists(spark, path):
        return "errorifexists"
    if has_data_files(spark, path):
        raise RuntimeError(f"{path} holds files of an uncommitted write; move it aside to rerun")
    return "append"


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a committed copy is there; read it back."""
    mode = resume_mode(spark, path)
    if mode is not None:
        df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Most rows in a part file. Quoted text may span lines, so a CSV file is read by one task from end to end.
CSV_FILE_ROWS = 4_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = CSV_FILE_ROWS) -> None:
    """Write a table as CSV: header line, ISO dates, empty fields for nulls.

    Text is quoted where needed (doubled quotes inside) and never trimmed. The
    folder holds part files of at most ``file_rows`` rows, each with the header line.
    """
    writer = df.write.mode(mode).option("maxRecordsPerFile", file_rows)
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table written by ``write_csv`` with its typed schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_WRITE_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def write_table(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Write a catalog table; an existing one is replaced whole only with ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").saveAsTable(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, overwrite: bool = False) -> None:
    """Write a database table over JDBC; the URL and properties are never logged."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("overwrite" if overwrite else "errorifexists").save()
