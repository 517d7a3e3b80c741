"""Note loading: one loader for files, catalog tables, databases and DataFrames.

A note table is validated by name: column names are matched ignoring case and
returned in lower case, the required note columns must all be present (the
error names every missing one), all other columns are dropped, and the columns
are cast to their note types by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns every note table carries, with their types.
BASE_COLUMNS: dict[str, T.DataType] = {
    "note_id": T.LongType(),
    "studyid": T.LongType(),
    "pat_enc_csn_id": T.LongType(),
    "note_date": T.DateType(),
    "note_text": T.StringType(),
    "start_date": T.DateType(),
    "end_date": T.DateType(),
}

#: Output column order of index notes and of historical notes.
INDEX_COLUMNS = ["note_id", "studyid", "pat_enc_csn_id", "note_date", "note_text", "start_date", "end_date"]
HISTORY_COLUMNS = [
    "note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id",
    "note_date", "note_text", "start_date", "end_date",
]
#: The unified note row used by cleaning and matching (index rows have a null
#: index_pat_enc_csn_id and is_index 1).
NOTE_COLUMNS = ["is_index"] + HISTORY_COLUMNS

_TYPES = dict(BASE_COLUMNS, index_pat_enc_csn_id=T.LongType())


class MissingColumnsError(ValueError):
    """A note table lacks required columns."""


def validate_notes(
    df: DataFrame, *extra_cols: str, history: bool = False, date_format: str | None = None
) -> DataFrame:
    """Normalise headers, require the note columns, keep and type only them.

    ``history=True`` also requires ``index_pat_enc_csn_id``. Extra required
    columns may be named in ``extra_cols``. Values are never changed beyond the
    cast to the column's note type; rows are never filtered. Text dates are
    read as ``yyyy-MM-dd`` or in ``date_format`` (a Spark datetime pattern
    such as ``MM/dd/yyyy``); a value that is not a date in that form fails the
    job rather than becoming null.
    """
    lowered = [c.lower() for c in df.columns]
    df = df.toDF(*lowered)
    required = list(INDEX_COLUMNS)
    if history:
        required = list(HISTORY_COLUMNS)
    required += [c.lower() for c in extra_cols if c.lower() not in required]
    missing = [c for c in required if c not in lowered]
    if missing:
        raise MissingColumnsError(f"missing required note columns: {', '.join(missing)}")
    cols = []
    for name in required:
        typ = _TYPES.get(name)
        c = F.col(name)
        if typ is not None and df.schema[name].dataType != typ:
            is_text = isinstance(df.schema[name].dataType, T.StringType)
            if isinstance(typ, T.DateType) and is_text and date_format:
                c = F.to_date(c, date_format)
            else:
                c = c.cast(typ)
        cols.append(c.alias(name))
    return df.select(*cols)


def with_note_ids(notes: DataFrame) -> DataFrame:
    """Give notes without a ``note_id`` a stable one, for inputs that carry no key of their own.

    Ids are unique and never null. They depend only on the rows' values, so the
    same rows get the same ids in any order and from any files; rows equal in
    every column may swap theirs. An id is a range of the row's hash, followed
    by the row's place among those in the range. The step deals whole rows out
    by hash once.
    """
    first, second = F.xxhash64(*notes.columns), F.xxhash64(F.lit(1), *notes.columns)
    hashed = notes.withColumns({"_first": first, "_second": second}).withColumn("_range", F.shiftrightunsigned("_first", 31))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_first", "_second"))
    note_id = F.shiftleft("_range", 30) + place
    return hashed.select(note_id.alias("note_id"), *notes.columns)


def as_note_rows(df: DataFrame, is_index: bool) -> DataFrame:
    """Put validated index or history notes into the unified note row."""
    if is_index:
        df = df.withColumn("index_pat_enc_csn_id", F.lit(None).cast("bigint"))
    return df.select(F.lit(1 if is_index else 0).alias("is_index"), *HISTORY_COLUMNS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_notes(
    spark: SparkSession,
    source,
    *extra_cols: str,
    history: bool = False,
    fmt: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    jdbc_partition_column: str | None = None,
    jdbc_num_partitions: int = 8,
    csv_options: dict | None = None,
    sas_encoding: str = "infer",
    date_format: str | None = None,
    add_ids: bool = False,
) -> DataFrame:
    """Load notes from any supported source and validate them.

    The source is picked in this order: a database table when ``jdbc_url`` is
    given; a Spark or pandas DataFrame; otherwise a path or catalog table name,
    whose format is ``fmt`` or taken from its suffix (``.csv``, ``.parquet``,
    ``.sas7bdat``); a name without a known suffix is read as a catalog table.
    Inputs read here that arrive in fewer splits than the cluster has cores
    (a multi-line CSV file cannot be split, a JDBC read without a partition
    column is one slice) are spread before the text work; a DataFrame passed
    in is used as it is. With ``add_ids``, notes that come without a
    ``note_id`` column get ids of their own (see ``with_note_ids``).
    """
    from chartsift.session import spread

    def validated(df: DataFrame) -> DataFrame:
        if add_ids and "note_id" not in map(str.lower, df.columns):
            df = with_note_ids(df)
        return validate_notes(df, *extra_cols, history=history, date_format=date_format)

    if isinstance(source, DataFrame) and jdbc_url is None:
        return validated(source)
    if jdbc_url is not None:
        df = read_jdbc_table(
            spark, jdbc_url, source, jdbc_properties or {},
            partition_column=jdbc_partition_column, num_partitions=jdbc_num_partitions,
        )
    elif hasattr(source, "to_records") and hasattr(source, "columns"):
        df = spark.createDataFrame(source)
    else:
        name = str(source)
        kind = (fmt or _suffix_format(name) or "table").lower()
        if kind == "csv":
            df = read_csv_notes(spark, name, **(csv_options or {}))
        elif kind == "parquet":
            df = spark.read.parquet(name)
        elif kind == "sas7bdat":
            from chartsift.sources.sas import read_sas_folder

            columns = [*(HISTORY_COLUMNS if history else INDEX_COLUMNS), *map(str.lower, extra_cols)]
            df = read_sas_folder(spark, name, [c for c in columns if c != "note_id" or not add_ids], sas_encoding)
        elif kind == "table":
            df = spark.read.table(name)
        else:
            raise ValueError(f"unknown note source format: {kind}")
    return spread(validated(df))


def _suffix_format(name: str) -> str | None:
    low = name.lower().rstrip("/")
    for suffix in ("csv", "parquet", "sas7bdat"):
        if low.endswith("." + suffix):
            return suffix
    return None


def read_csv_notes(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read note extracts written as CSV with a header row.

    Fields may be double-quoted with doubled quotes inside, and quoted text may
    span lines. Everything is read as text; only an empty field is null (the
    text ``NA`` stays text). Types are applied by name in ``validate_notes``.
    """
    opts = {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "inferSchema": "false",
        "nullValue": None,
        "emptyValue": None,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }
    opts.update(options)
    reader = spark.read
    for k, v in opts.items():
        if v is not None:
            reader = reader.option(k, v)
    df = reader.csv(path)
    # Empty unquoted fields arrive as null already; keep quoted empty strings
    # as null too, as an extract has no way to tell them apart.
    return df.select(*[_empty_to_null(F.col(c)).alias(c) for c in df.columns])


def _empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole database table in parallel slices over one connection URL.

    With ``partition_column`` the table is read in ``num_partitions`` range
    slices between the column's bounds, which are fetched first. The URL and properties are passed to the reader only and are never
    logged.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        # Bounds come from one aggregate query on the key column, which Spark
        # pushes down to the database where it can.
        bounds = reader.option("pushDownAggregate", "true").load().agg(
            F.min(partition_column), F.max(partition_column)).first()
        lo, hi = bounds[0], bounds[1]
        if lo is not None and hi is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(int(hi) + 1))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()


# Reference SQL for the validated note tables.
VALIDATED_INDEX_NOTES_SQL = """
SELECT note_id, studyid, pat_enc_csn_id, note_date, note_text, start_date, end_date FROM index_notes
"""

VALIDATED_HISTORY_NOTES_SQL = """
SELECT note_id, studyid, index_pat_enc_csn_id, pat_enc_csn_id, note_date, note_text, start_date, end_date
FROM history_notes
"""
