"""A raw note feed: every field delivered as text, amended notes resent.

The feed is typed by rules, not by inference: ids are ASCII digits that fit a
bigint, dates are ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or ``MM/DD/YYYY``
naming a real calendar day, and an empty field is null. Rows with any value
that breaks a rule are quarantined with the names of the offending columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ["note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id"]
DATE_COLUMNS = ["note_date", "start_date", "end_date"]
NOTE_OUTPUT = [
    "note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_date", "note_text",
    "start_date", "end_date", "revision", "extracted_at",
]


def trimmed(c: Column) -> Column:
    """The value without surrounding white space; empty becomes null."""
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(t == F.lit(""), F.lit(None)).otherwise(t)


def parse_date(c: Column) -> Column:
    """A trimmed text date in one of the three accepted forms, or null."""
    v = trimmed(c)
    return (
        F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.call_function("try_to_date", v, F.lit("yyyy-MM-dd")))
        .when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              F.to_date(F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(v.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.call_function("try_to_date", v, F.lit("MM/dd/yyyy")))
    )


def parse_id(c: Column) -> Column:
    """A trimmed id of ASCII digits that fits a bigint, or null."""
    v = trimmed(c)
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("bigint"))


def _bad(names_and_flags: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in names_and_flags]))


def feed_dates(feed: DataFrame) -> DataFrame:
    """(note_id, revision, note_date, start_date, end_date, bad_columns) per feed row."""
    parsed = {c: parse_date(F.col(c)) for c in DATE_COLUMNS}
    bad = _bad([(c, trimmed(F.col(c)).isNotNull() & parsed[c].isNull()) for c in DATE_COLUMNS])
    return feed.select(
        "note_id", F.col("revision").cast("int").alias("revision"),
        *[parsed[c].alias(c) for c in DATE_COLUMNS], bad.alias("bad_columns"))


def typed_feed(feed: DataFrame) -> DataFrame:
    """Every feed row typed, with ``invalid_columns`` naming the values that break a rule."""
    ids = {c: parse_id(F.col(c)) for c in ID_COLUMNS}
    dates = {c: parse_date(F.col(c)) for c in DATE_COLUMNS}
    flags = [(c, trimmed(F.col(c)).isNotNull() & ids[c].isNull()) for c in ID_COLUMNS]
    flags += [(c, trimmed(F.col(c)).isNotNull() & dates[c].isNull()) for c in DATE_COLUMNS]
    text = F.when(F.col("note_text") == F.lit(""), F.lit(None)).otherwise(F.col("note_text"))
    return feed.select(
        *[ids[c].alias(c) for c in ("note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id")],
        dates["note_date"].alias("note_date"),
        text.alias("note_text"),
        dates["start_date"].alias("start_date"),
        dates["end_date"].alias("end_date"),
        F.col("revision").cast("int").alias("revision"),
        F.col("extracted_at").cast("timestamp").alias("extracted_at"),
        _bad(flags).alias("invalid_columns"),
        F.struct(*[F.col(c) for c in feed.columns]).alias("raw"),
    )


def valid_notes(typed: DataFrame) -> DataFrame:
    """Typed rows with no invalid value, in note-row columns."""
    return typed.filter(F.size("invalid_columns") == 0).select(*NOTE_OUTPUT)


def quarantine(typed: DataFrame) -> DataFrame:
    """Rows with an invalid value: the raw row as delivered and the offending columns."""
    return typed.filter(F.size("invalid_columns") > 0).select("raw", "invalid_columns")


def latest_revisions(notes: DataFrame) -> DataFrame:
    """One row per note_id: the highest revision, then the latest extraction.

    The choice is an aggregation (``max`` of a struct led by revision and
    extraction time), so it is pre-aggregated on each partition and a note
    delivered very many times never gathers in one task. Exact repeats
    collapse; remaining ties are broken by the other columns.
    """
    others = [c for c in NOTE_OUTPUT if c not in ("note_id", "revision", "extracted_at")]
    best = F.max(F.struct("revision", "extracted_at", *others)).alias("_best")
    return notes.groupBy("note_id").agg(best).select(
        "note_id", *[F.col(f"_best.{c}").alias(c) for c in NOTE_OUTPUT if c != "note_id"]
    ).select(*NOTE_OUTPUT)



# Reference SQL for ``feed_dates`` over ``note_feed``.
NOTE_FEED_DATES_SQL = r"""
WITH trimmed AS (
  SELECT note_id, CAST(revision AS INTEGER) AS revision,
         nullif(regexp_replace(note_date, '^\s+|\s+$', '', 'g'), '') AS nd,
         nullif(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '') AS sd,
         nullif(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '') AS ed
  FROM note_feed
), parsed AS (
  SELECT *,
    CAST(CASE WHEN regexp_full_match(nd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(nd, '%Y-%m-%d')
              WHEN regexp_full_match(nd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(nd, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(nd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(nd, '%m/%d/%Y')
         END AS DATE) AS note_date,
    CAST(CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sd, '%Y-%m-%d')
              WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(sd, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(sd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(sd, '%m/%d/%Y')
         END AS DATE) AS start_date,
    CAST(CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ed, '%Y-%m-%d')
              WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(ed, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(ed, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(ed, '%m/%d/%Y')
         END AS DATE) AS end_date
  FROM trimmed
)
SELECT note_id, revision, note_date, start_date, end_date,
       list_concat(
         CASE WHEN nd IS NOT NULL AND note_date IS NULL THEN ['note_date'] ELSE []::VARCHAR[] END,
         CASE WHEN sd IS NOT NULL AND start_date IS NULL THEN ['start_date'] ELSE []::VARCHAR[] END,
         CASE WHEN ed IS NOT NULL AND end_date IS NULL THEN ['end_date'] ELSE []::VARCHAR[] END
       ) AS bad_columns
FROM parsed
"""

# Reference SQL for ``valid_notes(typed_feed(note_feed))``: rows whose ids are
# ASCII digits fitting a bigint (or empty) and whose dates parse (or are empty).
NOTE_FEED_INGEST_SQL = r"""
WITH trimmed AS (
  SELECT *,
         nullif(regexp_replace(note_id, '^\s+|\s+$', '', 'g'), '') AS v_note,
         nullif(regexp_replace(studyid, '^\s+|\s+$', '', 'g'), '') AS v_study,
         nullif(regexp_replace(index_pat_enc_csn_id, '^\s+|\s+$', '', 'g'), '') AS v_index,
         nullif(regexp_replace(pat_enc_csn_id, '^\s+|\s+$', '', 'g'), '') AS v_enc,
         nullif(regexp_replace(note_date, '^\s+|\s+$', '', 'g'), '') AS nd,
         nullif(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '') AS sd,
         nullif(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '') AS ed
  FROM note_feed
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_note, '[0-9]+') THEN TRY_CAST(v_note AS BIGINT) END AS i_note,
    CASE WHEN regexp_full_match(v_study, '[0-9]+') THEN TRY_CAST(v_study AS BIGINT) END AS i_study,
    CASE WHEN regexp_full_match(v_index, '[0-9]+') THEN TRY_CAST(v_index AS BIGINT) END AS i_index,
    CASE WHEN regexp_full_match(v_enc, '[0-9]+') THEN TRY_CAST(v_enc AS BIGINT) END AS i_enc,
    CAST(CASE WHEN regexp_full_match(nd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(nd, '%Y-%m-%d')
              WHEN regexp_full_match(nd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(nd, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(nd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(nd, '%m/%d/%Y')
         END AS DATE) AS d_note,
    CAST(CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sd, '%Y-%m-%d')
              WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(sd, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(sd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(sd, '%m/%d/%Y')
         END AS DATE) AS d_start,
    CAST(CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ed, '%Y-%m-%d')
              WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(ed, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(ed, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(ed, '%m/%d/%Y')
         END AS DATE) AS d_end
  FROM trimmed
)
SELECT i_note AS note_id, i_study AS studyid, i_index AS index_pat_enc_csn_id, i_enc AS pat_enc_csn_id,
       d_note AS note_date, nullif(note_text, '') AS note_text, d_start AS start_date, d_end AS end_date,
       CAST(revision AS INTEGER) AS revision, extracted_at
FROM parsed
WHERE (v_note IS NULL OR i_note IS NOT NULL) AND (v_study IS NULL OR i_study IS NOT NULL)
  AND (v_index IS NULL OR i_index IS NOT NULL) AND (v_enc IS NULL OR i_enc IS NOT NULL)
  AND (nd IS NULL OR d_note IS NOT NULL) AND (sd IS NULL OR d_start IS NOT NULL)
  AND (ed IS NULL OR d_end IS NOT NULL)
"""

# Reference SQL for ``latest_revisions`` over the valid feed rows: per note_id
# the highest revision, then the latest extraction, remaining ties broken by
# the other columns in order, larger value first.
NOTE_FEED_LATEST_SQL = "WITH valid AS (" + NOTE_FEED_INGEST_SQL + r""")
SELECT * FROM valid
QUALIFY row_number() OVER (
  PARTITION BY note_id
  ORDER BY revision DESC NULLS LAST, extracted_at DESC NULLS LAST, studyid DESC NULLS LAST,
           index_pat_enc_csn_id DESC NULLS LAST, pat_enc_csn_id DESC NULLS LAST, note_date DESC NULLS LAST,
           note_text DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
"""
