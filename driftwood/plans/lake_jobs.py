"""Jobs over the rows of a date-foldered extract (``lake_rows`` of a tables folder).

``lake_rows`` holds one row per record of an extract file together with the
file's path, so the folder date can be taken from ``file_path`` exactly as
it is taken from ``_metadata.file_path`` when the files themselves are read
(see :mod:`driftwood.sources.lake`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import extract_files
from driftwood.operators import lake as L
from driftwood.session import new_work_dir
from driftwood.sources.merged_files import merge_files, read_merged
from driftwood.sources.record_state import apply_history, apply_latest, read_latest
from driftwood.sources.tables import read_table

LAKE_COLUMNS = ["record_id", "file_path", "account_code", "status", "amount_cents", "updated_at",
                "channel", "note"]


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_rows")


def read_date_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows directly inside the chosen ``yyyy/MM/dd`` day folders (2019-2021)."""
    return L.in_date_tree(_rows(spark, tables_dir), L.YEARS_2019_2021, L.ALL_MONTHS, L.ALL_DAYS) \
        .select(*LAKE_COLUMNS)


def with_path_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its folder date as text ``yyyy-MM-dd 00:00:00``."""
    return L.with_path_date(_rows(spark, tables_dir).select(*LAKE_COLUMNS))


def partition_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and row count of each candidate day folder of 2019-2021."""
    grid = L.date_grid(spark, L.YEARS_2019_2021, L.ALL_MONTHS, L.ALL_DAYS)
    return L.partition_coverage(_rows(spark, tables_dir), grid)


def extracted_rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extracted_rows_per_day(_rows(spark, tables_dir))


def lake_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.duplicate_rows(_rows(spark, tables_dir).select(*LAKE_COLUMNS))


def upsert_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table after merging every dated row of the extract."""
    state = new_work_dir(spark, "latest_records")
    apply_latest(spark, state, _rows(spark, tables_dir))
    return read_latest(spark, state)


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each record of the extract had which status."""
    return apply_history(spark, new_work_dir(spark, "record_history"), _rows(spark, tables_dir))


def lake_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the extract's files per day folder, and where they conflict.

    Files that cannot be read are listed in the table ``unreadable`` of the job's work folder.
    """
    work = new_work_dir(spark, "schema_drift")
    extract_files.file_columns(read_table(spark, tables_dir, "extract_files")).write.parquet(f"{work}/columns")
    columns = spark.read.parquet(f"{work}/columns")
    extract_files.unreadable_files(columns).write.parquet(f"{work}/unreadable")
    return extract_files.schema_drift(columns)


UNIFIED_COLUMNS = ("record_id bigint, account_code string, status string, amount_cents bigint, updated_at timestamp, "
                   "channel string, note string, fee decimal(14,4), is_test boolean")


def unify_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract's small files as one dataset with one schema and the date of each row's folder.

    Amounts are cents, so a file that stores them as floating-point numbers is set aside.
    """
    root = new_work_dir(spark, "unified_extract")
    merge_files(spark, read_table(spark, tables_dir, "extract_files"), root, UNIFIED_COLUMNS, frozenset({"amount_cents"}))
    return read_merged(spark, root, UNIFIED_COLUMNS)


# ------------------------------------------------------------ reference SQL (DuckDB)

_FOLDER_DATE_SQL = """
CASE WHEN regexp_matches(file_path, '/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*$')
     THEN strftime(try_strptime(regexp_extract(file_path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1),
                                '%Y/%m/%d'), '%Y-%m-%d 00:00:00') END"""

EXTRACTED_ROWS_PER_DAY_SQL = f"""
WITH d AS (SELECT {_FOLDER_DATE_SQL} AS extracted_at,
                  lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status, amount_cents
           FROM lake_rows)
SELECT extracted_at, status, count(*) AS n_rows, CAST(sum(amount_cents) AS BIGINT) AS total_amount_cents
FROM d WHERE extracted_at IS NOT NULL GROUP BY ALL
"""

LAKE_DUPLICATE_ROWS_SQL = """
SELECT record_id, file_path, account_code, status, amount_cents, updated_at, channel, note,
       count(*) AS copies
FROM lake_rows GROUP BY ALL HAVING count(*) > 1
"""

PARTITION_COVERAGE_SQL = """
WITH g AS (SELECT y || '/' || lpad(CAST(m AS VARCHAR), 2, '0') || '/' || lpad(CAST(d AS VARCHAR), 2, '0') AS path
           FROM (VALUES ('2019'), ('2020'), ('2021')) t(y), range(1, 13) r1(m), range(1, 32) r2(d)),
     c AS (SELECT regexp_extract(file_path, '([^/]*/[^/]*/[^/]*)/[^/]*$', 1) AS path, count(*) AS n
           FROM lake_rows GROUP BY 1)
SELECT g.path,
       CASE WHEN try_strptime(g.path, '%Y/%m/%d') IS NULL THEN 'invalid_date'
            WHEN coalesce(c.n, 0) > 0 THEN 'present' ELSE 'missing' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM g LEFT JOIN c USING (path)
"""

RECORD_HISTORY_SQL = r"""
WITH dated AS (
    SELECT record_id, updated_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
           try_strptime(regexp_extract(file_path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d')::DATE AS day
    FROM lake_rows
), daily AS (
    SELECT record_id, day, status FROM dated WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id, day ORDER BY updated_at DESC NULLS LAST, status DESC) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY lag(status) OVER (PARTITION BY record_id ORDER BY day) IS DISTINCT FROM status
)
SELECT record_id, day AS valid_from, lead(day) OVER (PARTITION BY record_id ORDER BY day) AS valid_to, status FROM changes
"""
