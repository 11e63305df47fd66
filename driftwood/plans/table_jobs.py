"""Warehouse table jobs: copy a query into a table, widen a table in place, profile it.

Tables live in the session catalog. Every job run here uses fresh table
names, so runs never collide.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftwood.operators.tables import NewColumn, insert_columns, profile_columns, reconcile_counts
from driftwood.session import new_name, quoted
from driftwood.sources.tables import read_table

# The widening applied to the legacy table: typed defaults at fixed places.
LEGACY_NEW_COLUMNS = (
    NewColumn("new_bigint_field", "bigint", -1, "field_3"),
    NewColumn("new_varchar_field", "string", "", "field_5"),
    NewColumn("new_timestamp_field", "timestamp_ntz", "2020-01-01 00:00:00", "field_7"),
    NewColumn("new_date_field", "date", "2020-01-01", "field_7"),
)


class CountMismatch(RuntimeError):
    pass


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a new catalog table; fails, changing nothing, if the name is taken."""
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def _find_partitions(spark: SparkSession, name: str) -> None:
    """Point the partitions of a renamed table to its own folder.

    The catalog may still have them under the former name, which another table takes
    over: dropping this one would then delete that table's files.
    """
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
    _find_partitions(spark, new)


def recover_migration(spark: SparkSession, name: str) -> bool:
    """Finish or undo a swap that stopped halfway; return whether the widened table is in place.

    ``<name>__new`` is the widened copy and ``<name>__backup`` the original
    moved aside. If the original name is unbound, the copy is renamed in when
    it exists, else the backup is restored. A backup left next to a bound
    name is dropped; a copy left next to the original is dropped so the
    migration starts again.
    """
    new, backup = f"{name}__new", f"{name}__backup"
    # The original is moved aside only once the copy has passed its check.
    swapped = table_exists(spark, backup) and (table_exists(spark, name) or table_exists(spark, new))
    if not table_exists(spark, name):
        if table_exists(spark, backup):
            _find_partitions(spark, backup)
        if table_exists(spark, new):
            _rename(spark, new, name)
        elif table_exists(spark, backup):
            _rename(spark, backup, name)
    if swapped:
        _find_partitions(spark, name)
    if table_exists(spark, name) and table_exists(spark, backup):
        spark.sql(f"DROP TABLE {backup}")
    if table_exists(spark, name) and table_exists(spark, new):
        spark.sql(f"DROP TABLE {new}")
    return swapped


def _create_like(df: DataFrame, new: str, original: str) -> None:
    """Store ``df`` as table ``new`` in the format of ``original``, with its partitioning, buckets, comment and properties."""
    spark = df.sparkSession
    about = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {original} AS JSON").first()[0])
    # With the original's path, the copy would share its files.
    options = {k: v for k, v in about.get("storage_properties", {}).items() if k.lower() != "path"}
    writer = df.write.mode("errorifexists").format(about["provider"]).options(**options)
    if about.get("partition_columns"):
        writer = writer.partitionBy(*about["partition_columns"])
    if about.get("bucket_columns"):
        writer = writer.bucketBy(int(about["num_buckets"]), *about["bucket_columns"])
        if about.get("sort_columns"):
            writer = writer.sortBy(*about["sort_columns"])
    writer.saveAsTable(new)
    properties = dict(about.get("table_properties", {}))
    if about.get("comment"):
        properties["comment"] = about["comment"]
    if properties:
        pairs = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {new} SET TBLPROPERTIES ({pairs})")


def migrate_table(spark: SparkSession, name: str, new_columns: Sequence[NewColumn]) -> DataFrame:
    """Widen table ``name`` with typed default columns and swap it in under the same name.

    Steps: finish any earlier half-done swap, which ends the job if the table then
    has all the new columns; write the widened copy as a new table that is stored
    like the original; count both tables (one aggregate) and stop, dropping the
    copy, on a mismatch; move the original aside as a backup; rename the copy
    to the original name; drop the backup. Partition columns come last, as in
    every table.
    """
    if recover_migration(spark, name) and {c.name for c in new_columns} <= set(spark.table(name).columns):
        return spark.table(name)
    new, backup = f"{name}__new", f"{name}__backup"
    _create_like(insert_columns(spark.table(name), new_columns), new, name)
    check = reconcile_counts(spark.table(name), spark.table(new)).first()
    if not check.matches:
        spark.sql(f"DROP TABLE {new}")
        raise CountMismatch(f"{name}: {check.source_rows} rows, copy has {check.target_rows}")
    _rename(spark, name, backup)
    _rename(spark, new, name)
    spark.sql(f"DROP TABLE {backup}")
    return spark.table(name)


def _legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_rows")


def insert_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insert_columns(_legacy(spark, tables_dir), LEGACY_NEW_COLUMNS)


def create_table_as_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy table stored under a new name and read back from the catalog."""
    return create_table_as(_legacy(spark, tables_dir), new_name("legacy_rows_copy"))


def reconcile_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    legacy = _legacy(spark, tables_dir)
    return reconcile_counts(legacy, insert_columns(legacy, LEGACY_NEW_COLUMNS))


def migrate_table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy table loaded into the catalog, widened in place and read back."""
    name = new_name("legacy_rows")
    create_table_as(_legacy(spark, tables_dir), name)
    return migrate_table(spark, name, LEGACY_NEW_COLUMNS)


def profile_table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_columns(_legacy(spark, tables_dir))


# ------------------------------------------------------------ reference SQL (DuckDB)

INSERT_COLUMNS_SQL = """
SELECT field_1, field_2, field_3, CAST(-1 AS BIGINT) AS new_bigint_field, field_4, field_5,
       CAST('' AS VARCHAR) AS new_varchar_field, field_6, field_7,
       TIMESTAMP '2020-01-01 00:00:00' AS new_timestamp_field, DATE '2020-01-01' AS new_date_field,
       field_8, field_9, field_10
FROM legacy_rows
"""

RECONCILE_COUNTS_SQL = """
SELECT count(*) AS source_rows, count(*) AS target_rows, true AS matches FROM legacy_rows
"""
