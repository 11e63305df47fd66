"""Column-layout changes and checks for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NewColumn(NamedTuple):
    """A typed constant column inserted right after ``after``."""

    name: str
    type: str
    default: Any
    after: str


def insert_columns(df: DataFrame, new_columns: Sequence[NewColumn]) -> DataFrame:
    """Insert typed constant columns after chosen columns, keeping the others in order.

    Several columns may follow the same anchor; they appear in the order
    given. An unknown anchor, or a name that is already used, is an error.
    """
    existing = list(df.columns)
    taken = set(existing)
    for c in new_columns:
        if c.after not in existing:
            raise ValueError(f"unknown anchor column {c.after!r}")
        if c.name in taken:
            raise ValueError(f"column name {c.name!r} is already used")
        taken.add(c.name)
    order = []
    for name in existing:
        order.append(F.col(name))
        for c in new_columns:
            if c.after == name:
                order.append(F.lit(c.default).cast(c.type).alias(c.name))
    return df.select(*order)


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``target_rows`` and whether they match.

    Both counts come from one aggregate over the two inputs tagged by side.
    """
    tagged = (source.select(F.lit(True).alias("_src"))
              .unionByName(target.select(F.lit(False).alias("_src"))))
    counts = tagged.agg(F.count_if(F.col("_src")).alias("source_rows"),
                        F.count_if(~F.col("_src")).alias("target_rows"))
    return counts.withColumn("matches", F.col("source_rows") == F.col("target_rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, rows, NULLs and distinct non-NULL values.

    Each column is counted by itself, from a scan that reads no other, and its
    values are combined before they are shuffled.
    """
    def profile(position: int, name: str) -> DataFrame:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
        n_nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
        return values.agg(F.lit(name).alias("column_name"), F.lit(position).alias("position"),
                          F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                          F.coalesce(n_nulls, F.lit(0)).alias("n_nulls"), F.count("value").alias("n_distinct"))

    return reduce(DataFrame.unionByName, [profile(i, name) for i, name in enumerate(df.columns, 1)])
