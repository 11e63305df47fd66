"""The bucketed ordered operators agree with plain windows (small buckets force many)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from driftwood.operators.sequence import key_gaps, number_rows, number_values, running_max_before, running_sum_before


def _frame(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for k in rng.sample(range(0, 500), 200):
            rows.append((g, k, rng.randint(0, 1000)))
    rows.append(("a", rows[0][1], rows[0][2]))  # an exact repeat
    return spark.createDataFrame(rows, "g string, k long, v long")


def test_number_rows_matches_row_number(spark):
    df = _frame(spark)
    got = number_rows(df, ["g"], "k", width=16, distinct=True).select("g", "k", "position")
    want = df.dropDuplicates(["g", "k"]).select(
        "g", "k", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).cast("bigint").alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_max_matches_window(spark):
    df = _frame(spark)
    got = running_max_before(df, ["g"], "k", "v", "m", width=16, distinct=True).select("g", "k", "m")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.dropDuplicates(["g", "k"]).select("g", "k", F.max("v").over(w).alias("m"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sum_matches_window(spark):
    df = _frame(spark).dropDuplicates(["g", "k"])
    got = running_sum_before(df, ["g"], "k", "v", "s", width=16).select("g", "k", "s")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "k", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_key_gaps_matches_lead(spark):
    df = _frame(spark)
    got = key_gaps(df, ["g"], "k", width=16).select("g", "after_key", "before_key")
    d = df.select("g", "k").distinct()
    want = (d.select("g", F.col("k").alias("after_key"),
                     F.lead("k").over(Window.partitionBy("g").orderBy("k")).alias("before_key"))
            .where(F.col("before_key") - F.col("after_key") > 1))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sparse_values_are_numbered_over_many_ranges(spark):
    rng = random.Random(8)
    values = [rng.randrange(-(1 << 62), 1 << 62) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values * 2], "v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_values(df, "v", "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in got) == [(v, n) for n, v in enumerate(sorted(values[:-1]))]
