"""Ordered operations within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(key)`` sends every row of a group
to one task. When one topic partition or consumer group holds a third of all
rows, that task becomes the whole job. The operators here split each group
into *buckets* of consecutive key values (``floor(key / width)``), run the
window inside each bucket, and carry the effect of earlier buckets through a
small per-bucket summary (one row per bucket) that is combined with a prefix
window and joined back. Buckets are bounded by ``width`` distinct keys, so no
task ever holds more than one bucket per group at once, however large the
group.

All operators expect ``key`` to be an integral column that is unique within a
group once duplicates are dropped (a message offset within a topic
partition, a poll id within a consumer group). With ``distinct=True`` exact
duplicate keys are dropped first, inside the same shuffle the windows use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.sources.work_tables import written

DEFAULT_BUCKET_WIDTH = 1 << 16

_BUCKET = "_seq_bucket"


def _whole_group(group: Sequence[str]) -> Window:
    # The per-bucket summaries hold one row per bucket, so a window over a
    # whole group (or over everything, for an empty group) stays small.
    return Window.partitionBy(*group) if group else Window.partitionBy()


def _bucketed(df: DataFrame, group: Sequence[str], key: str, width: int,
              distinct: bool) -> DataFrame:
    out = df.withColumn(_BUCKET, F.floor(F.col(key) / F.lit(width)))
    if distinct:
        # The bucket is a function of the key, so adding it to the
        # de-duplication keys changes nothing, but lets the window below reuse
        # the hash partitioning of this step instead of shuffling again.
        out = out.dropDuplicates([*group, _BUCKET, key])
    return out


def number_rows(df: DataFrame, group: Sequence[str], key: str, out: str = "position",
                start: int = 0, width: int = DEFAULT_BUCKET_WIDTH,
                distinct: bool = False) -> DataFrame:
    """Number the rows of each group by ascending ``key``, from ``start``.

    Equivalent to ``row_number() - 1 + start`` over
    ``Window.partitionBy(group).orderBy(key)``.
    """
    group = list(group)
    b = _bucketed(df, group, key, width, distinct)
    ranked = b.withColumn("_seq_rn", F.row_number().over(
        Window.partitionBy(*group, _BUCKET).orderBy(key)))
    sizes = ranked.groupBy(*group, _BUCKET).agg(F.max("_seq_rn").alias("_seq_n"))
    before = _whole_group(group).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    bases = sizes.select(*group, _BUCKET,
                         F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_base"))
    return (ranked.join(bases, [*group, _BUCKET])
            .withColumn(out, (F.col("_seq_base") + F.col("_seq_rn") - 1 + start).cast("bigint"))
            .drop(_BUCKET, "_seq_rn", "_seq_base"))


def number_values(df: DataFrame, key: str, out: str) -> DataFrame:
    """Number the distinct values of ``key`` from 0 in ascending order, however sparse they are.

    Values are sorted over tasks by sampled ranges, so each task has its share. A
    value's number is its place in its range plus the sizes of the ranges before.
    Nulls are left out.
    """
    # Copies of a value share a range, so that dropping them takes no other shuffle. The running
    # number holds the range in its upper bits and the place in the lower 33.
    placed = written(df.where(F.col(key).isNotNull()).select(key).repartitionByRange(key).dropDuplicates([key])
                     .sortWithinPartitions(key).withColumn("_seq_at", F.monotonically_increasing_id()), "numbered-values")
    in_range = F.shiftright("_seq_at", 33)
    # One row per range.
    ranges = placed.groupBy(in_range.alias("_seq_range")).agg(F.count("*").alias("_seq_n"))
    before = Window.orderBy("_seq_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.select("_seq_range", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_base"))
    return (placed.join(F.broadcast(bases), in_range == F.col("_seq_range"))
            .select(key, (F.col("_seq_base") + F.col("_seq_at").bitwiseAND((1 << 33) - 1)).alias(out)))


def number_in_order(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each group from 0 by ``order``, columns of any type that leave no ties.

    All rows are sorted over tasks by sampled ranges, so a large group takes many
    tasks. A row's number is its place in its range plus the group's rows in the
    ranges before. ``group`` holds no nulls.
    """
    group = list(group)
    placed = written(df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                     .withColumn("_seq_at", F.monotonically_increasing_id()), "numbered-rows")
    placed = placed.withColumn("_seq_range", F.shiftright("_seq_at", 33))
    parts = placed.groupBy(*group, "_seq_range").agg(F.min("_seq_at").alias("_seq_first"), F.count("*").alias("_seq_n"))
    before = _whole_group(group).orderBy("_seq_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(*group, "_seq_range", (F.coalesce(F.sum("_seq_n").over(before), F.lit(0)) - F.col("_seq_first")).alias("_seq_base"))
    return (placed.join(bases, [*group, "_seq_range"]).withColumn(out, F.col("_seq_at") + F.col("_seq_base"))
            .drop("_seq_at", "_seq_range", "_seq_base"))


def running_max_before(df: DataFrame, group: Sequence[str], key: str, value: str,
                       out: str, width: int = DEFAULT_BUCKET_WIDTH,
                       distinct: bool = False) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the group with a lower key.

    NULL for the first row of a group (and where all earlier values are NULL).
    """
    group = list(group)
    b = _bucketed(df, group, key, width, distinct)
    inside = b.withColumn("_seq_in", F.max(value).over(
        Window.partitionBy(*group, _BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)))
    peaks = inside.groupBy(*group, _BUCKET).agg(F.max(value).alias("_seq_peak"))
    before = _whole_group(group).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = peaks.select(*group, _BUCKET, F.max("_seq_peak").over(before).alias("_seq_prev"))
    return (inside.join(carried, [*group, _BUCKET])
            .withColumn(out, F.greatest("_seq_in", "_seq_prev"))
            .drop(_BUCKET, "_seq_in", "_seq_prev"))


def running_sum_before(df: DataFrame, group: Sequence[str], key: str, value: str,
                       out: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the group with a lower key; 0 for the first."""
    group = list(group)
    b = _bucketed(df, group, key, width, distinct=False)
    inside = b.withColumn("_seq_in", F.sum(value).over(
        Window.partitionBy(*group, _BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)))
    sums = b.groupBy(*group, _BUCKET).agg(F.sum(value).alias("_seq_sum"))
    before = _whole_group(group).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = sums.select(*group, _BUCKET, F.sum("_seq_sum").over(before).alias("_seq_prev"))
    return (inside.join(carried, [*group, _BUCKET])
            .withColumn(out, F.coalesce("_seq_in", F.lit(0)) + F.coalesce("_seq_prev", F.lit(0)))
            .drop(_BUCKET, "_seq_in", "_seq_prev"))


def consecutive_keys(df: DataFrame, group: Sequence[str], key: str, width: int = DEFAULT_BUCKET_WIDTH,
                     distinct: bool = True) -> DataFrame:
    """Each distinct key of a group with the next greater one: ``group..., after_key, before_key``.

    Pairs inside a bucket come from a ``lead`` window per bucket; pairs that
    straddle buckets come from the last key of one non-empty bucket and the
    first key of the next.
    """
    group = list(group)
    b = _bucketed(df.select(*group, key), group, key, width, distinct)
    inner = (b.withColumn("before_key", F.lead(key).over(
                Window.partitionBy(*group, _BUCKET).orderBy(key)))
             .where(F.col("before_key").isNotNull())
             .select(*group, F.col(key).alias("after_key"), "before_key"))
    edges = b.groupBy(*group, _BUCKET).agg(F.min(key).alias("_seq_lo"), F.max(key).alias("_seq_hi"))
    across = (edges.withColumn("before_key", F.lead("_seq_lo").over(
                  _whole_group(group).orderBy(_BUCKET)))
              .where(F.col("before_key").isNotNull())
              .select(*group, F.col("_seq_hi").alias("after_key"), "before_key"))
    return inner.unionByName(across)


def key_gaps(df: DataFrame, group: Sequence[str], key: str, width: int = DEFAULT_BUCKET_WIDTH,
             distinct: bool = True) -> DataFrame:
    """The pairs ``a < b`` of :func:`consecutive_keys` with ``b - a > 1``."""
    pairs = consecutive_keys(df, group, key, width, distinct)
    return pairs.where(F.col("before_key") - F.col("after_key") > 1)


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, percents: Sequence[int],
                      width: int = 1 << 20) -> DataFrame:
    """Per group, the value at rank ``ceil(percent / 100 * rows)`` as ``p<percent>``.

    ``value`` is integral and never NULL. Rows are first counted per range of
    ``width`` values; the running count shows which range holds a rank, and only
    there single values are counted. So no task holds more than the ranges of a
    group or the distinct values of one range.
    """
    group = list(group)
    ranged = df.select(*group, value, F.floor(F.col(value) / width).alias(_BUCKET))
    upto = Window.partitionBy(*group).orderBy(_BUCKET)
    rows = F.sum("_n").over(Window.partitionBy(*group))
    ranks = F.array(*[F.struct(F.lit(p).alias("percent"), F.ceil(rows * p / F.lit(100)).alias("rank"))
                      for p in percents])
    wanted = (ranged.groupBy(*group, _BUCKET).agg(F.count("*").alias("_n"))
              .select(*group, _BUCKET, (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), "_n", ranks.alias("_ranks"))
              .select("*", F.inline("_ranks"))
              .where(F.col("rank").between(F.col("_before") + 1, F.col("_before") + F.col("_n")))
              .select(*group, _BUCKET, "percent", (F.col("rank") - F.col("_before")).alias("rank")))
    inside = Window.partitionBy(*group, _BUCKET).orderBy(value)
    values = (ranged.join(wanted.select(*group, _BUCKET), [*group, _BUCKET], "left_semi")
              .groupBy(*group, _BUCKET, value).agg(F.count("*").alias("_n"))
              .withColumn("_upto", F.sum("_n").over(inside)))
    found = (values.join(wanted, [*group, _BUCKET])
             .where(F.col("rank").between(F.col("_upto") - F.col("_n") + 1, F.col("_upto"))))
    return found.groupBy(*group).agg(*[F.max(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}")
                                       for p in percents])
