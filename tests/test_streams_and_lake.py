"""Restart behaviour of stream consumers and the staged lake backfill, on data the tests build."""

import os

from pyspark.sql import functions as F

from driftwood.operators.lake import ALL_DAYS, ALL_MONTHS
from driftwood.plans.stream_jobs import resume_consumer_run
from driftwood.sources.lake import backfill_path_date, read_date_tree
from driftwood.sources.streams import stream_parquet
from driftwood.streaming.consumers import consume_in_batches
from driftwood.sources.streams import read_sink, run_available

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _messages(spark, offsets, partition=0):
    rows = [(None, f"m{o}".encode(), "t", partition, o, None) for o in offsets]
    return spark.createDataFrame(rows, ENVELOPE)


def test_resume_continues_without_loss_or_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _messages(spark, range(0, 30)).write.mode("append").parquet(landing)
    _messages(spark, list(range(25, 40)) + [5]).write.mode("append").parquet(landing)  # re-deliveries
    source = stream_parquet(spark, landing, spark.createDataFrame([], ENVELOPE).schema)
    first = resume_consumer_run(spark, source, "audit", f"{scratch}/groups", "t")
    assert first.count() == 40
    _messages(spark, range(38, 60)).write.mode("append").parquet(landing)
    source = stream_parquet(spark, landing, spark.createDataFrame([], ENVELOPE).schema)
    second = resume_consumer_run(spark, source, "audit", f"{scratch}/groups", "t")
    assert second.count() == 60
    assert second.select("offset").distinct().count() == 60
    other = resume_consumer_run(spark, source, "other", f"{scratch}/groups", "t")
    assert sorted(other.collect()) == sorted(second.collect())


def test_batches_hold_at_most_ten(spark, scratch):
    landing = os.path.join(scratch, "landing")
    offs = [o for o in range(0, 400) if o % 7 != 3]
    _messages(spark, offs, 0).unionByName(_messages(spark, offs[:50], 1)).write.mode("append").parquet(landing)
    _messages(spark, range(400, 455), 0).write.mode("append").parquet(landing)
    source = stream_parquet(spark, landing, spark.createDataFrame([], ENVELOPE).schema, 1)
    run_available(consume_in_batches(source, f"{scratch}/sink", f"{scratch}/ck", size=10))
    out = read_sink(spark, f"{scratch}/sink", "topic string, partition int, offset bigint, batch_id bigint")
    assert out.count() == len(offs) + 50 + 55
    assert out.select("topic", "partition", "offset").distinct().count() == out.count()
    assert out.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 10


def _lake(spark, root):
    # made-up extract rows laid out as day folders for the test
    days = {"2021/02/03": [(1, "open"), (2, "settled")], "2021/02/30": [(3, "open")],
            "2020/7/4": [(4, "open")], "2024/02/29": [(5, "void")]}
    for folder, rows in days.items():
        df = spark.createDataFrame(rows, "record_id long, status string")
        if folder == "2021/02/03":
            df = df.withColumn("channel", F.lit("web"))
        df.coalesce(1).write.parquet(f"{root}/{folder}_tmpwrite")
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        for name in os.listdir(f"{root}/{folder}_tmpwrite"):
            if name.endswith(".parquet"):
                os.rename(f"{root}/{folder}_tmpwrite/{name}", f"{root}/{folder}/{name}")
    with open(f"{root}/2021/02/03/README.txt", "w") as fh:
        fh.write("kept")


def test_backfill_rewrites_selected_days_once(spark, scratch):
    root = os.path.join(scratch, "lake")
    _lake(spark, root)
    years = ["2021", "2024"]
    report = backfill_path_date(spark, root, years, ALL_MONTHS, ALL_DAYS, f"{scratch}/staging")
    status = {r.path: (r.status, r.n_rows) for r in report.collect()}
    assert status["2021/02/03"] == ("present", 2)
    assert status["2021/02/30"] == ("invalid_date", 1)
    assert status["2024/02/29"] == ("present", 1)
    assert status["2021/02/04"] == ("missing", 0)
    backfill_path_date(spark, root, years, ALL_MONTHS, ALL_DAYS, f"{scratch}/staging")
    rows = read_date_tree(spark, root, years, ALL_MONTHS, ALL_DAYS)
    got = sorted((r.record_id, r.extracted_at, r.channel) for r in rows.collect())
    assert got == [(1, "2021-02-03 00:00:00", "web"), (2, "2021-02-03 00:00:00", "web"),
                   (3, None, None), (5, "2024-02-29 00:00:00", None)]
    assert os.path.exists(f"{root}/2021/02/03/README.txt")
    assert len([n for n in os.listdir(f"{root}/2020/7/4") if n.endswith(".parquet")]) == 1
