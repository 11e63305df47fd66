"""Stream jobs against the batch jobs and plain queries that compute the same rows."""

from pyspark.sql import functions as F

from driftwood.plans import message_reports as reports
from driftwood.plans import payload_jobs as payloads
from driftwood.plans import stream_jobs as streams

KEY = ["topic", "partition", "offset"]


def same(left, right):
    assert sorted(map(repr, left.collect())) == sorted(map(repr, right.select(*left.columns).collect()))


def test_avro_clicks_are_those_that_decode(spark, sf001):
    decoded = reports.decode_avro(spark, sf001).where("error IS NULL")
    same(streams.consume_avro_clicks(spark, sf001).select(*KEY, "email", "uri", "number", "referrer"), decoded)


def test_json_clicks_are_those_with_all_keys(spark, sf001):
    found = streams.consume_json_clicks(spark, sf001)
    decoded = reports.decode_json(spark, sf001)
    same(found.select(*KEY, "email", "uri"), decoded.join(found.select(*KEY), KEY, "left_semi"))
    valid = reports.validate_required_keys(spark, sf001).where("status = 'ok'")
    assert valid.join(found, KEY, "left_anti").isEmpty()


def test_purchases_add_up_to_the_totals(spark, sf001):
    totals = reports.purchase_totals_by_currency(spark, sf001)
    amounts = [c for c, kind in totals.dtypes if kind in ("bigint", "decimal(38,0)") and "total" in c]
    got = streams.consume_purchases(spark, sf001).agg(F.sum("amount")).first()[0]
    assert got == totals.agg(F.sum(amounts[0])).first()[0]


def test_replay_and_dedupe_give_each_message_once(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    replayed = streams.replay_messages(spark, sf001)
    topics = [r.topic for r in replayed.select("topic").distinct().collect()]
    same(replayed.select(*KEY), messages.where(F.col("topic").isin(topics)).select(*KEY).distinct())
    same(streams.dedupe_messages(spark, sf001).select(*KEY), messages.select(*KEY).distinct())


def test_text_messages_have_a_status_each(spark, sf001):
    found = streams.consume_text_messages(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/messages.parquet").where("topic = 'iterations'")
    assert found.count() == texts.select(*KEY).distinct().count()
    assert found.where("(status = 'ok') != (text IS NOT NULL)").isEmpty()


def test_published_messages_are_the_encoded_records(spark, sf001):
    clicks = sorted(r.click_id for r in spark.read.parquet(f"{sf001}/click_events.parquet").select("click_id").distinct().collect())
    found = {(r.click_id, r.n, bytes(r.value)) for r in streams.publish_text_messages(spark, sf001).collect()}
    assert found == {(click, n, f"Message {n} sent to topic".encode()) for n, click in enumerate(clicks)}
    avro = payloads.encode_avro_job(spark, sf001).where("payload IS NOT NULL")
    published = streams.publish_clicks_avro(spark, sf001)
    assert published.count() == avro.count()
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet").select("purchase_id").distinct()
    assert streams.publish_purchases_json(spark, sf001).count() == purchases.count()


def test_running_counts_match_the_poll_log(spark, sf001):
    polls = reports.triage_messages(spark, sf001).where("status = 'ok'").groupBy("group_id").count()
    found = streams.running_counts(spark, sf001)
    number = next(c for c in found.columns if c != "group_id")
    same(found.select("group_id", F.col(number).alias("count")), polls)
