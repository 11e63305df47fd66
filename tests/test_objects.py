"""Listing a bucket level by level and purging it, on files the test makes."""

import os

import pytest

from driftwood.plans.object_jobs import purge_objects
from driftwood.sources.objects import list_objects

KEYS = ["logs/a_tmp.txt", "logs/a.txt", "logs/2024/01/b_tmp", "logs/2024/x_tmp/c.txt", "logs2/_tmp/.hidden", "logs2/keep",
        "Logs/d_tmp", "exports/e_tmp", "logs_archive/2020/é _tmp.gz", "logs_archive/f_TMP", "logs%20/g_tmp"]


@pytest.fixture()
def bucket(scratch):
    for key in [*KEYS, *(f"logs/flat/{n}" for n in range(300))]:
        path = f"{scratch}/bucket/{key}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("x" * (len(key) % 3))
    os.makedirs(f"{scratch}/bucket/logs/empty_tmp")
    return f"{scratch}/bucket"


def keys(df):
    return sorted(r.key for r in df.collect())


def test_a_prefix_is_text_and_all_levels_are_listed(spark, bucket):
    flat = [f"logs/flat/{n}" for n in range(300)]
    assert keys(list_objects(spark, bucket)) == sorted(KEYS + flat)
    assert keys(list_objects(spark, bucket, "logs")) == sorted([k for k in KEYS if k.startswith("logs")] + flat)
    assert keys(list_objects(spark, bucket, "logs/2024/x")) == ["logs/2024/x_tmp/c.txt"]
    assert keys(list_objects(spark, bucket, "nothing/here")) == []
    sizes = {r.key: r["size"] for r in list_objects(spark, bucket, "logs2").collect()}
    assert sizes == {k: len(k) % 3 for k in KEYS if k.startswith("logs2")}


def test_a_purge_leaves_exactly_the_rest(spark, bucket, scratch):
    matching = [k for k in KEYS if k.startswith("logs") and "_tmp" in k]
    listing = list_objects(spark, bucket, "logs").unionByName(spark.createDataFrame(
        [("logs/empty_tmp/", 0, None), ("logs/2024/x_tmp/", 0, None), ("logs/../_tmp", 1, None)], "key string, size long, modified_at timestamp"))
    with pytest.raises(ValueError):
        purge_objects(spark, bucket, "logs", "", f"{scratch}/none", listing)
    planned = purge_objects(spark, bucket, "logs", "_tmp", f"{scratch}/plan", listing)
    assert keys(planned.where("status = 'would_delete'")) == sorted([*matching, "logs/empty_tmp/", "logs/2024/x_tmp/"])
    assert len(keys(list_objects(spark, bucket))) == len(KEYS) + 300
    for run in ("first", "again"):
        audit = {r.key: r.status for r in purge_objects(spark, bucket, "logs", "_tmp", f"{scratch}/{run}", listing if run == "first" else None, dry_run=False).collect()}
        assert audit == ({**dict.fromkeys([*matching, "logs/empty_tmp/", "logs/2024/x_tmp/"], "deleted"), "logs/../_tmp": "refused"}
                         if run == "first" else {})
    assert keys(list_objects(spark, bucket)) == sorted({*KEYS} - {*matching} | {f"logs/flat/{n}" for n in range(300)})
    assert not os.path.exists(f"{bucket}/logs/empty_tmp")
