"""The backfill stopped at every step: each row can be read once, before and after the next run."""

import glob
import os

import pytest

from driftwood.operators.lake import ALL_DAYS, ALL_MONTHS
from driftwood.sources import lake

DAYS = {"2021/02/03": [1, 2], "2021/02/30": [3], "2021/03/01": [4, 5, 6]}
CHOSEN = (["2021"], ALL_MONTHS, ALL_DAYS)


def lay_out(spark, root):
    for day, ids in DAYS.items():
        os.makedirs(f"{root}/{day}")
        for i in ids:
            spark.createDataFrame([(i, "old")], "record_id long, extracted_at string").toPandas().to_parquet(f"{root}/{day}/{i}.parquet")


def ids(spark, root):
    return sorted(r.record_id for r in lake.read_date_tree(spark, root, *CHOSEN).collect())


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", range(1, 6))
def test_a_stop_loses_and_repeats_nothing(spark, scratch, monkeypatch, step):
    root, calls, plain = f"{scratch}/lake", [], {"_hide": lake._hide, "move_files": lake.move_files}
    lay_out(spark, root)

    def stopping(name):
        def run(*args):
            calls.append(name)
            if len(calls) == step:
                if name == "move_files":  # some tasks were done
                    plain[name](args[0].limit(2))
                raise Stopped(name)
            plain[name](*args)
        return run

    for name in plain:
        monkeypatch.setattr(lake, name, stopping(name))
    with pytest.raises(Stopped):
        lake.backfill_path_date(spark, root, *CHOSEN, f"{scratch}/staging")
    assert ids(spark, root) == [1, 2, 3, 4, 5, 6]
    for name, function in plain.items():
        monkeypatch.setattr(lake, name, function)
    # A file that arrives now is rewritten with the others.
    spark.createDataFrame([(7,)], "record_id long").toPandas().to_parquet(f"{root}/2021/03/01/7.parquet")
    report = lake.backfill_path_date(spark, root, *CHOSEN, f"{scratch}/staging")
    assert {r.path: r.n_rows for r in report.collect() if r.n_rows} == {"2021/02/03": 2, "2021/02/30": 1, "2021/03/01": 4}
    rows = lake.read_date_tree(spark, root, *CHOSEN).collect()
    assert sorted((r.record_id, r.extracted_at) for r in rows) == [
        (i, None if i == 3 else "2021-02-03 00:00:00" if i < 3 else "2021-03-01 00:00:00") for i in range(1, 8)]
    # Readers that know nothing of hidden files see the same.
    assert spark.read.parquet(*glob.glob(f"{root}/2021/*/*")).count() == 7
