"""Small files of different schemas merged into one dataset."""

import datetime as dt
import io
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftwood.operators.unified_files import Unfit, fitted, read_files
from driftwood.plans import lake_jobs
from driftwood.sources.merged_files import files_set_aside, merge_files, read_merged

COLUMNS = "id bigint, cents bigint, at timestamp, fee decimal(14,4)"
UTC = pa.timestamp("us", "UTC")
NOON = dt.datetime(2021, 3, 4, 12, tzinfo=dt.timezone.utc)


def parquet_file(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


@pytest.mark.parametrize("values,target,expected", [
    (pa.array(["12", " +7", None]), pa.int64(), [12, 7, None]),
    (pa.array(["0x1F"]), pa.int64(), None),
    (pa.array(["1.5"]), pa.int64(), None),
    (pa.array([1 << 63], pa.uint64()), pa.int64(), None),
    (pa.array([3.0]), pa.int64(), [3]),
    (pa.array([3.5]), pa.int64(), None),
    (pa.array([Decimal("5.00")]), pa.int64(), [5]),
    (pa.array([Decimal("5.25")]), pa.int64(), None),
    (pa.array([Decimal("5.25")]), pa.decimal128(14, 4), [Decimal("5.2500")]),
    (pa.array([Decimal("5.00001")]), pa.decimal128(14, 4), None),
    (pa.array([7]), pa.decimal128(14, 4), [Decimal("7.0000")]),
    (pa.array([10 ** 11]), pa.decimal128(14, 4), None),
    (pa.array([0, 1]), pa.bool_(), [False, True]),
    (pa.array([2]), pa.bool_(), None),
    (pa.array(["2021-03-04T12:00:00", "2021-03-04T14:00:00+02:00", "2021-03-04T12:00:00Z", None]), UTC, [NOON, NOON, NOON, None]),
    (pa.array(["noon"]), UTC, None),
    (pa.array([dt.date(2021, 3, 4)]), UTC, [NOON.replace(hour=0)]),
    (pa.array([dt.datetime(2021, 3, 4, 12)], pa.timestamp("ms")), UTC, [NOON]),
    (pa.array([1], pa.timestamp("ns")), UTC, None),
    (pa.array([5]), UTC, None),
    (pa.array([None, None]), UTC, [None, None]),
])
def test_values_fit_exactly_or_not_at_all(values, target, expected):
    if expected is None:
        with pytest.raises((Unfit, pa.ArrowException)):
            fitted(values, target)
    else:
        assert fitted(values, target).to_pylist() == expected


def test_files_are_merged_whole_and_once(spark, scratch):
    early = [("x/2021/02/30/1.parquet", parquet_file(id=["1", "1"], cents=pa.array([5, 5], pa.int32()))),
             ("x/2021/03/04/1.parquet", parquet_file(id=[2], at=[dt.date(2021, 3, 4)], fee=[Decimal("1.50")])),
             ("x/2021/03/04/2.parquet", parquet_file(id=[3], cents=[1.0])), ("x/2021/03/04/3.parquet", parquet_file(id=[4], other=[1])),
             ("x/2021/03/04/4.parquet", parquet_file(id=["5", "five"])), ("x/2021/03/04/5.parquet", b"PAR1"),
             ("x/2021/03/04/6.parquet", None), ("x/2021/03/04/_7.parquet", parquet_file(id=[7])), ("x/8.parquet", parquet_file(id=[8]))]
    late = ("x/2021/03/04/9.parquet", parquet_file(id=[9]))
    for files in (early, early, [late, *early]):
        merge_files(spark, spark.createDataFrame(files, "file_path string, content binary"), f"{scratch}/merged", COLUMNS, frozenset({"cents"}))
    found = read_merged(spark, f"{scratch}/merged", COLUMNS).selectExpr("file_path", "id", "cents", "string(at)", "string(fee)", "extracted_at")
    day = "2021-03-04 00:00:00"
    assert sorted(map(tuple, found.collect())) == [
        ("x/2021/02/30/1.parquet", 1, 5, None, None, None), ("x/2021/02/30/1.parquet", 1, 5, None, None, None),
        ("x/2021/03/04/1.parquet", 2, None, day, "1.5000", day), ("x/2021/03/04/9.parquet", 9, None, None, None, day)]
    assert {r.file_path[-9]: r.reason for r in files_set_aside(spark, f"{scratch}/merged").collect()} == {
        "2": "unclear_unit", "3": "unknown_column", "4": "inexact_value", "5": "unreadable", "6": "unreadable"}
    assert files_set_aside(spark, f"{scratch}/merged").count() == 5


def test_every_readable_row_of_the_extract_is_there(spark, sf001):
    expected = 0
    for row in spark.read.parquet(f"{sf001}/extract_files.parquet").collect():
        folders, name = row.file_path.split("/")[-4:-1], row.file_path.split("/")[-1]
        if [len(f) for f in folders] == [4, 2, 2] and "".join(folders).isdigit() and name.endswith(".parquet") and name[0] not in "_.":
            try:
                table = pq.read_table(io.BytesIO(row.content))
            except (pa.ArrowException, OSError):
                continue
            if "amount_cents" not in table.column_names or not pa.types.is_floating(table.schema.field("amount_cents").type):
                expected += len(table)
    assert lake_jobs.unify_extract_files(spark, sf001).count() == expected > 0


def test_rows_of_a_few_files_are_held_at_a_time():
    content = parquet_file(id=pa.array([7] * 100_000))  # 0.8 MB of ids that the file stores once
    files = pa.record_batch({"file_path": [f"x/2021/03/04/{n}.parquet" for n in range(50)], "content": [content] * 50})
    before, held, rows = pa.total_allocated_bytes(), 0, 0
    for batch in read_files(iter([files]), pa.schema({"id": pa.int64()}), frozenset()):
        held, rows = max(held, pa.total_allocated_bytes() - before), rows + len(batch)
    assert rows == 50 * 100_000
    assert held < 50_000_000 < rows * 16
