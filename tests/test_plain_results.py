"""Jobs against the same results worked out in plain Python, row by row."""

import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from driftwood.plans import lake_jobs, message_reports, payload_jobs
from tests.oracle import canonical


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def same(df, expected):
    assert canonical(map(tuple, df.collect())) == canonical(expected)


def json_object(text):
    """The object in ``text`` if that is all there is; of a repeated key the last value counts."""
    def refuse(_):
        raise ValueError

    try:
        found = json.loads(text, parse_constant=refuse)
    except (ValueError, TypeError, UnicodeDecodeError):
        return None
    return found if isinstance(found, dict) else None


def messages_of(tables, topic):
    return {(m["partition"], m["offset"]): m for m in rows(tables, "messages") if m["topic"] == topic}.values()


def documents(tables):
    found = {(d["collection"], d["doc_id"]): json_object(d["body"]) for d in rows(tables, "collection_docs") if json_object(d["body"]) is not None}
    return [(collection, doc_id, doc) for (collection, doc_id), doc in found.items()]


def text(value):
    return value if isinstance(value, str) else None


def is_int(value):
    return isinstance(value, int) and not isinstance(value, bool)


def employees(tables):
    for collection, doc_id, doc in documents(tables):
        if collection == "employees":
            account, age, skills = doc.get("account"), doc.get("age"), doc.get("skills")
            age = int(age) if is_int(age) or isinstance(age, str) and re.fullmatch("[0-9]+", age) else None
            yield (doc_id, text(doc.get("name")), text(doc.get("segment")), text(account.get("nation")) if isinstance(account, dict) else None,
                   age, len(skills) if isinstance(skills, list) else None)


def test_schema_drift_report(spark, tables):
    times = defaultdict(list)
    for message in messages_of(tables, "clicks.json"):
        if (doc := json_object(message["value"])) is not None:
            times[",".join(sorted(doc))].append(message["timestamp"])
    same(message_reports.schema_drift_report(spark, tables).select("key_set", "n_messages"), [(k, len(t)) for k, t in times.items()])
    spans = {r.key_set: (r.last_time - r.first_time) for r in message_reports.schema_drift_report(spark, tables).collect()}
    assert spans == {k: max(t) - min(t) for k, t in times.items()}


def test_compare_throughput(spark, tables):
    groups = defaultdict(list)
    for poll in sorted(rows(tables, "poll_log"), key=lambda p: p["poll_id"]):
        groups[poll["group_id"]].append(poll)
    expected = []
    for group, polls in groups.items():
        got = [(p["polled_at"] - polls[0]["polled_at"]).total_seconds() for p in polls if p["error"] is None and p["value"] is not None]
        elapsed = got[-1] if got else None
        expected.append((group, len(got), elapsed, len(got) / elapsed if elapsed else None, got[99] if len(got) > 99 else None))
    same(message_reports.compare_throughput(spark, tables), expected)


def test_encode_json(spark, tables):
    names = ["username", "currency", "amount"]
    found = [(r.purchase_id, json.loads(r.value, object_pairs_hook=list)) for r in payload_jobs.encode_json_job(spark, tables).collect()]
    expected = [(p["purchase_id"], [(n, p[n]) for n in names]) for p in rows(tables, "purchases")]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def attribute_maps(tables):
    maps = defaultdict(dict)
    for a in sorted(rows(tables, "click_attributes"), key=lambda a: a["attr_seq"]):
        maps[a["click_id"]][a["page"]] = (a["element"], a["content"])
    return maps


def test_page_popularity(spark, tables):
    counts = Counter((page, entry[0]) for pages in attribute_maps(tables).values() for page, entry in pages.items())
    same(payload_jobs.click_page_popularity(spark, tables), [(*k, n) for k, n in counts.items()])


def test_avro_archive_holds_all_complete_clicks(spark, tables):
    maps, expected = attribute_maps(tables), []
    for click in {c["click_id"]: c for c in rows(tables, "click_events")}.values():
        fields, pages = [click[n] for n in ("email", "timestamp", "uri", "number")], maps.get(click["click_id"], {})
        if None not in fields and not any(None in entry for entry in pages.values()):
            expected.append((*fields, sorted(pages.items())))
    found = [(r.email, r.timestamp, r.uri, r.number, sorted((k, tuple(v)) for k, v in r.attributes.items()))
             for r in payload_jobs.write_avro_archive(spark, tables).collect()]
    assert sorted(found) == sorted(expected)


def test_top_users(spark, tables):
    decoded = message_reports.decode_json(spark, tables).select("email").collect()
    decoded += message_reports.decode_avro(spark, tables).where("error IS NULL").select("email").collect()
    users = Counter(r.email.strip().lower() for r in decoded if r.email and r.email.strip())
    ranked = sorted(users.items(), key=lambda u: (-u[1], u[0]))[:10]
    same(message_reports.top_users_by_messages(spark, tables), [(i, user, n) for i, (user, n) in enumerate(ranked, 1)])


def test_latest_records(spark, tables):
    days = defaultdict(set)
    for row in rows(tables, "lake_rows"):
        path = re.search(r"/(\d{4})/(\d{2})/(\d{2})/[^/]*$", row["file_path"])
        if path and path.groups() not in (("2021", "02", "30"), ("2019", "04", "31")):
            days[row["record_id"]].add("-".join(path.groups()) + " 00:00:00")
    same(lake_jobs.upsert_latest_records(spark, tables).select("record_id", "extracted_at", "n_days"),
         [(record, max(found), len(found)) for record, found in days.items()])
