"""Typed tables from schemaless documents, against a plain version in Python."""

import json
from driftwood.sources.collections import load_collections
from driftwood.sources.tabulated import tabulate, unpivoted


def plain(documents):
    """``documents`` is {(collection, doc_id): object}; gives {(collection, doc_id, column): (type, value)}."""
    cells, kinds = {}, {}

    def walk(key, prefix, obj):
        for name, value in obj.items():
            if isinstance(value, dict):
                walk(key, f"{prefix}{name}.", value)
            elif value is not None:
                cells[*key, prefix + name] = value
                kinds.setdefault((key[0], prefix + name), []).append(value)

    for key, obj in documents.items():
        walk(key, "", obj)

    def type_of(values):
        if all(isinstance(v, bool) for v in values):
            return "BOOLEAN"
        if any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in values):
            return "STRING"
        return "BIGINT" if all(v == int(v) and -2 ** 63 <= v < 2 ** 63 for v in values) else "DOUBLE"

    types = {column: type_of(values) for column, values in kinds.items()}
    return {key: (types[key[0], key[2]], value) for key, value in cells.items()}


def read(df):
    def value(row):
        if row.column_type in ("BIGINT", "DOUBLE"):
            return float(row.value) if row.column_type == "DOUBLE" else int(row.value)
        return row.value == "true" if row.column_type == "BOOLEAN" else row.value

    return {(r.collection, r.doc_id, r.column_name): (r.column_type, value(r)) for r in df.collect()}


def same(found, expected):
    assert set(found) == set(expected)
    for key, (kind, value) in expected.items():
        text = found[key][1]
        assert found[key][0] == kind, key
        assert (json.loads(text) if kind == "STRING" and not isinstance(value, str) else text) == value, key


def test_columns_and_types_follow_from_all_documents(spark, scratch):
    bodies = ['{"a": 1, "b": true, "c": {"d": 1.5, "e": {"f": "x"}}, "A": "upper", "it\'s": [1, {"z": null}], "n": null, "doc_id": 7}',
              '{"a": 5.0, "b": false, "c": {"d": 2}, "big": 9223372036854775808, "e": 1e3, "o": {}}', '{"b": null, "c": "no object", "e": -9223372036854775808}',
              '{}', '{"mixed": 1}', '{"mixed": true}', '{"mixed": {"deep": 1}}', '{"t": "1", "u ,;{}()=": 1}']
    lines = [(str(i), "k", b) for i, b in enumerate(bodies)] + [("0", "other", '{"a": "text"}'), ("1", "other", "[1]")]
    tables = tabulate(spark, load_collections(spark, spark.createDataFrame(lines, "doc_id string, collection string, body string"), scratch, ["none"]))
    expected = plain({(c, i): json.loads(b) for i, c, b in lines if b != "[1]"})
    same(read(unpivoted(spark, tables)), expected)
    assert spark.table(tables["k"]).count() == len(bodies) and spark.table(tables["none"]).columns == ["doc_id"]
