"""Column expressions for checking and reading JSON payloads.

Everything here stays inside the JVM (no Python UDFs), so the checks run in
whole-stage code generation next to the scan.

Only ``try_parse_json`` is strict about quotes and control characters, but like
the other readers it accepts text after the first value. So a payload is parsed
inside an array, where trailing text is an error, and ``json_array_length`` with
one more element catches text that closes the array early.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON kinds reported by the document profile, in the order they sort.
JSON_KINDS = ("array", "boolean", "null", "number", "object", "string")


def utf8_text(value: Column) -> Column:
    """BINARY payload as STRING, NULL when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, of which the last value counts, in plans that ``spark`` runs from now on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """The JSON object as VARIANT, NULL when ``text`` is not exactly one object.

    White space around it is allowed; anything else beside it, arrays, scalars
    and ``null`` are not. Of a repeated key the last value counts, for which a
    session setting is needed that this function makes. A stream needs it when it starts.
    """
    accept_repeated_keys(SparkSession.active())
    alone = text.rlike(r"^[ \t\r\n]*\{") & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    return F.when(alone, F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant"))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object; FALSE for NULL."""
    return parse_object(text).isNotNull()


def object_keys(doc: Column) -> Column:
    """Top-level keys of a VARIANT object (ARRAY<STRING>), NULL for NULL."""
    return F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(doc: Column, name: str) -> Column:
    """A top-level field of a VARIANT object as VARIANT (NULL when absent)."""
    return F.try_variant_get(doc, _path(name), "variant")


def json_kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value: one of :data:`JSON_KINDS`, NULL if absent."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def string_field(doc: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    value = field(doc, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integral_field(doc: Column, name: str, type_name: str = "int") -> Column:
    """The field's value when it is an integral JSON number that fits ``type_name``.

    A number written as a string or with a fraction (``100.0`` too) or out of range gives NULL.
    """
    value = field(doc, name)
    schema = F.schema_of_variant(value)
    return F.when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(value, "$", type_name))
