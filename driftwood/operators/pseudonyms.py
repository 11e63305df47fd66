"""Pseudonyms for the users in messages.

A pseudonym is a keyed digest, so it is the same wherever a user appears, and
masked messages can still be counted and joined per user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions import json as J
from driftwood.functions.avro import FRAME_HEADER_BYTES
from driftwood.operators.avro import decode_records, registry_schemas, used_schema_ids
from driftwood.operators.messages import of_topic, trim_space

# Avro length (zig-zag) of the 64 characters of a pseudonym.
_PSEUDONYM_LENGTH = "8001"


def pseudonym(user: Column, secret: str) -> Column:
    """SHA-256 of ``secret`` and the user in lower case without outer white space, as hex text."""
    return F.sha2(F.concat(F.lit(secret), F.lower(trim_space(user))), 256)


def masked_json(doc: Column, fields: Sequence[str], secret: str) -> Column:
    """The VARIANT object as JSON text with pseudonyms in its top-level ``fields``, whose names match in any case.

    A null stays, and what is neither null nor a string becomes null.
    """
    def mask(name: Column, value: Column) -> Column:
        user = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        hidden = F.parse_json(F.coalesce(F.concat(F.lit('"'), pseudonym(user, secret), F.lit('"')), F.lit("null")))
        return F.when(F.lower(name).isin([f.lower() for f in fields]), hidden).otherwise(value)

    return F.to_json(F.transform_values(F.try_variant_get(doc, "$", "map<string,variant>"), mask))


def _masked_first_string(value: Column, user: Column, secret: str) -> Column:
    """A framed Avro record whose first field, the string ``user``, is replaced; all other bytes stay."""
    # The length before the string takes one byte more than it has leading bytes with the top bit set.
    more = F.length(F.regexp_extract(F.hex(F.substring(value, FRAME_HEADER_BYTES + 1, 10)), "^(?:[89A-F][0-9A-F])*", 0)) / 2
    rest = (FRAME_HEADER_BYTES + 2 + more + F.octet_length(user)).cast("int")
    return F.concat(F.substring(value, 1, FRAME_HEADER_BYTES), F.unhex(F.lit(_PSEUDONYM_LENGTH)),
                    F.encode(pseudonym(user, secret), "UTF-8"), F.substr(value, rest))


def mask_users(messages: DataFrame, secret: str, json_fields: Mapping[str, Sequence[str]], avro_topic: str,
               avro_field: str, registry: DataFrame, reader_id: int) -> DataFrame:
    """``messages`` with pseudonyms for users, and ``reason`` where a message cannot be read and so may still show one.

    Users are every key, the ``json_fields`` of each JSON topic, and
    ``avro_field`` of the records in ``avro_topic``. Reasons are
    ``key_not_utf8``, ``malformed`` (not exactly one JSON object), an error of
    :func:`~driftwood.operators.avro.decode_records`, and ``user_not_first``
    for records of a schema that does not begin with the user. Messages with a
    reason keep their content. Values of other topics stay as they are.
    """
    key = J.utf8_text(F.col("key"))
    bad_key = F.when(F.col("key").isNotNull() & key.isNull(), "key_not_utf8")
    masked_key = F.encode(pseudonym(key, secret), "UTF-8")

    def finished(df: DataFrame, value: Column, reason: Column) -> DataFrame:
        out = df.withColumn("_reason", F.coalesce(bad_key, reason))
        kept = F.col("_reason").isNotNull()
        return out.select(*[c for c in messages.columns if c not in ("key", "value")],
                          F.when(kept, F.col("key")).otherwise(masked_key).alias("key"),
                          F.when(kept, F.col("value")).otherwise(value).alias("value"), F.col("_reason").alias("reason"))

    no_reason = F.lit(None).cast("string")
    others = messages.where(~F.col("topic").isin([*json_fields, avro_topic]))
    result = finished(others, F.col("value"), no_reason)
    for topic, fields in json_fields.items():
        parsed = of_topic(messages, topic).withColumn("_doc", J.parse_object(J.utf8_text(F.col("value"))))
        result = result.unionByName(finished(parsed, F.encode(masked_json(F.col("_doc"), fields, secret), "UTF-8"),
                                             F.when(F.col("_doc").isNull(), "malformed")))

    records = of_topic(messages, avro_topic)
    schemas = registry_schemas(registry, used_schema_ids(records, registry))
    first = [i for i, schema in schemas.items() if schema["fields"] and schema["fields"][0] == {"name": avro_field, "type": "string"}]
    decoded = decode_records(records.withColumn("_message", F.struct("*")), registry, reader_id).select(
        "_message.*", F.col("schema_id").alias("_schema_id"), F.col("error").alias("_error"), F.col(avro_field).alias("_user"))
    reason = F.coalesce("_error", F.when(~F.col("_schema_id").isin(first), "user_not_first"))
    return result.unionByName(finished(decoded, _masked_first_string(F.col("value"), F.col("_user"), secret), reason))
