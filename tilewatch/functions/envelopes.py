"""Queue envelopes: a queue record's ``body`` is JSON whose ``Message`` is a JSON
string holding the storage notification (``Records`` of bucket and key).

Parsing uses Spark's VARIANT type (``try_parse_json``), so malformed input is
detected rather than silently read as nulls, and the records are then read
with a declared schema.  Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_EVENT = "s3:TestEvent"
TILE_PREFIXES = ("prod/compare/", "staging/compare/")

RECORDS_TYPE = ("array<struct<eventName:string,eventTime:string,"
                "s3:struct<bucket:struct<name:string>,object:struct<key:string,size:long>>>>")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def parse_envelope(body) -> Column:
    """Struct ``(event, n_records, malformed, records)`` for one queue record body.

    ``malformed`` when the body is not a JSON object whose ``Message`` is a
    string holding a JSON object, or when a non-test message has no
    ``Records`` array; ``event`` and ``n_records`` are then null (``event``
    is kept for a readable non-test message lacking records).
    """
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(b)
    msg_v = F.try_variant_get(v, "$.Message", "variant")
    msg_is_str = F.coalesce(F.schema_of_variant(msg_v) == "STRING", F.lit(False))
    m = F.try_parse_json(F.when(_is_object(v) & msg_is_str,
                                F.try_variant_get(v, "$.Message", "string")))
    readable = _is_object(m)
    event = F.when(readable, F.try_variant_get(m, "$.Event", "string"))
    rec_arr = F.try_variant_get(m, "$.Records", "array<variant>")
    records = F.when(readable, F.try_variant_get(m, "$.Records", RECORDS_TYPE))
    n_records = F.when(readable, F.size(rec_arr)).cast("int")
    n_records = F.when(rec_arr.isNotNull(), n_records)
    is_test = event.eqNullSafe(F.lit(TEST_EVENT))
    malformed = ~readable | (~is_test & rec_arr.isNull())
    return F.struct(
        F.when(readable, event).alias("event"),
        F.when(readable, n_records).alias("n_records"),
        malformed.alias("malformed"),
        F.when(~malformed & ~is_test, records).alias("records"),
    )


def queue_name(arn) -> Column:
    """The queue name: the text of an event source ARN after its last ':'."""
    a = F.col(arn) if isinstance(arn, str) else arn
    return F.substring_index(a, ":", -1)


def decode_key(raw) -> Column:
    """URL-decode an object key ('+' as space, %XX as UTF-8); unchanged when an
    escape is invalid."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.try_url_decode(r), r)


def is_tile_key(key, prefixes=TILE_PREFIXES) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.startswith(k, F.lit(p))
    return cond


def is_created(event_name) -> Column:
    e = F.col(event_name) if isinstance(event_name, str) else event_name
    return F.coalesce(F.startswith(e, F.lit("ObjectCreated")), F.lit(False))
