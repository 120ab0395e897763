"""Rules for messages, notices, logs and listings, each held against rows written out by hand.

All messages, notices and files are made up for the tests.
"""

import datetime as dt
import json

import pytest
from test_receives import arrive, message, path, root, square

from tilewatch.functions.notices import parse_notices
from tilewatch.operators import arrivals as A
from tilewatch.operators import audit as U
from tilewatch.operators.matching import aoi_coverage
from tilewatch.operators.publishing import to_features, with_srid
from tilewatch.plans import receives as PR
from tilewatch.schemas import ARRIVAL, ATTEMPT, DELIVERED_NOTICE, OBJECT


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def rows(df, *columns):
    """The rows as tuples, times as text, in order."""
    df = df.select(*columns) if columns else df
    texts = [f"cast(`{name}` as string) as `{name}`" if kind == "timestamp" else f"`{name}`" for name, kind in df.dtypes]
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.selectExpr(*texts).collect()), key=repr)


def record(key, event="ObjectCreated:Put", time="2026-03-02T10:00:00.500Z", size=7):
    return {"eventName": event, "eventTime": time, "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": size}}}


def body(**message):
    return json.dumps({"Message": json.dumps(message)})


BODIES = [
    body(Records=[record("prod/compare/a+b%C3%A9.parquet"), record("prod/compare/100%.parquet")]),  # decodes; has a bad escape
    body(Event="s3:TestEvent"),
    body(Event="s3:testevent"),  # another event, without records
    body(Records=[record("prod/subs/x.parquet"), record("staging/compare/s.txt"), record("prod/compare/old", "ObjectRemoved:Delete"),
                  record("Prod/compare/x")]),
    "not json", json.dumps({"Message": {"Records": []}}), json.dumps({"Message": "[1]"}), body(Records="none"), body(Records=[]),
    body(Records=[record("prod/compare/a+b%C3%A9.parquet")]),
]
FIRST, BAD_ESCAPE = "s3://b/prod/compare/a bé.parquet", "s3://b/prod/compare/100%.parquet"


@pytest.fixture(scope="module")
def envelopes(spark):
    """Ten messages in two receives, in the order of ``BODIES``."""
    given = [(f"m{i}", "r", "arn:aws:sqs:us-west-2:1:prod-queue", "1", at("2026-03-02T10:00:01"), 1 + i // 9, i % 9, text) for i, text in enumerate(BODIES)]
    return A.parse_envelopes(spark.createDataFrame(given[::-1], ARRIVAL)).cache()


def test_envelopes_are_decoded_or_malformed(envelopes):
    assert rows(envelopes, "message_id", "queue_name", "event", "n_records", "malformed") == [
        ("m0", "prod-queue", None, 2, False), ("m1", "prod-queue", "s3:TestEvent", None, False), ("m2", "prod-queue", "s3:testevent", None, True),
        ("m3", "prod-queue", None, 4, False), ("m4", "prod-queue", None, None, True), ("m5", "prod-queue", None, None, True),
        ("m6", "prod-queue", None, None, True), ("m7", "prod-queue", None, None, True), ("m8", "prod-queue", None, 0, False),
        ("m9", "prod-queue", None, 1, False)]


def test_only_exact_test_events_are_dropped(envelopes):
    assert [m for m, in rows(A.drop_test_events(envelopes), "message_id")] == ["m0", "m2", "m3", "m4", "m5", "m6", "m7", "m8", "m9"]


def test_object_paths_keep_order_and_decode_keys(envelopes):
    found = A.object_paths(envelopes)
    assert rows(found, "message_id", "rec_pos", "path")[:2] == [("m0", 0, FIRST), ("m0", 1, BAD_ESCAPE)]
    assert rows(found.where("message_id = 'm9'"), "batch_id", "record_pos", "rec_pos", "event_name", "event_time", "bucket", "raw_key", "key", "size") == [
        (2, 0, 0, "ObjectCreated:Put", "2026-03-02 10:00:00.5", "b", "prod/compare/a+b%C3%A9.parquet", "prod/compare/a bé.parquet", 7)]
    assert found.count() == 7


def test_tile_arrivals_are_created_objects_of_one_area(envelopes):
    paths = A.object_paths(envelopes)
    assert rows(A.filter_tile_arrivals(paths), "message_id", "path") == [("m0", BAD_ESCAPE), ("m0", FIRST), ("m9", FIRST)]
    assert rows(A.filter_tile_arrivals(paths, "staging"), "message_id", "path") == [("m3", "s3://b/staging/compare/s.txt")]


def test_sources_of_a_receive_keep_order_and_repeats(spark, envelopes):
    twice = A.object_paths(envelopes.unionByName(envelopes.where("message_id = 'm9'").selectExpr(
        "*").withColumn("batch_id", envelopes.batch_id * 0 + 1).withColumn("record_pos", envelopes.record_pos + 9)))
    assert rows(A.batch_sources(twice), "batch_id", "source_files", "n_files") == [
        (1, (FIRST, BAD_ESCAPE, "s3://b/staging/compare/s.txt", FIRST), 4), (2, (FIRST,), 1)]


def notice(name, minute, status, files, value="Value", **more):
    values = {"source_files": files if isinstance(files, str) else json.dumps(files), "status": status, **more}
    text = json.dumps({"Message": status, "MessageAttributes": {k: {value: v} for k, v in values.items()}})
    return name, at(f"2026-03-02T11:{minute:02}:00"), text


@pytest.fixture(scope="module")
def notices(spark):
    return parse_notices(spark.createDataFrame([
        notice("n1", 5, "failed", ["late copy"], error="x"),
        notice("n1", 1, "succeeded", ["s3://b/prod/compare/a+b.parquet", "s3://b/prod/compare/a+b.parquet"], s3_output_path="s3://b/out/1"),
        notice("n2", 2, "failed", ["s3://b/prod/compare/bad.parquet"], "StringValue", error="Traceback\nValueError: no"),
        notice("n3", 3, "succeeded", "[cut", s3_output_path="s3://b/out/3"),
        notice("n4", 4, "succeeded", [], s3_output_path="s3://b/out/1"),
        ("n5", at("2026-03-02T11:05:00"), '{"MessageAttr')], DELIVERED_NOTICE)).cache()


def test_notices_are_decoded_from_their_first_copy(notices):
    twice = ("s3://b/prod/compare/a+b.parquet",) * 2
    assert rows(notices) == [
        ("n1", "2026-03-02 11:01:00", "succeeded", twice, "s3://b/out/1", None, False),
        ("n2", "2026-03-02 11:02:00", "failed", ("s3://b/prod/compare/bad.parquet",), None, "Traceback\nValueError: no", False),
        ("n3", "2026-03-02 11:03:00", None, None, None, None, True),
        ("n4", "2026-03-02 11:04:00", "succeeded", (), "s3://b/out/1", None, False),
        ("n5", "2026-03-02 11:05:00", None, None, None, None, True)]


def listing(spark, *files):
    names = {"bucket": "b", "size": 5, "etag": "e", "storage_class": "STANDARD"}
    return spark.createDataFrame([tuple({**names, "key": key, "last_modified": at(time)}[f] for f in OBJECT.names) for key, time in files], OBJECT)


@pytest.fixture(scope="module")
def objects(spark):
    return listing(
        spark, ("prod/compare/a b.parquet", "2026-03-02T00:00:00"), ("prod/compare/bad.parquet", "2026-03-03T00:00:00"),
        ("staging/compare/z.parquet", "2026-03-29T23:59:59"), ("prod/compare/B.parquet", "2026-03-05T00:00:00"),
        # not submitted in the run: too early, too late, another area, another kind
        ("prod/compare/early.parquet", "2026-03-01T23:59:59"), ("prod/compare/late.parquet", "2026-03-30T00:00:00"),
        ("prod/subs/s.parquet", "2026-03-04T00:00:00"), ("prod/compare/notes.txt", "2026-03-04T00:00:00"))


def attempt(name, batch, time, status, duration):
    return {"message_id": name, "batch_id": batch, "ts": at(time), "status": status, "duration_ms": duration, "error": None}


def log(spark, attempts):
    return spark.createDataFrame([tuple(a[f] for f in ATTEMPT.names) for a in attempts], ATTEMPT)


def test_missing_sources_are_those_no_notice_mentions(objects, notices):
    assert [r.source_file for r in U.missing_sources(objects, notices).collect()] == ["s3://b/prod/compare/B.parquet", "s3://b/staging/compare/z.parquet"]


def test_run_report_counts_files_notices_and_dead_letters(spark, objects, notices):
    failures = [attempt("dead", i, f"2026-03-02T12:{i:02}:00", "failed", 1) for i in range(10)]
    assert rows(U.run_report(objects, notices, log(spark, failures))) == [(4, 2, 2, 1, 1, 1, False)]
    seen = objects.where("key like '%/a b.parquet' or key like '%/bad.parquet'")
    assert rows(U.run_report(seen, notices, log(spark, failures[:9]))) == [(2, 2, 0, 1, 1, 0, True)]
    assert rows(U.run_report(seen, notices, log(spark, failures))) == [(2, 2, 0, 1, 1, 1, False)]


def test_run_metrics_count_receives_by_the_minute_of_their_start(spark):
    attempts = [
        attempt("a", 1, "2026-03-02T10:00:59", "succeeded", 100), attempt("b", 1, "2026-03-02T10:01:30", "failed", 300),
        attempt("b", 1, "2026-03-02T10:01:30", "failed", 300),  # logged twice
        attempt("c", 2, "2026-03-02T10:00:00", "timed_out", None), attempt("d", 3, "2026-03-02T10:01:00", "succeeded", 50),
        attempt("e", 4, "2026-03-02T10:05:00", "timed_out", None)]
    assert rows(U.run_metrics(log(spark, attempts))) == [
        ("2026-03-02 10:00:00", 2, 2, 300, 300.0), ("2026-03-02 10:01:00", 1, 0, 50, 50.0), ("2026-03-02 10:05:00", 1, 1, None, None)]


def test_inputs_and_results_expire_after_14_days(spark):
    files = listing(
        spark, ("prod/compare/a", "2026-03-15T23:59:59"), ("staging/intersects/r", "2026-03-01T12:00:00"), ("prod/compare/kept", "2026-03-16T00:00:00"),
        ("prod/compare/", "2026-02-01T00:00:00"), ("prod/subs/s", "2026-02-01T00:00:00"), ("prod/tmp/compare/x", "2026-02-01T00:00:00"))
    assert rows(U.expired_objects(files)) == [("prod/compare/a", 5, "2026-03-15 23:59:59", 14), ("staging/intersects/r", 5, "2026-03-01 12:00:00", 28)]


def test_coverage_lists_ids_without_a_tile(spark):
    aois = spark.createDataFrame([("a",), ("A",), ("A",), (None,), ("b",)], "pk_and_model string")
    pairs = spark.createDataFrame([("a",), ("a",)], "aoi_pk_and_model string")
    assert rows(aoi_coverage(aois, pairs)) == [("A", 2), ("b", 1), (None, 1)]
    assert rows(aoi_coverage(aois, pairs.union(aois.where("pk_and_model is null")))) == [("A", 2), ("b", 1)]


def test_features_take_their_columns_and_keep_coordinates(spark):
    given = spark.createDataFrame([("x", 3, bytearray(square(0, 0))), (None, 4, None)], "name string, n int, shape binary")
    made = with_srid(to_features(given, "name", "shape"), 3857)
    assert made.columns == ["pk_and_model", "geometry", "srid"]
    assert {(r[0], r[1] and bytes(r[1]), r[2]) for r in made.collect()} == {("x", square(0, 0), 3857), (None, None, 3857)}


def test_good_messages_of_a_failing_receive_succeed_alone(spark, root, tmp_path):
    arrive(spark, root, [message("m1", "a", 1), message("m2", "absent", 1, 1), message("m3", "b", 1, 2), message("m4", "b", 2)])
    done = PR.isolate_failures(spark, root, str(tmp_path / "out"))
    assert rows(done, "batch_id", "message_id", "status", "source_files", "n_aois") == [
        (1, "m1", "succeeded", (path("a"),), 1), (1, "m2", "failed", (path("absent"),), 0), (1, "m3", "succeeded", (path("b"),), 1)]
    notices = spark.read.parquet(str(tmp_path / "out" / "notices"))
    assert rows(notices, "message_id", "status") == [("m1", "succeeded"), ("m2", "failed"), ("m3", "succeeded")]
    assert notices.where("message_id = 'm2'").first().error
