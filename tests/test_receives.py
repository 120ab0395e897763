"""Replays, redelivery and restarts on small queues whose messages are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from wkbgen import box

from tilewatch.operators.publishing import with_bbox
from tilewatch.plans import matching as PM
from tilewatch.plans import receives as PR
from tilewatch.schemas import ARRIVAL, FEATURE, TILE
from tilewatch.sources.sinks import publish_geoparquet, write_keyed
from tilewatch.sources.tables import current_version

LANDED = dt.datetime(2026, 3, 2, 12)


def square(x, y):
    return box(x, y, x + 1, y + 1)


def path(name):
    return f"s3://bucket/prod/compare/{name}.parquet"


def message(name, file, batch_id, pos=0, minute=0):
    body = {"Message": json.dumps({"Records": [{
        "eventName": "ObjectCreated:Put", "eventTime": LANDED.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
        "s3": {"bucket": {"name": "bucket"}, "object": {"key": f"prod/compare/{file}.parquet", "size": 1}}}]})}
    return (name, f"{name}-{batch_id}", "arn:aws:sqs:us-west-2:1:prod-compare-queue", "1",
            LANDED + dt.timedelta(minutes=minute), batch_id, pos, json.dumps(body))


def boxed(spark, rows, schema):
    return with_bbox(spark.createDataFrame(rows, schema)).select(schema.names)


@pytest.fixture
def root(spark, tmp_path):
    """Two subscriptions and two files; the file ``absent`` is announced but never stored."""
    folder = str(tmp_path / "tables")
    boxed(spark, [("left", square(0, 0), None), ("right", square(10, 0), None)], FEATURE).write.parquet(f"{folder}/aois.parquet")
    boxed(spark, [("t1", square(0.5, 0.5), None, path("a"), LANDED), ("t2", square(11, 1), None, path("b"), LANDED)],
          TILE).write.parquet(f"{folder}/tiles.parquet")
    return folder


def arrive(spark, root, rows):
    spark.createDataFrame(rows, ARRIVAL).coalesce(1).write.mode("append").parquet(f"{root}/arrivals.parquet")


def test_replay_replaces_results_that_no_longer_match(spark, root, tmp_path):
    arrive(spark, root, [message("m1", "a", 1), message("m2", "b", 2), message("m3", "absent", 2, 1)])
    arrivals, aois, tiles = PR._inputs(spark, root)
    out = str(tmp_path / "out")

    def run(subscriptions, landed):
        done = PR.process_receives(spark, arrivals, subscriptions, landed, out)
        return {(r.batch_id, r.aois, tuple(r.tiles)) for r in done["results"].collect()}

    assert run(aois, tiles) == {(1, "left", ("t1",)), (2, "right", ("t2",))}
    assert run(aois.where("pk_and_model = 'left'"), tiles.where("pk_and_model = 't2'")) == set()
    notices = spark.read.parquet(f"{out}/notices").collect()
    assert {(r.batch_id, r.message_id, r.status) for r in notices} == {
        (1, "m1", "failed"), (2, None, "succeeded"), (2, "m3", "failed")}


def test_folders_of_many_receives_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(40).selectExpr("id AS batch_id", "'x' AS status")
    write_keyed(rows, str(tmp_path / "out"), ["batch_id"], tasks=5)
    files = [f.name.split("-")[1] for f in (tmp_path / "out").rglob("*.parquet")]
    assert len(files) == 40 and len(set(files)) == 5


def test_success_notice_names_the_written_result(spark, root):
    arrive(spark, root, [message("m1", "a", 1), message("m3", "absent", 2)])
    PR.compare_batches(spark, root).collect()
    notice, = PR.success_notices(spark, root).collect()
    assert notice.batch_id == 1
    assert notice.s3_output_path == PR.success_notices(spark, root).first().s3_output_path
    assert [r.aois for r in spark.read.parquet(notice.s3_output_path).where("n_tiles > 0").collect()] == ["left"]


def test_subscriptions_are_replaced_whole(spark, root, tmp_path):
    subs = str(tmp_path / "subs")
    aois = spark.read.parquet(f"{root}/aois.parquet")
    publish_geoparquet(aois.repartition(4), subs)
    publish_geoparquet(aois.where("pk_and_model = 'right'").coalesce(1), subs)
    assert [r.pk_and_model for r in spark.read.parquet(current_version(spark, subs)).collect()] == ["right"]


def test_files_without_boxes_match(spark, root, tmp_path):
    bare = str(tmp_path / "bare")
    for name in ("aois", "tiles"):
        spark.read.parquet(f"{root}/{name}.parquet").drop("geometry_bbox").write.parquet(f"{bare}/{name}.parquet")
    assert sorted((r.aois, r.tiles) for r in PM.match_tiles(spark, bare).collect()) == [("left", ["t1"]), ("right", ["t2"])]


def test_consumer_loads_the_files_that_notices_name(spark, tmp_path):
    folder = str(tmp_path)

    def notice(status, file):
        attributes = {"source_files": "[]", "status": status, "s3_output_path": file}
        return json.dumps({"Message": status, "MessageAttributes": {
            k: {"Type": "String", "Value": v} for k, v in attributes.items()}})

    bodies = [("n1", notice("succeeded", "r1")), ("n1", notice("succeeded", "r1")), ("n2", notice("failed", "r2")), ("n3", "cut sh")]
    spark.createDataFrame(bodies, "notice_id string, body string").withColumn("received_at", F.lit(LANDED)).write.parquet(
        f"{folder}/notices.parquet")
    spark.createDataFrame([("r1", "a", ["t", "t", None]), ("r1", None, ["u"]), ("r2", "a", ["v"])],
                          "path string, aois string, tiles array<string>").write.parquet(f"{folder}/results.parquet")
    found = PR.consume_results(spark, folder).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("r1", "a", "t"), ("r1", "a", "t"), ("r1", "a", None), ("r1", None, "u")]))
