"""Recovery, backfill, reconciliation, stress run and streams against plain Python, on tables with
nulls, repeated rows and repeated keys, and on small queues made up for the tests."""

import datetime as dt
from collections import Counter

import plain
import pytest
from test_receives import LANDED, arrive, boxed, message, path, root, square

from tilewatch.functions.notices import parse_notices
from tilewatch.schemas import FEATURE, TILE
from tilewatch.sources.landed import open_versions
from tilewatch.streaming import redelivery as RD

ODD = "odd"


def rows_of(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


def test_versions_are_copied_once_and_only_when_named(spark, tmp_path):
    store, later = str(tmp_path / "store"), LANDED + dt.timedelta(hours=1)
    rows = [("a", None, None, path("x y+z"), LANDED), ("b", None, None, path("x y+z"), later), ("c", None, None, path("other"), LANDED)]
    tiles = spark.createDataFrame(rows, TILE)
    named = spark.createDataFrame([(path("x y+z"), LANDED), (path("absent"), LANDED), (None, LANDED)], "source_file string, landed_at timestamp")
    assert [r.pk_and_model for r in open_versions(tiles, store, named).collect()] == ["a"]
    found = open_versions(tiles.where("false"), store, named)
    assert [r.pk_and_model for r in found.collect()] == ["a"] and len(found.inputFiles()) == 1
    assert open_versions(tiles, store, named.limit(0)).count() == 0


def test_many_versions_are_read_from_the_table_without_folders(spark, tmp_path):
    store, many = tmp_path / "store", 600
    rows = [(f"t{i}", None, None, path(f"f{i}"), LANDED + dt.timedelta(hours=h)) for i in range(many) for h in (0, 0, 1)]
    named = spark.createDataFrame([(path(f"f{i}"), LANDED) for i in range(many)] * 2 + [(None, LANDED)], "source_file string, landed_at timestamp")
    found = open_versions(spark.createDataFrame(rows, TILE), str(store), named)
    assert sorted(r.pk_and_model for r in found.collect()) == sorted(f"t{i}" for i in range(many) for _ in range(2))
    assert found.columns == TILE.names and not store.exists()


def stop_at(stops):
    """Raise at each of the listed (step, micro-batch) once, as if the process had been ended there."""
    def step(name, epoch):
        if (name, epoch) in stops:
            stops.remove((name, epoch))
            raise RuntimeError("simulated stop")
    return step


def until_done(job, stops):
    step = stop_at(stops)
    while True:
        left = len(stops)
        try:
            return job(step)
        except Exception:
            if len(stops) == left:
                raise


def test_redelivery_ends_in_success_or_ten_failures(spark, root, tmp_path):
    """Stops fall before and after the notices; a message comes again while it waits and after it succeeded."""
    out = str(tmp_path / "out")
    arrive(spark, root, [message("good", "a", 5), message("bad", "absent", 5, 1), message("late", "b", 9)])
    arrive(spark, root, [message("good", "a", 7), message("bad", "absent", 8), message("changed", "absent", 8, 1)])
    arrive(spark, root, [message("changed", "a", 2)])  # an earlier delivery with another body counts
    found = until_done(lambda step: RD.stream_redelivery(spark, root, out, 1, step), [("results", 1), ("all", 2)])
    assert sorted((r.message_id, r.state, r.attempts, r.error is not None) for r in found.collect()) == [
        ("bad", "dead_letter", 10, True), ("changed", "succeeded", 1, False), ("good", "succeeded", 1, False), ("late", "succeeded", 1, False)]
    notices = Counter((r.message_id, r.status) for r in spark.read.parquet(f"{out}/notices").collect() if r.message_id != "changed")
    assert notices == {("bad", "failed"): 10, ("good", "succeeded"): 1, ("late", "succeeded"): 1}
    assert [r.message_id for r in spark.read.parquet(f"{out}/dead_letters").collect()] == ["bad"]
