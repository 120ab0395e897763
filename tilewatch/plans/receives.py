"""Replay recorded receives through the matcher, writing results, notices and the
receive log the way a production run does.

Order per run: results are written first, then notices, then attempt rows.
Attempt rows acknowledge a receive, so a crash at any point leaves
unacknowledged receives to be run again.  Every write is keyed by receive (``batch_id``)
with dynamic partition overwrite, so a replay replaces, never duplicates.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tilewatch.functions.notices import parse_notices
from tilewatch.operators import audit as U
from tilewatch.operators import receives as R
from tilewatch.operators.arrivals import parse_envelopes
from tilewatch.operators.spatial_join import plan_grid, spread
from tilewatch.plans.audit import retry_or_dead_letter
from tilewatch.schemas import MATCH, NOTICE
from tilewatch.session import run_dir, shared_dir
from tilewatch.sources.sinks import publish_geoparquet, write_geoparquet, write_keyed
from tilewatch.sources.tables import current_version, read_table, scan_aois, table_path


def run_receives(spark: SparkSession, arrivals: DataFrame, aois: DataFrame,
                 tiles: DataFrame | Callable, out: str, unit: tuple = ("batch_id",),
                 before_notices: Callable | None = None) -> DataFrame:
    """Run the matcher over every receive (or every message when ``unit`` is
    (batch_id, message_id)) and write results, notices and attempts under ``out``.

    A result folder holds, besides its matches, one row of each unit without
    subscription and tiles.  So every receive that is processed replaces its
    earlier result, also when it now fails or matches nothing.
    ``tiles`` is a table, or a function that returns the tiles of the announced
    files (``path``, ``event_time``).  ``before_notices`` runs once the results are written.  Returns the
    status of each message.
    """
    unit = list(unit)
    # Bodies are parsed once; every later step reads the parsed records.
    messages, entries = R.split_envelopes(parse_envelopes(arrivals).checkpoint())
    tiles = spread(tiles(entries) if callable(tiles) else tiles)
    # Cut lineage once: every later step reads the per-message status.  Persisting
    # first lets the checkpoint write reuse the computed rows instead of recomputing.
    computed = R.message_status(messages, entries, tiles).persist()
    status = computed.checkpoint()
    computed.unpersist()
    processed = status.select(*unit).distinct().select(
        F.lit(None).cast("string").alias("aois"), F.lit(None).cast("array<string>").alias("tiles"),
        F.lit(0).cast("long").alias("n_tiles"), *unit)
    results, cores = f"{out}/intersects", spark.sparkContext.defaultParallelism
    found = processed
    if not status.where(~F.col("failed") & (F.size("source_files") > 0)).isEmpty():
        rows = R.good_tiles(entries, status, tiles)
        # Tiles at hot spots take far longer than others.
        plan = replace(plan_grid(aois), tasks=4 * cores)
        found = found.unionByName(R.unit_matches(aois, rows, unit, plan=plan).select(processed.columns))
    write_keyed(found, results, ["batch_id"])
    if before_notices is not None:
        before_notices()
    notices = R.notice_rows(status, out) if unit == ["batch_id"] else _per_message_notices(status, out)
    write_keyed(notices, f"{out}/notices", ["batch_id"], tasks=cores)
    write_keyed(R.attempt_rows(status), f"{out}/attempts", ["batch_id"], tasks=cores)
    return status


def process_receives(spark: SparkSession, arrivals: DataFrame, aois: DataFrame, tiles: DataFrame | Callable, out: str,
                     unit: tuple = ("batch_id",)) -> dict:
    """:func:`run_receives`, and the results and notices under ``out`` read back from storage."""
    status = run_receives(spark, arrivals, aois, tiles, out, unit)
    return {
        "status": status,
        "results": read_results(spark, out, list(unit)),
        "notices": spark.read.schema(NOTICE).parquet(f"{out}/notices"),
    }


def read_results(spark: SparkSession, out: str, unit: list) -> DataFrame:
    """The matches that :func:`run_receives` wrote under ``out``."""
    types = {"batch_id": LongType(), "message_id": StringType()}
    schema = StructType(MATCH.fields + [StructField("n_tiles", LongType())]
                        + [StructField(k, types[k]) for k in unit])
    return spark.read.schema(schema).parquet(f"{out}/intersects").where("n_tiles > 0")


def _per_message_notices(status: DataFrame, out: str) -> DataFrame:
    return status.select(
        "batch_id", "message_id", F.when(F.col("failed"), "failed").otherwise("succeeded").alias("status"),
        "source_files", F.when(~F.col("failed"), R.result_path(out)).alias("s3_output_path"), "error")


def receives_dir(spark: SparkSession, root: str) -> str:
    """Where a session keeps the replayed receives of the folder ``root``."""
    return f"{shared_dir(spark)}/tilewatch/receives/{zlib.crc32(root.rstrip('/').encode()):08x}"


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "arrivals"), scan_aois(spark, table_path(root, "aois")),
            read_table(spark, root, "tiles"))


def compare_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay every recorded receive; one result row per (receive, subscription id).

    A replay writes to the same place, which :func:`success_notices` names.
    """
    arrivals, aois, tiles = _inputs(spark, root)
    done = process_receives(spark, arrivals, aois, tiles, out or receives_dir(spark, root))
    replayed = done["status"].select("batch_id").distinct()
    return done["results"].join(replayed, "batch_id", "left_semi").select("batch_id", "aois", "tiles", "n_tiles")


def success_notices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The success notice of each receive, with the path that :func:`compare_batches` writes its result to."""
    arrivals, _, tiles = _inputs(spark, root)
    messages, entries = R.messages_and_entries(arrivals)
    return R.success_notices(R.message_status(messages, entries, tiles), out or receives_dir(spark, root))


def failure_notices(spark: SparkSession, root: str) -> DataFrame:
    arrivals, _, tiles = _inputs(spark, root)
    messages, entries = R.messages_and_entries(arrivals)
    return R.failure_notices(R.message_status(messages, entries, tiles))


def publish_notices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Process every receive, then replay the receives again: the notice table still
    holds each notice once, because a replay replaces its receive's rows."""
    arrivals, aois, tiles = _inputs(spark, root)
    base = out or run_dir(spark, "publish_notices")
    process_receives(spark, arrivals, aois, tiles, base)
    replay = arrivals.where(F.pmod(F.col("batch_id"), F.lit(2)) == 0)
    done = process_receives(spark, replay, aois, tiles, base)
    return done["notices"].select("batch_id", "message_id", "status", "source_files",
                                  "s3_output_path", "error")


def isolate_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For receives with a failing message, rerun each of their messages alone."""
    arrivals, aois, tiles = _inputs(spark, root)
    messages, entries = R.messages_and_entries(arrivals)
    status = R.message_status(messages, entries, tiles)
    bad_batches = status.where("failed").select("batch_id").distinct()
    subset = arrivals.join(bad_batches, "batch_id", "left_semi")
    done = process_receives(spark, subset, aois, tiles,
                            out or run_dir(spark, "isolate_failures"),
                            unit=("batch_id", "message_id"))
    per_msg = (done["results"].groupBy("batch_id", "message_id")
                              .agg(F.count(F.lit(1)).alias("n_aois")))
    st = done["status"]
    return (st.join(per_msg, ["batch_id", "message_id"], "left")
              .select("batch_id", "message_id",
                      F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("succeeded"))
                       .alias("status"), "source_files",
                      F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("n_aois", F.lit(0)))
                       .cast("long").alias("n_aois")))


def drain_retries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Process each message waiting for retry once, alone; dead-letter a message whose
    tenth attempt fails."""
    arrivals, aois, tiles = _inputs(spark, root)
    waiting = retry_or_dead_letter(spark, root).where(F.col("state") == "retry")
    one = (arrivals.join(waiting.select("message_id", "failed_attempts"), "message_id")
                   .groupBy("message_id")
                   .agg(F.min_by(F.struct(*[c for c in arrivals.columns if c != "message_id"]),
                                 F.struct("batch_id", "record_pos")).alias("a"),
                        F.first("failed_attempts").alias("failed_attempts")))
    retry = one.select("message_id", "a.*", "failed_attempts")
    base = out or run_dir(spark, "drain_retries")
    done = process_receives(spark, retry.drop("failed_attempts"), aois, tiles, base,
                            unit=("batch_id", "message_id"))
    st = done["status"]
    dead = (st.where("failed").join(retry.select("message_id", "failed_attempts"), "message_id")
              .where(F.col("failed_attempts") + 1 >= U.DEAD_LETTER_AFTER))
    write_keyed(dead.select("message_id", "batch_id", "error",
                            (F.col("failed_attempts") + 1).alias("failed_attempts")),
                f"{base}/dead_letters", ["batch_id"])
    return done["results"].select("message_id", "aois", "tiles")


def publish_subscriptions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn the places boundaries into a subscription GeoParquet dataset (EPSG:4326)
    that replaces the one published at ``out`` before."""
    from tilewatch.operators.publishing import places_to_subscriptions

    subs = places_to_subscriptions(read_table(spark, root, "places"))
    path = out or f"{run_dir(spark, 'publish_subscriptions')}/subs/subscriptions.parquet"
    publish_geoparquet(subs, path)
    return spark.read.schema(subs.schema).parquet(current_version(spark, path))


def split_tile_files(spark: SparkSession, root: str, out: str | None = None,
                     rows_per_file: int = 1000) -> DataFrame:
    """Republish tiles as GeoParquet files of at most ``rows_per_file`` rows each."""
    from tilewatch.operators.publishing import number_rows

    tiles = read_table(spark, root, "tiles").select("pk_and_model", "geometry", "geometry_bbox")
    numbered = number_rows(tiles).withColumn(
        "_file", F.floor(F.col("_idx") / F.lit(rows_per_file)).cast("long")).drop("_idx")
    path = out or run_dir(spark, "split_tile_files")
    write_geoparquet(numbered.repartition(F.col("_file")), path, file_col="_file")
    return spark.read.schema(tiles.schema).parquet(path).select("pk_and_model", "geometry", "geometry_bbox",
                                           F.col("_metadata.file_path").alias("file"))


def consume_results(spark: SparkSession, root: str) -> DataFrame:
    """Consumer side: load the result files that delivered success notices point to
    and flatten them to (result file, subscription, tile) rows.

    A file named by several notices is loaded once; rows and tiles that a file
    repeats stay repeated.
    """
    notices = parse_notices(read_table(spark, root, "notices"))
    named = notices.where("status = 'succeeded'").select(F.col("s3_output_path").alias("path"))
    return (read_table(spark, root, "results").join(named, "path", "left_semi")
            .select("path", "aois", F.explode("tiles").alias("tile")))


def replace_subscriptions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the subscription file between two waves of receives.

    Receives up to the median batch id run against the subscriptions as
    published; the file is then republished with boxes recomputed from the
    geometry, and later receives run against the new file.  Earlier tiles
    are not rematched.  Returns results tagged with the subscription version.
    """
    from tilewatch.operators.quality import repair_bboxes

    base = out or run_dir(spark, "replace_subscriptions")
    subs = f"{base}/subs/subscriptions.parquet"
    arrivals = read_table(spark, root, "arrivals")
    tiles = read_table(spark, root, "tiles")
    cut = arrivals.agg(F.percentile_approx("batch_id", F.lit(0.5)).alias("m")).first()["m"]
    cut = cut if cut is not None else 0
    aois = read_table(spark, root, "aois")
    publish_geoparquet(aois, subs)
    first = process_receives(spark, arrivals.where(F.col("batch_id") <= cut),
                             scan_aois(spark, current_version(spark, subs)), tiles, f"{base}/v1")
    publish_geoparquet(repair_bboxes(aois.withColumn("source_file", F.lit(None).cast("string"))
                                       .withColumn("landed_at", F.lit(None).cast("timestamp")))
                       .select(*aois.columns), subs)
    second = process_receives(spark, arrivals.where(F.col("batch_id") > cut),
                              scan_aois(spark, current_version(spark, subs)), tiles, f"{base}/v2")
    return (first["results"].withColumn("subscription_version", F.lit(1))
            .unionByName(second["results"].withColumn("subscription_version", F.lit(2)))
            .select("batch_id", "subscription_version", "aois", "tiles", "n_tiles"))
