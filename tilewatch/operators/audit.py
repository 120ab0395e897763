"""Audit operators: reconcile what landed, what was announced, what was matched
and what consumers were told, and summarise the receive log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.functions.envelopes import decode_key, is_created, is_tile_key

RUN_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
RUN_END = datetime(2026, 3, 30, tzinfo=timezone.utc)
FAILED = ("failed", "timed_out")
DEAD_LETTER_AFTER = 10
RESULT_PREFIXES = ("prod/intersects/", "staging/intersects/")


def _in_run(ts: Column, start: datetime, end: datetime) -> Column:
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def object_path(bucket="bucket", key="key") -> Column:
    return F.concat(F.lit("s3://"), F.col(bucket), F.lit("/"), F.col(key))


def submitted_files(objects: DataFrame, start: datetime = RUN_START,
                    end: datetime = RUN_END) -> DataFrame:
    """Tile files stored during the run: ``path``, ``landed_at`` and the listing columns."""
    return (objects.where(F.endswith("key", F.lit(".parquet")) & is_tile_key("key")
                          & _in_run(F.col("last_modified"), start, end))
                   .withColumn("path", object_path())
                   .withColumn("landed_at", F.col("last_modified")))


def seen_files(parsed: DataFrame) -> DataFrame:
    """Every (notice, decoded path) mention in parsed notices, either status."""
    return (parsed.where(~F.col("malformed"))
                  .select("notice_id", "received_at", "status",
                          F.explode("source_files").alias("raw_path"))
                  .withColumn("path", decode_key("raw_path")))


def missing_sources(objects: DataFrame, parsed: DataFrame) -> DataFrame:
    sub = submitted_files(objects).select("path").distinct()
    seen = seen_files(parsed).select("path").distinct()
    return (sub.join(seen, "path", "left_anti").select(F.col("path").alias("source_file"))
               .orderBy("source_file"))


def receives(attempts: DataFrame) -> DataFrame:
    """One row per receive (batch_id): start, duration, failed flag.  Rows logged
    twice change nothing."""
    return attempts.groupBy("batch_id").agg(
        F.min("ts").alias("start"),
        F.max("duration_ms").alias("duration_ms"),
        F.bool_or(F.col("status").isin(*FAILED)).alias("failed"),
        F.bool_and(F.col("status") == "succeeded").alias("all_succeeded"))


def run_metrics(attempts: DataFrame) -> DataFrame:
    return metrics_from_receives(receives(attempts))


def metrics_from_receives(r: DataFrame) -> DataFrame:
    """Per UTC minute of receive start: receives, failed receives, duration sum and mean."""
    return (r.groupBy(F.window("start", "1 minute")["start"].alias("minute"))
             .agg(F.count(F.lit(1)).alias("n_batches"),
                  F.count_if("failed").alias("n_errors"),
                  F.sum("duration_ms").alias("sum_duration_ms"),
                  F.avg("duration_ms").alias("avg_duration_ms")))


def run_summary(attempts: DataFrame) -> DataFrame:
    r = receives(attempts).withColumn("minute", F.date_trunc("minute", "start"))
    return r.agg(F.sum("duration_ms").alias("total_duration_ms"),
                 F.count(F.lit(1)).alias("n_batches"),
                 F.count_if("failed").alias("n_errors"),
                 F.min("minute").alias("first_minute"),
                 F.max("minute").alias("last_minute"))


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per attempt, a distinct (message_id, batch_id): failed, succeeded, first/last ts."""
    return attempts.groupBy("message_id", "batch_id").agg(
        F.bool_or(F.col("status").isin(*FAILED)).alias("any_failed"),
        F.bool_or(F.col("status") == "succeeded").alias("succeeded"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).withColumn("failed", F.col("any_failed") & ~F.col("succeeded"))


def retry_or_dead_letter(attempts: DataFrame, max_attempts: int = DEAD_LETTER_AFTER) -> DataFrame:
    a = attempt_outcomes(attempts)
    per_msg = a.groupBy("message_id").agg(
        F.count_if("failed").alias("failed_attempts"),
        F.bool_or("succeeded").alias("ever_succeeded"),
        F.min(F.when(F.col("failed"), F.col("first_ts"))).alias("first_failed_at"),
        F.max(F.when(F.col("failed"), F.col("last_ts"))).alias("last_failed_at"))
    return (per_msg.where((F.col("failed_attempts") > 0) & ~F.col("ever_succeeded"))
                   .select("message_id", "failed_attempts",
                           F.when(F.col("failed_attempts") >= max_attempts, F.lit("dead_letter"))
                            .otherwise(F.lit("retry")).alias("state"),
                           "first_failed_at", "last_failed_at"))


def message_outcomes(arrivals: DataFrame, attempts: DataFrame,
                     max_attempts: int = DEAD_LETTER_AFTER) -> DataFrame:
    msgs = arrivals.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("receives"),
        F.max(F.col("approximate_receive_count").try_cast("int")).alias("max_receive_count"),
        F.min("sent_at").alias("first_sent_at"))
    a = attempt_outcomes(attempts).groupBy("message_id").agg(
        F.bool_or("succeeded").alias("ok"), F.count_if("failed").alias("nf"))
    out = msgs.join(a, "message_id", "left")
    outcome = (F.when(F.coalesce("ok", F.lit(False)), F.lit("succeeded"))
                .when(F.coalesce("nf", F.lit(0)) >= max_attempts, F.lit("dead_letter"))
                .otherwise(F.lit("pending")))
    return out.select("message_id", "receives", "max_receive_count", "first_sent_at",
                      outcome.alias("outcome"))


def run_report(objects: DataFrame, parsed: DataFrame, attempts: DataFrame) -> DataFrame:
    sub = submitted_files(objects).select("path").distinct()
    seen = seen_files(parsed).select("path").distinct().withColumn("_seen", F.lit(True))
    files = sub.join(seen, "path", "left").agg(
        F.count(F.lit(1)).alias("n_submitted"),
        F.count_if(F.col("_seen").isNotNull()).alias("n_seen"))
    notes = parsed.agg(
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_distinct(F.when(F.col("status") == "succeeded", F.col("s3_output_path")))
         .alias("n_outputs"))
    dead = retry_or_dead_letter(attempts).agg(
        F.count_if(F.col("state") == "dead_letter").alias("n_dead"))
    out = files.crossJoin(notes).crossJoin(dead)
    return out.select("n_submitted", "n_seen", (F.col("n_submitted") - F.col("n_seen"))
                      .alias("n_missing"), "n_failed", "n_outputs", "n_dead",
                      ((F.col("n_submitted") == F.col("n_seen")) & (F.col("n_dead") == 0))
                      .alias("passed"))


_TRIM = r"(?U)^\s+|\s+$"


def last_error_line(error) -> Column:
    """The last line that is not blank, trimmed; '' when there is none."""
    e = F.col(error) if isinstance(error, str) else error
    lines = F.transform(F.split(F.coalesce(e, F.lit("")), r"\r\n|\r|\n"),
                        lambda s: F.regexp_replace(s, _TRIM, ""))
    kept = F.filter(lines, lambda s: s != "")
    return F.coalesce(F.element_at(kept, -1), F.lit(""))


def error_summary(parsed: DataFrame) -> DataFrame:
    failed = parsed.where(~F.col("malformed") & (F.col("status") == "failed")).withColumn(
        "error_line", last_error_line("error"))
    per_line = failed.groupBy("error_line").agg(
        F.count(F.lit(1)).alias("n_notices"),
        F.count_if(F.size("source_files") == 0).alias("n_empty"))
    files = (failed.select("error_line", F.explode("source_files").alias("f"))
                   .groupBy("error_line").agg(F.count_distinct("f").alias("n_files")))
    return (per_line.join(files, "error_line", "left")
                    .select("error_line", "n_notices", F.coalesce("n_files", F.lit(0))
                            .alias("n_files"), "n_empty"))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def stress_latency(objects: DataFrame, parsed: DataFrame, deadline_s: float = 3600.0) -> DataFrame:
    sub = submitted_files(objects).groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    first = seen_files(parsed).groupBy("path").agg(F.min("received_at").alias("first_notice_at"))
    out = sub.join(first, "path", "left").withColumn(
        "latency_s", _seconds_between(F.col("first_notice_at"), F.col("landed_at")))
    return out.select(F.col("path").alias("source_file"), "landed_at", "first_notice_at",
                      "latency_s",
                      F.coalesce(F.col("latency_s") > deadline_s, F.lit(True)).alias("late"))


def throughput_per_minute(parsed: DataFrame, tiles: DataFrame) -> DataFrame:
    """Tiles matched per minute: each success-notice entry counts the rows of the
    latest version of its file landed no later than the notice (an as-of join)."""
    entries = (seen_files(parsed).where(F.col("status") == "succeeded")
                                 .withColumn("_e", F.monotonically_increasing_id()))
    versions = tiles.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    asof = (entries.join(versions, (entries["path"] == versions["source_file"])
                         & (versions["landed_at"] <= entries["received_at"]), "left")
                   .groupBy("_e", "notice_id", "received_at")
                   .agg(F.max_by("rows", "landed_at").alias("rows")))
    minute = F.date_trunc("minute", "received_at").alias("minute")
    files = asof.groupBy(minute).agg(F.count(F.lit(1)).alias("n_files"), F.sum("rows").alias("n_tiles"))
    # A notice that lists no file still counts.
    notices = parsed.where(F.col("status") == "succeeded").groupBy(minute).agg(
        F.count_distinct("notice_id").alias("n_notices"))
    per_min = notices.join(files, "minute", "left").select(
        "minute", "n_notices", F.coalesce("n_files", F.lit(0).cast("long")).alias("n_files"),
        F.coalesce("n_tiles", F.lit(0)).cast("long").alias("n_tiles"))
    return per_min.withColumn("tiles_per_s", F.col("n_tiles") / F.lit(60.0))


def expired_objects(objects: DataFrame, as_of: datetime = RUN_END, days: int = 14,
                    prefixes=("prod/compare/", "staging/compare/") + RESULT_PREFIXES) -> DataFrame:
    """Inputs and results past retention (subscriptions never expire).  Reports only."""
    under = F.lit(False)
    for p in prefixes:
        under = under | (F.startswith("key", F.lit(p)) & (F.length("key") > len(p)))
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    old = objects.where(under & (F.col("last_modified") < cutoff))
    age = F.floor(_seconds_between(F.lit(as_of), F.col("last_modified")) / 86400).cast("int")
    return old.select("key", "size", "last_modified", age.alias("age_days"))


def storage_by_area(objects: DataFrame) -> DataFrame:
    has_slash = F.instr("key", "/") > 0
    rest = F.when(has_slash, F.expr("substr(key, instr(key, '/') + 1)"))
    ns = F.when(has_slash, F.substring_index("key", "/", 1)).otherwise(F.col("key"))
    area = F.when(F.instr(F.coalesce(rest, F.lit("")), "/") > 0,
                  F.substring_index(rest, "/", 1)).otherwise(F.lit(""))
    return (objects.groupBy(ns.alias("namespace"), area.alias("area"))
                   .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size").alias("total_bytes"),
                        F.count_if(F.col("size") == 0).alias("n_empty"),
                        F.max("last_modified").alias("newest")))


def orphan_results(objects: DataFrame, parsed: DataFrame, start: datetime = RUN_START,
                   end: datetime = RUN_END) -> DataFrame:
    results = (objects.where(F.endswith("key", F.lit(".parquet"))
                             & is_tile_key("key", RESULT_PREFIXES)
                             & _in_run(F.col("last_modified"), start, end))
                      .withColumn("path", object_path()))
    refs = (parsed.where(~F.col("malformed") & (F.col("status") == "succeeded"))
                  .select(F.col("s3_output_path").alias("path")).distinct())
    return results.join(refs, "path", "left_anti").select("key", "size", "last_modified")


def notices_without_results(objects: DataFrame, parsed: DataFrame) -> DataFrame:
    ok = parsed.where(~F.col("malformed") & (F.col("status") == "succeeded")
                      & F.col("s3_output_path").isNotNull())
    listed = objects.select(object_path().alias("s3_output_path")).distinct()
    return ok.join(listed, "s3_output_path", "left_anti").select(
        "notice_id", "received_at", "s3_output_path")


def _stored_tiles(objects: DataFrame, start=RUN_START, end=RUN_END) -> DataFrame:
    return objects.where(F.endswith("key", F.lit(".parquet")) & is_tile_key("key")
                         & _in_run(F.col("last_modified"), start, end))


def files_never_announced(objects: DataFrame, paths: DataFrame) -> DataFrame:
    announced = paths.where(is_created("event_name")).select("bucket", "key").distinct()
    return (_stored_tiles(objects).join(announced, ["bucket", "key"], "left_anti")
                                  .select("key", "size", "last_modified"))


def announced_files_absent(objects: DataFrame, paths: DataFrame) -> DataFrame:
    ann = paths.where(is_created("event_name") & is_tile_key("key"))
    absent = ann.join(objects.select("bucket", "key"), ["bucket", "key"], "left_anti")
    return absent.groupBy("path").agg(F.count_distinct("message_id").alias("n_messages"),
                                      F.min("event_time").alias("first_event_time"))


def batch_cost(arrivals: DataFrame, paths: DataFrame, sources: DataFrame, attempts: DataFrame,
               tiles: DataFrame) -> DataFrame:
    msgs = arrivals.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_messages"))
    entries = paths.where(is_created("event_name") & is_tile_key("key"))
    versions = tiles.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    rows = (entries.join(versions, (entries["path"] == versions["source_file"])
                         & (entries["event_time"] == versions["landed_at"]), "left")
                   .groupBy("batch_id").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n_tiles")))
    att = attempts.groupBy("batch_id").agg(
        F.bool_or(F.col("status").isin(*FAILED)).alias("_f"),
        F.max("duration_ms").alias("duration_ms"))
    out = (msgs.join(sources.select("batch_id", "n_files"), "batch_id", "left")
               .join(rows, "batch_id", "left").join(att, "batch_id", "left"))
    status = F.when(F.col("_f"), F.lit("failed")).when(F.col("_f").isNotNull(), F.lit("succeeded"))
    return out.select("batch_id", "n_messages",
                      F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                      F.coalesce("n_tiles", F.lit(0)).cast("long").alias("n_tiles"),
                      status.alias("status"), "duration_ms")


def silent_successes(attempts: DataFrame, sources: DataFrame, parsed: DataFrame) -> DataFrame:
    ok = attempts.groupBy("batch_id").agg(
        F.bool_and(F.col("status") == "succeeded").alias("all_ok"),
        F.min("ts").alias("first_ts")).where("all_ok")
    mentioned = (seen_files(parsed).where(F.col("status") == "succeeded")
                                   .select("path").distinct().withColumn("_m", F.lit(1)))
    per_path = (sources.where(F.col("n_files") > 0)
                       .select("batch_id", F.explode("source_files").alias("path"))
                       .join(mentioned, "path", "left")
                       .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_files"),
                                                F.count("_m").alias("n_mentioned")))
    return (ok.join(per_path, "batch_id").where(F.col("n_mentioned") == 0)
              .select("batch_id", F.col("n_files").cast("long"), "first_ts"))


def oversized_notices(notices: DataFrame, parsed: DataFrame, limit: int = 256 * 1024) -> DataFrame:
    from tilewatch.functions.notices import first_deliveries

    first = first_deliveries(notices).withColumn("body_bytes", F.octet_length("body").cast("long"))
    big = first.where(F.col("body_bytes") > limit).select("notice_id", "body_bytes")
    return big.join(parsed.select("notice_id", F.size("source_files").alias("n")), "notice_id",
                    "left").select("notice_id", "body_bytes",
                                   F.when(F.col("n") >= 0, F.col("n")).cast("int")
                                    .alias("n_source_files"))


def duplicate_notices(notices: DataFrame) -> DataFrame:
    return (notices.groupBy("notice_id")
                   .agg(F.count(F.lit(1)).alias("deliveries"),
                        F.min("received_at").alias("first_received_at"),
                        F.max("received_at").alias("last_received_at"),
                        (F.count_distinct("body") == 1).alias("same_body"))
                   .where(F.col("deliveries") > 1))
