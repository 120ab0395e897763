"""Operators over the arrival feed: queue records announcing landed tile files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.functions.envelopes import (
    decode_key,
    is_created,
    is_tile_key,
    parse_envelope,
    queue_name,
)

MAX_BATCH = 100
WAIT_SECONDS = 5


def parse_envelopes(arrivals: DataFrame) -> DataFrame:
    """One row per queue record: queue, event kind, record count, malformed flag,
    and the parsed ``records`` (null for test events and malformed bodies)."""
    return (arrivals.withColumn("_env", parse_envelope("body"))
                    .select("batch_id", "record_pos", "message_id", "sent_at",
                            queue_name("event_source_arn").alias("queue_name"),
                            F.col("_env.event").alias("event"),
                            F.col("_env.n_records").alias("n_records"),
                            F.col("_env.malformed").alias("malformed"),
                            F.col("_env.records").alias("records")))


def drop_test_events(envelopes: DataFrame) -> DataFrame:
    """Remove bucket test events; keep malformed rows and rows with no Event."""
    return envelopes.where(~F.col("event").eqNullSafe(F.lit("s3:TestEvent")))


def object_paths(envelopes: DataFrame, decode_keys: bool = True) -> DataFrame:
    """One row per storage record inside each readable, non-test envelope."""
    recs = envelopes.where(~F.col("malformed") & F.col("records").isNotNull()).select(
        "batch_id", "record_pos", "message_id", "sent_at", "queue_name",
        F.posexplode("records").alias("rec_pos", "r"))
    raw = F.col("r.s3.object.key")
    key = decode_key(raw) if decode_keys else raw
    out = recs.select(
        "batch_id", "record_pos", F.col("rec_pos").cast("int").alias("rec_pos"), "message_id",
        "sent_at", "queue_name",
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventTime").try_cast("timestamp").alias("event_time"),
        F.col("r.s3.bucket.name").alias("bucket"),
        raw.alias("raw_key"),
        key.alias("key"),
        F.col("r.s3.object.size").alias("size"))
    return out.withColumn("path", F.concat(F.lit("s3://"), "bucket", F.lit("/"), "key"))



def filter_tile_arrivals(paths: DataFrame, prefix: str = "prod") -> DataFrame:
    """Object-created records under ``<prefix>/compare/`` (no suffix test)."""
    return paths.where(is_created("event_name") & is_tile_key("key", (f"{prefix}/compare/",)))


def tile_records(paths: DataFrame) -> DataFrame:
    """Object-created records for tile files of any namespace."""
    return paths.where(is_created("event_name") & is_tile_key("key"))


def batch_sources(paths: DataFrame) -> DataFrame:
    """Per receive, its tile file paths in (record_pos, rec_pos) order, repeats kept."""
    return (tile_records(paths)
            .groupBy("batch_id")
            .agg(F.sort_array(F.collect_list(F.struct("record_pos", "rec_pos", "path"))).alias("_l"))
            .select("batch_id", F.transform("_l", lambda s: s["path"]).alias("source_files"))
            .withColumn("n_files", F.size("source_files")))


#: Queues are cut in slices of this many seconds at least, longer than a receive lasts; so many slices are chained in one task.
SLICE_SECONDS, CHAINED = 10, 360
#: Longer slices, each so many times the one before, serve as long as none holds more messages than this.
LONGER, SLICE_MESSAGES = [8**k for k in range(7)], 10_000


def slice_seconds(messages: DataFrame) -> int:
    """How long the slices of these messages (``queue_name``, ``at`` in microseconds) are best.

    Each slice costs a few calls of Python, so those of quiet queues are long.
    """
    slices = messages.groupBy("queue_name", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)).alias("slice")).count()
    wider = slices.withColumn("times", F.explode(F.array(*map(F.lit, LONGER))))
    counts = wider.groupBy("queue_name", "times", F.floor(F.col("slice") / F.col("times"))).agg(F.sum("count").alias("n"))
    times = counts.groupBy("times").agg(F.max("n").alias("n")).where(F.col("n") <= SLICE_MESSAGES).agg(F.max("times")).first()[0]
    return SLICE_SECONDS * (times or 1)


def _next_starts(times: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For a receive that starts at each of a slice's messages: where the next one starts, counted on into the messages ``after``."""
    late = np.searchsorted(np.concatenate([times, after]), times + WAIT_SECONDS * 1_000_000, "right")
    return np.minimum(np.arange(len(times)) + MAX_BATCH, late)


def _slice_steps(own: pd.DataFrame, following: pd.DataFrame) -> pd.DataFrame:
    """What each possible first start in a slice leads to.

    ``leaves`` is the first start in the next slice, ``receives`` how many start
    in this one, and ``held`` how many messages the last of them takes from it.
    The last entry is for a slice without a start.
    """
    if own.empty:
        return pd.DataFrame(columns=["queue_name", "slice", "leaves", "receives", "held"])
    n = len(own)
    after = np.sort(following["then"].to_numpy()) if len(following) else np.zeros(0, np.int64)
    steps = _next_starts(np.sort(own["at"].to_numpy()), after)
    leaves, receives, held = (np.zeros(n + 1, np.int64) for _ in range(3))
    for i in range(n - 1, -1, -1):
        to = steps[i]
        inside = to < n
        leaves[i], receives[i], held[i] = (leaves[to], receives[to] + 1, held[to]) if inside else (to - n, 1, n - i)
    entries = slice(0, MAX_BATCH)  # a receive that began earlier takes fewer messages than that
    return pd.DataFrame({"queue_name": own["queue_name"].iloc[:1], "slice": own["slice"].iloc[:1],
                         "leaves": [leaves[entries]], "receives": [receives[entries]], "held": [held[entries]]})


def _chain(steps: pd.DataFrame) -> pd.DataFrame:
    """The steps of successive slices as one, for every first start in the first of them."""
    steps = steps.sort_values("slice")
    at = np.arange(len(steps["leaves"].iloc[0]))
    receives = np.zeros(len(at), np.int64)
    for leaves, more, left in zip(steps["leaves"], steps["receives"], steps["held"], strict=True):
        receives += more[at]
        held, at = left[at], leaves[at]
    return pd.DataFrame({"queue_name": steps["queue_name"].iloc[:1].to_numpy(), "part": steps["part"].iloc[:1].to_numpy(),
                         "leaves": [at], "receives": [receives], "held": [held]})


def _walk(steps: pd.DataFrame, order: str, entry: int = 0, before: int = 0, held: int = 0) -> pd.DataFrame:
    """Follow a queue through ``steps`` from a known first start.

    Adds to each: its first start (``entry``), the number of receives ``before``
    it, and how many messages the last of these ``held`` already.
    """
    steps = steps.sort_values(order)
    rows = []
    for leaves, receives, left in zip(steps["leaves"], steps["receives"], steps["held"], strict=True):
        rows.append((entry, before, held))
        entry, before, held = int(leaves[entry]), before + int(receives[entry]), int(left[entry])
    walked = pd.DataFrame(rows, columns=["entry", "before", "held"], index=steps.index)
    return pd.concat([steps[["queue_name", order]], walked], axis=1)


def _walk_slices(steps: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    return _walk(steps, "slice", *(int(start[c].iloc[0]) for c in ("entry", "before", "held")))


def _cut(own: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    """Number a slice's messages; those before its first start belong to the last receive of the slice before."""
    own = own.sort_values(["at", "message_id"])
    entry, number, held = (int(start[c].iloc[0]) for c in ("entry", "before", "held"))
    steps = _next_starts(own["at"].to_numpy(), np.zeros(0, np.int64))
    starts = [-held] if entry else []
    while entry < len(own):
        starts.append(entry)
        entry = int(steps[entry])
    places = np.arange(len(own))
    which = np.searchsorted(starts, places, "right") - 1
    first = number if starts and starts[0] < 0 else number + 1
    return pd.DataFrame({"queue_name": own["queue_name"], "message_id": own["message_id"],
                         "batch_seq": first + which, "pos": places - np.array(starts)[which]})


def micro_batches(envelopes: DataFrame) -> DataFrame:
    """Cut each queue's messages into receives of at most 100 gathered within 5 s.

    Where a receive starts depends on all before it, yet a busy queue is cut by
    many tasks.  At most 100 messages of a slice of time can be the first to
    start a receive there.  For each of them, one task per slice finds where the
    cut enters the next slice; these small tables are chained, first those of
    successive slices and then over the whole queue; and each slice is cut from its known entry.
    """
    messages = envelopes.groupBy("message_id").agg(F.unix_micros(F.min("sent_at")).alias("at"), F.min("queue_name").alias("queue_name"))
    messages = messages.withColumn("slice", F.floor(F.col("at") / (slice_seconds(messages) * 1_000_000)))
    first = Window.partitionBy("queue_name", "slice").orderBy("at", "message_id")
    heads = messages.withColumn("n", F.row_number().over(first)).where(F.col("n") <= MAX_BATCH).select(
        F.col("queue_name").alias("queue"), (F.col("slice") - 1).alias("before"), F.col("at").alias("then"))
    by_slice = messages.groupBy("queue_name", "slice")
    steps = by_slice.cogroup(heads.groupBy("queue", "before")).applyInPandas(
        _slice_steps, "queue_name string, slice long, leaves array<long>, receives array<long>, held array<long>")
    by_part = steps.withColumn("part", F.floor(F.col("slice") / CHAINED)).groupBy("queue_name", "part")
    parts = by_part.applyInPandas(_chain, "queue_name string, part long, leaves array<long>, receives array<long>, held array<long>")
    found = "entry long, before long, held long"
    entries = parts.groupBy("queue_name").applyInPandas(lambda rows: _walk(rows, "part"), f"queue_name string, part long, {found}")
    slices = by_part.cogroup(entries.groupBy("queue_name", "part")).applyInPandas(
        _walk_slices, f"queue_name string, slice long, {found}")
    return by_slice.cogroup(slices.groupBy("queue_name", "slice")).applyInPandas(
        _cut, "queue_name string, message_id string, batch_seq long, pos int")


def redelivered_messages(arrivals: DataFrame) -> DataFrame:
    return (arrivals.groupBy("message_id")
                    .agg(F.count(F.lit(1)).alias("receives"),
                         F.max(F.col("approximate_receive_count").try_cast("int"))
                          .alias("max_receive_count"),
                         F.min("batch_id").alias("first_batch_id"),
                         F.max("batch_id").alias("last_batch_id"),
                         F.min("sent_at").alias("first_sent_at"))
                    .where(F.col("receives") > 1))


def late_arrivals(envelopes: DataFrame, paths: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    ev = paths.groupBy("message_id").agg(F.min("event_time").alias("event_time_min"))
    sent = envelopes.groupBy("message_id").agg(F.min("sent_at").alias("sent_at"),
                                               F.min("queue_name").alias("queue_name"))
    out = ev.join(sent, "message_id").withColumn(
        "delay_s", (F.unix_micros("sent_at") - F.unix_micros("event_time_min")) / 1e6)
    return out.where(F.col("delay_s") > threshold_s).select(
        "message_id", "queue_name", "event_time_min", "sent_at", "delay_s")


def batch_fill(envelopes: DataFrame, bound: int = MAX_BATCH) -> DataFrame:
    per_batch = envelopes.groupBy("queue_name", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    return per_batch.groupBy("queue_name").agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("n").alias("n_records"),
        F.max("n").alias("max_records"), F.count_if(F.col("n") == bound).alias("full_batches"),
        F.count_if(F.col("n") == 1).alias("single_batches"))
