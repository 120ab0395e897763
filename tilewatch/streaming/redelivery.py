"""The arrival stream with redelivery: a failed message comes back until it succeeds,
or is a dead letter after ten failures.

Spark's keyed state plays the part of the queue.  It holds each message that is
not settled, and hands it out once for each attempt.  A micro-batch matches what
was handed out and logs the outcome of every attempt; the log is itself a source
of the stream, so a failure of one micro-batch makes the next one try again.
State, outcomes and results carry the number of their micro-batch, so one that
is run again after a stop replaces what it wrote, and no attempt is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tilewatch.operators.arrivals import MAX_BATCH
from tilewatch.operators.audit import DEAD_LETTER_AFTER
from tilewatch.operators.publishing import number_rows
from tilewatch.plans.receives import run_receives
from tilewatch.session import make_dir, run_dir
from tilewatch.sources.landed import announced_tiles
from tilewatch.sources.sinks import write_keyed
from tilewatch.sources.tables import read_table, scan_aois, table_path
from tilewatch.streaming.jobs import MAX_FILES_PER_TRIGGER, read_stream

#: Outcome of each attempt.  ``version`` counts how often another body was found for the message.
OUTCOME = "message_id string, version int, attempt int, failed boolean, error string, batch_id long, epoch long"
#: An event of a message: a delivery with ``body``, or the outcome of an attempt.
EVENT = ["message_id", "batch_id", "record_pos", "event_source_arn", "sent_at", "body", "version", "attempt", "failed"]
DUE = "message_id string, event_source_arn string, sent_at timestamp, body string, version int, attempt int"
#: ``attempt`` is the one under way, and 0 once the message is settled; the body is then dropped.
STATE = "batch_id long, record_pos int, event_source_arn string, sent_at timestamp, body string, digest long, version int, attempt int"
#: Receives of one micro-batch are numbered from here on for messages that are tried again.
RETRIES_FROM, RECEIVES_PER_BATCH = 500_000, 1_000_000


def _digest(body: str | None) -> int:
    import zlib

    return zlib.crc32((body or "").encode()) - 2 * (body is None)


def hand_out(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update a message's state by its events and return the attempt that is due, if any.

    The body of the least (batch_id, record_pos) counts.  If it turns up late and
    is another one than before, the message starts anew.
    """
    position, arn, sent_at, body, digest, version, attempt = None, None, None, None, 0, 0, 0
    if state.exists:
        batch_id, record_pos, arn, sent_at, body, digest, version, attempt = state.get
        position = (batch_id, record_pos)
    due, outcomes = False, []
    for events in parts:
        for event in events.itertuples(index=False):
            if not pd.isna(event.attempt):
                outcomes.append(event)
                continue
            at = (int(event.batch_id), int(event.record_pos))
            if position is not None and at >= position:
                continue
            found = None if pd.isna(event.body) else event.body
            if position is None or _digest(found) != digest:
                arn, sent_at, body, digest = event.event_source_arn, event.sent_at, found, _digest(found)
                version, attempt, due = version + 1, 1, True
            position = at
    for event in outcomes:
        if not due and event.version == version and event.attempt == attempt:
            due = bool(event.failed) and attempt < DEAD_LETTER_AFTER
            attempt, body = (attempt + 1, body) if due else (0, None)
    state.update((*position, arn, sent_at, body, digest, version, attempt))
    if due:
        yield pd.DataFrame([(key[0], arn, sent_at, body, version, attempt)],
                           columns=["message_id", "event_source_arn", "sent_at", "body", "version", "attempt"])


def _receives(due: DataFrame, epoch: int) -> DataFrame:
    """Messages in receives of at most 100; those that are tried again come apart from new ones."""
    first = F.when(F.col("attempt") > 1, RETRIES_FROM).otherwise(0) + F.lit(epoch * RECEIVES_PER_BATCH)
    return number_rows(due).withColumn("batch_id", first + (F.col("_idx") / MAX_BATCH).cast("long")).withColumn(
        "record_pos", (F.col("_idx") % MAX_BATCH).cast("int")).drop("_idx")


def stream_redelivery(spark: SparkSession, root: str, out: str | None = None, max_files: int = MAX_FILES_PER_TRIGGER,
                      on_step: Callable | None = None, partitions: int | None = None) -> DataFrame:
    """``message_id, state, attempts, error`` of every message once none is left to try.

    Results, notices and attempt rows are written per receive, outcomes and
    dead letters per micro-batch.  Micro-batches open only the tile files that
    their messages name.  ``partitions`` is the number of partitions of the
    state, which a restart can't change.  ``on_step(name, epoch)`` runs after a
    micro-batch's ``results`` are written and after ``all`` its writes.
    """
    base = out or run_dir(spark, "stream_redelivery")
    tiles = read_table(spark, root, "tiles")
    log = make_dir(spark, f"{base}/outcomes")
    step = on_step if on_step is not None else lambda name, epoch: None

    def each(batch: DataFrame, epoch: int) -> None:
        due = batch.checkpoint()
        if due.isEmpty():
            return
        arrivals = _receives(due, epoch).checkpoint()
        status = run_receives(spark, arrivals, scan_aois(spark, table_path(root, "aois")), announced_tiles(tiles, f"{base}/landed"), base,
                              unit=("batch_id", "message_id"), before_notices=lambda: step("results", epoch))
        outcomes = status.select("message_id", "batch_id", "failed", "error").join(
            arrivals.select("message_id", "version", "attempt"), "message_id").withColumn("epoch", F.lit(epoch).cast("long")).checkpoint()
        dead = outcomes.where(F.col("failed") & (F.col("attempt") >= DEAD_LETTER_AFTER))
        write_keyed(dead, f"{base}/dead_letters", ["epoch"], gather=False)
        write_keyed(outcomes, log, ["epoch"], gather=False)
        step("all", epoch)

    def events(stream: DataFrame, kinds: dict) -> DataFrame:
        return stream.select(*(F.col(c) if c in stream.columns else F.lit(None).cast(kinds[c]).alias(c) for c in EVENT))

    delivered = read_stream(spark, root, "arrivals", max_files)
    tried = spark.readStream.schema(OUTCOME).parquet(log)
    kinds = dict(tried.dtypes) | dict(delivered.dtypes)
    due = events(delivered, kinds).unionByName(events(tried, kinds)).groupBy("message_id").applyInPandasWithState(
        hand_out, DUE, STATE, "append", GroupStateTimeout.NoTimeout)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions or min(int(before), spark.sparkContext.defaultParallelism))
    try:
        query = due.writeStream.option("checkpointLocation", f"{base}/_checkpoint").foreachBatch(each).trigger(processingTime="0 seconds").start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    try:
        query.processAllAvailable()  # outcomes count as data, so this ends when no message is left to try
    finally:
        query.stop()
    return settled(spark.read.schema(OUTCOME).parquet(log))


def settled(outcomes: DataFrame) -> DataFrame:
    """Final state of each message from the outcomes of its attempts."""
    last = outcomes.groupBy("message_id").agg(F.max(F.struct("version", "attempt", "failed", "error")).alias("last"))
    return last.select("message_id", F.when(F.col("last.failed"), "dead_letter").otherwise("succeeded").alias("state"),
                       F.col("last.attempt").cast("long").alias("attempts"), "last.error")
