"""Jobs over the arrival feed of a folder (``arrivals.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.operators import arrivals as A
from tilewatch.sources.tables import read_table


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    return A.parse_envelopes(read_table(spark, root, "arrivals"))


def paths(spark: SparkSession, root: str) -> DataFrame:
    return A.object_paths(envelopes(spark, root))


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return envelopes(spark, root).select("batch_id", "record_pos", "message_id", "queue_name",
                                         "event", "n_records", "malformed")


def drop_test_events(spark: SparkSession, root: str) -> DataFrame:
    return A.drop_test_events(envelopes(spark, root)).select("batch_id", "record_pos",
                                                             "message_id")


def object_paths(spark: SparkSession, root: str) -> DataFrame:
    return paths(spark, root).select("batch_id", "record_pos", "rec_pos", "message_id",
                                     "event_name", "event_time", "bucket", "raw_key", "key",
                                     "path", "size")


def filter_tile_arrivals(spark: SparkSession, root: str, prefix: str = "prod") -> DataFrame:
    return A.filter_tile_arrivals(paths(spark, root), prefix).select(
        "batch_id", "record_pos", "rec_pos", "message_id", "path", "event_time")


def batch_sources(spark: SparkSession, root: str) -> DataFrame:
    return A.batch_sources(paths(spark, root))


def micro_batches(spark: SparkSession, root: str) -> DataFrame:
    return A.micro_batches(envelopes(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return A.redelivered_messages(read_table(spark, root, "arrivals"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    env = envelopes(spark, root)
    return A.late_arrivals(env, A.object_paths(env))


def batch_fill(spark: SparkSession, root: str) -> DataFrame:
    return A.batch_fill(envelopes(spark, root).select("queue_name", "batch_id"))


# Reference SQL (DuckDB dialect) for jobs that need no envelope decoding.

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS receives,
       max(TRY_CAST(approximate_receive_count AS INTEGER)) AS max_receive_count,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       min(sent_at) AS first_sent_at
FROM arrivals GROUP BY message_id HAVING count(*) > 1
"""

BATCH_FILL_SQL = """
WITH b AS (
  SELECT string_split(event_source_arn, ':')[-1] AS queue_name, batch_id, count(*) AS n
  FROM arrivals GROUP BY 1, 2)
SELECT queue_name, count(*) AS n_batches, sum(n) AS n_records, max(n) AS max_records,
       count(*) FILTER (WHERE n = 100) AS full_batches,
       count(*) FILTER (WHERE n = 1) AS single_batches
FROM b GROUP BY queue_name
"""
