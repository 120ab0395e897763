"""Audit jobs: reconcile the bucket listing, arrival feed, receive log and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewatch.functions.notices import parse_notices as _parse_notices
from tilewatch.operators import arrivals as A
from tilewatch.operators import audit as U
from tilewatch.session import run_dir
from tilewatch.sources.sinks import write_keyed
from tilewatch.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return _parse_notices(read_table(spark, root, "notices"))


def _paths(spark: SparkSession, root: str) -> DataFrame:
    return A.object_paths(A.parse_envelopes(read_table(spark, root, "arrivals")))


def parse_notices(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    return U.run_report(read_table(spark, root, "objects"), _parsed(spark, root),
                        read_table(spark, root, "attempts"))


def missing_sources(spark: SparkSession, root: str) -> DataFrame:
    return U.missing_sources(read_table(spark, root, "objects"), _parsed(spark, root))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return U.run_metrics(read_table(spark, root, "attempts"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return U.run_summary(read_table(spark, root, "attempts"))


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return U.message_outcomes(read_table(spark, root, "arrivals"),
                              read_table(spark, root, "attempts"))


def retry_or_dead_letter(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Messages without a success, written as a table of dead letters
    (``state=dead_letter``) and one of messages to try again (``state=retry``)."""
    states = U.retry_or_dead_letter(read_table(spark, root, "attempts"))
    path = write_keyed(states, out or run_dir(spark, "retry_or_dead_letter"), ["state"], gather=False)
    return spark.read.schema(states.schema).parquet(path).select(states.columns)


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    return U.error_summary(_parsed(spark, root))


def stress_latency(spark: SparkSession, root: str) -> DataFrame:
    return U.stress_latency(read_table(spark, root, "objects"), _parsed(spark, root))


def throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return U.throughput_per_minute(_parsed(spark, root), read_table(spark, root, "tiles"))


def expired_objects(spark: SparkSession, root: str) -> DataFrame:
    return U.expired_objects(read_table(spark, root, "objects"))


def storage_by_area(spark: SparkSession, root: str) -> DataFrame:
    return U.storage_by_area(read_table(spark, root, "objects"))


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    return U.orphan_results(read_table(spark, root, "objects"), _parsed(spark, root))


def notices_without_results(spark: SparkSession, root: str) -> DataFrame:
    return U.notices_without_results(read_table(spark, root, "objects"), _parsed(spark, root))


def files_never_announced(spark: SparkSession, root: str) -> DataFrame:
    return U.files_never_announced(read_table(spark, root, "objects"), _paths(spark, root))


def announced_files_absent(spark: SparkSession, root: str) -> DataFrame:
    return U.announced_files_absent(read_table(spark, root, "objects"), _paths(spark, root))


def batch_cost(spark: SparkSession, root: str) -> DataFrame:
    arrivals = read_table(spark, root, "arrivals")
    paths = A.object_paths(A.parse_envelopes(arrivals))
    return U.batch_cost(arrivals, paths, A.batch_sources(paths),
                        read_table(spark, root, "attempts"), read_table(spark, root, "tiles"))


def silent_successes(spark: SparkSession, root: str) -> DataFrame:
    return U.silent_successes(read_table(spark, root, "attempts"),
                              A.batch_sources(_paths(spark, root)), _parsed(spark, root))


def oversized_notices(spark: SparkSession, root: str) -> DataFrame:
    notices = read_table(spark, root, "notices")
    return U.oversized_notices(notices, _parse_notices(notices))


def duplicate_notices(spark: SparkSession, root: str) -> DataFrame:
    return U.duplicate_notices(read_table(spark, root, "notices"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what several audit jobs return; the test suite compares them.

STORAGE_BY_AREA_SQL = """
SELECT CASE WHEN strpos(key, '/') > 0 THEN split_part(key, '/', 1) ELSE key END AS namespace,
       CASE WHEN strpos(key, '/') > 0 AND strpos(substr(key, strpos(key, '/') + 1), '/') > 0
            THEN split_part(key, '/', 2) ELSE '' END AS area,
       count(*) AS n_objects, sum(size) AS total_bytes,
       count(*) FILTER (WHERE size = 0) AS n_empty, max(last_modified) AS newest
FROM objects GROUP BY 1, 2
"""

EXPIRED_OBJECTS_SQL = """
SELECT key, size, last_modified,
       CAST(floor((epoch(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch(last_modified)) / 86400)
            AS INTEGER) AS age_days
FROM objects
WHERE ((starts_with(key, 'prod/compare/') AND length(key) > 13)
    OR (starts_with(key, 'staging/compare/') AND length(key) > 16)
    OR (starts_with(key, 'prod/intersects/') AND length(key) > 16)
    OR (starts_with(key, 'staging/intersects/') AND length(key) > 19))
  AND last_modified < TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""

DUPLICATE_NOTICES_SQL = """
SELECT notice_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT body) = 1 AS same_body
FROM notices GROUP BY notice_id HAVING count(*) > 1
"""

RECEIVES_SQL = """
WITH r AS (
  SELECT batch_id, min(ts) AS start, max(duration_ms) AS d,
         bool_or(status IN ('failed', 'timed_out')) AS f
  FROM attempts GROUP BY batch_id)
"""

RUN_METRICS_SQL = RECEIVES_SQL + """
SELECT date_trunc('minute', start) AS minute, count(*) AS n_batches,
       count(*) FILTER (WHERE f) AS n_errors, sum(d) AS sum_duration_ms, avg(d) AS avg_duration_ms
FROM r GROUP BY 1
"""

RUN_SUMMARY_SQL = RECEIVES_SQL + """
SELECT sum(d) AS total_duration_ms, count(*) AS n_batches, count(*) FILTER (WHERE f) AS n_errors,
       min(date_trunc('minute', start)) AS first_minute,
       max(date_trunc('minute', start)) AS last_minute
FROM r
"""

ATTEMPT_STATE_SQL = """
WITH a AS (
  SELECT message_id, batch_id, bool_or(status IN ('failed', 'timed_out')) AS af,
         bool_or(status = 'succeeded') AS s, min(ts) AS t1, max(ts) AS t2
  FROM attempts GROUP BY message_id, batch_id),
m AS (
  SELECT message_id, count(*) FILTER (WHERE af AND NOT s) AS fa, bool_or(s) AS ok,
         min(t1) FILTER (WHERE af AND NOT s) AS ff, max(t2) FILTER (WHERE af AND NOT s) AS lf
  FROM a GROUP BY message_id)
"""

RETRY_OR_DEAD_LETTER_SQL = ATTEMPT_STATE_SQL + """
SELECT message_id, fa AS failed_attempts,
       CASE WHEN fa >= 10 THEN 'dead_letter' ELSE 'retry' END AS state,
       ff AS first_failed_at, lf AS last_failed_at
FROM m WHERE fa > 0 AND NOT ok
"""

MESSAGE_OUTCOMES_SQL = ATTEMPT_STATE_SQL + """
, x AS (
  SELECT message_id, count(*) AS receives,
         max(TRY_CAST(approximate_receive_count AS INTEGER)) AS max_receive_count,
         min(sent_at) AS first_sent_at
  FROM arrivals GROUP BY message_id)
SELECT x.message_id, receives, max_receive_count, first_sent_at,
       CASE WHEN coalesce(m.ok, false) THEN 'succeeded'
            WHEN coalesce(m.fa, 0) >= 10 THEN 'dead_letter' ELSE 'pending' END AS outcome
FROM x LEFT JOIN m USING (message_id)
"""
