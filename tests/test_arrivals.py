"""Cutting queues into receives, against the plain greedy cut."""

import datetime as dt
import random

import pytest
from conftest import data_dir

from tilewatch.operators import arrivals
from tilewatch.operators.arrivals import micro_batches, slice_seconds
from tilewatch.plans import arrivals as PA

START = dt.datetime(2026, 3, 2, 7, 59, 50, tzinfo=dt.timezone.utc)


def greedy(rows):
    """(queue, message, receive, place) by going through each queue in order; a message counts with its first sending."""
    first, out = {}, []
    for name, sent, queue in rows:
        first[name] = min(first.get(name, (sent, queue)), (sent, queue))
    for queue in {q for _, q in first.values()}:
        number = count = 0
        start = None
        for sent, name in sorted((sent, name) for name, (sent, q) in first.items() if q == queue):
            if start is None or count == 100 or sent - start > dt.timedelta(seconds=5):
                number, count, start = number + 1, 0, sent
            out.append((queue, name, number, count))
            count += 1
    return sorted(out)


def queue(name, gaps):
    """Made-up messages with these seconds between them."""
    at, rows = START, []
    for i, gap in enumerate(gaps):
        at += dt.timedelta(seconds=gap)
        rows.append((f"{name}-{i:05d}", at, name))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_cut_equals_greedy_cut(spark, seed):
    r = random.Random(seed)
    rows = queue("busy", [r.choice([0, 0.001, 0.02, 0.3]) for _ in range(3000)])  # without a gap, over an hour's edge
    rows += queue("steady", [1.0] * 150) + queue("edges", [5.0] * 40) + queue("full", [0.0] * 350 + [10.0] * 3)
    rows += queue("calm", [r.choice([0.5, 4.9, 5.1, 12, 4000]) for _ in range(300)]) + queue("single", [0])
    rows += [(name, sent + dt.timedelta(minutes=9), q) for name, sent, q in rows[::50]]  # delivered again
    r.shuffle(rows)
    cut = micro_batches(spark.createDataFrame(rows, "message_id string, sent_at timestamp, queue_name string"))
    assert sorted(map(tuple, cut.select("queue_name", "message_id", "batch_seq", "pos").collect())) == greedy(rows)


def test_cut_of_recorded_messages_equals_greedy_cut(spark):
    rows = [(r.message_id, r.sent_at, r.queue_name) for r in PA.envelopes(spark, data_dir("odd")).collect()]
    assert sorted(map(tuple, PA.micro_batches(spark, data_dir("odd")).select("queue_name", "message_id", "batch_seq", "pos").collect())) == greedy(rows)


def test_cut_without_messages_is_empty(spark):
    assert micro_batches(spark.createDataFrame([], "message_id string, sent_at timestamp, queue_name string")).collect() == []


def test_quiet_queues_are_cut_in_few_slices_and_busy_ones_in_short_slices(spark, monkeypatch):
    rows = queue("quiet", [3000.0, 4.0] * 60) + queue("busy", [0.01] * 600 + [5.1, 2.0] * 40)
    sent = spark.createDataFrame(rows, "message_id string, sent_at timestamp, queue_name string")
    messages = sent.selectExpr("queue_name", "unix_micros(sent_at) AS at")
    for most, least, longest in ((10_000, 86_400, 10 * 8**6), (100, 10, 10), (700, 80, 80 * 8**5)):
        monkeypatch.setattr(arrivals, "SLICE_MESSAGES", most)
        assert least <= slice_seconds(messages) <= longest
        assert sorted(map(tuple, micro_batches(sent).select("queue_name", "message_id", "batch_seq", "pos").collect())) == greedy(rows)
