"""Streaming jobs give the same final answer as their batch counterparts."""

import json
import os
from collections import Counter
from tilewatch.plans import receives as PR


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_notices_have_expected_shape(spark, sf0001):
    ok = PR.success_notices(spark, sf0001).collect()
    assert ok
    for r in ok:
        attrs = json.loads(r.attributes)
        assert set(attrs) == {"source_files", "s3_output_path", "status"}
        assert json.loads(attrs["source_files"]["StringValue"]) == list(r.source_files)
        assert attrs["status"] == {"DataType": "String", "StringValue": "succeeded"}
    for r in PR.failure_notices(spark, sf0001).collect():
        attrs = json.loads(r.attributes)
        assert set(attrs) == {"source_files", "status", "error"}
        assert r.error


def test_compare_batches_is_idempotent_on_replay(spark, sf0001, tmp_path):
    out = os.path.join(str(tmp_path), "run")
    first = _rows(PR.compare_batches(spark, sf0001, out=out))
    again = _rows(PR.compare_batches(spark, sf0001, out=out))
    assert first == again
    notices = spark.read.parquet(os.path.join(out, "notices"))
    assert notices.count() == notices.dropDuplicates(["batch_id", "message_id"]).count()
