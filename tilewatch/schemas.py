"""Declared schemas of the tables the matcher reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BBOX = StructType([
    StructField("xmin", DoubleType()),
    StructField("ymin", DoubleType()),
    StructField("xmax", DoubleType()),
    StructField("ymax", DoubleType()),
])

# A subscription (area of interest) or a tile footprint.
FEATURE = StructType([
    StructField("pk_and_model", StringType()),
    StructField("geometry", BinaryType()),
    StructField("geometry_bbox", BBOX),
])

# Landed tile rows: a feature plus the file that carried it and when it landed.
TILE = StructType(FEATURE.fields + [
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
])

# One result row: a subscription id and the tiles touching it.
MATCH = StructType([
    StructField("aois", StringType()),
    StructField("tiles", ArrayType(StringType())),
])

# Contents of delivered result files: the file's path with each of its rows.
RESULT = StructType([StructField("path", StringType())] + MATCH.fields)

NOTICE = StructType([
    StructField("batch_id", LongType()),
    StructField("message_id", StringType()),
    StructField("status", StringType()),
    StructField("source_files", ArrayType(StringType())),
    StructField("s3_output_path", StringType()),
    StructField("error", StringType()),
])

ATTEMPT = StructType([
    StructField("message_id", StringType()),
    StructField("batch_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("status", StringType()),
    StructField("duration_ms", LongType()),
    StructField("error", StringType()),
])

# Queue records as received (one row per record per receive).
ARRIVAL = StructType([
    StructField("message_id", StringType()),
    StructField("receipt_handle", StringType()),
    StructField("event_source_arn", StringType()),
    StructField("approximate_receive_count", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("batch_id", LongType()),
    StructField("record_pos", IntegerType()),
    StructField("body", StringType()),
])

DELIVERED_NOTICE = StructType([
    StructField("notice_id", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

OBJECT = StructType([
    StructField("key", StringType()),
    StructField("bucket", StringType()),
    StructField("size", LongType()),
    StructField("last_modified", TimestampType()),
    StructField("etag", StringType()),
    StructField("storage_class", StringType()),
])

PLACE = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("region", StringType()),
    StructField("population", LongType()),
    StructField("geometry", BinaryType()),
])

TABLE_SCHEMAS = {
    "aois": FEATURE,
    "tiles": TILE,
    "arrivals": ARRIVAL,
    "attempts": ATTEMPT,
    "notices": DELIVERED_NOTICE,
    "objects": OBJECT,
    "places": PLACE,
    "results": RESULT,
}
