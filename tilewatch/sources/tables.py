"""Readers for subscriptions, landed tiles, matcher logs and results.

Every reader declares its schema, so scans prune to the columns a query uses
and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilewatch.functions.geometry import envelope
from tilewatch.schemas import FEATURE, MATCH, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the matcher's tables (aois, tiles, arrivals, attempts, notices,
    objects, places) stored as ``<root>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def _file_columns(spark: SparkSession, paths) -> set:
    # Footer-only read: Parquet schema inference touches metadata, not rows.
    return set(spark.read.parquet(*paths).columns)


def versions(spark: SparkSession, path: str, marker: str = "") -> list:
    """The version folders of a dataset, oldest first; with ``marker``, those that hold this file."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v[0-9]*{marker}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().toString().removesuffix(marker) for f in found or [])


def current_version(spark: SparkSession, path: str) -> str:
    """The newest complete version of a dataset that is replaced whole."""
    return versions(spark, path, "/_SUCCESS")[-1]


def scan_features(spark: SparkSession, *paths: str, schema: StructType = FEATURE) -> DataFrame:
    """Read GeoParquet features with the FEATURE schema, or one that extends it.

    Fails when the id or geometry column is absent from the files.  When the
    stored envelope column is absent, it is derived from the geometry instead
    of being read as null (which would silently lose every match).
    """
    present = _file_columns(spark, paths)
    missing = {"pk_and_model", "geometry"} - present
    if missing:
        raise ValueError(f"feature files lack required columns: {sorted(missing)}")
    df = spark.read.schema(schema).parquet(*paths)
    if "geometry_bbox" not in present:
        df = df.withColumn("geometry_bbox", envelope("geometry"))
    return df


def scan_aois(spark: SparkSession, path: str) -> DataFrame:
    """The subscription set: one GeoParquet file (or folder) replaced whole."""
    return scan_features(spark, path)


def scan_tiles(spark: SparkSession, paths) -> DataFrame:
    """Tile files read as one bag of rows, with the file each row came from.

    A path listed twice is read twice, as the matcher counts repeats.
    """
    if isinstance(paths, str):
        paths = [paths]
    return scan_features(spark, *paths).withColumn("source_file", F.col("_metadata.file_path"))


def read_matches(spark: SparkSession, *paths: str) -> DataFrame:
    """Result files written by the matcher."""
    return spark.read.schema(MATCH).parquet(*paths)
