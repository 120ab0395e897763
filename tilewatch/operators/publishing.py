"""Preparing inputs for the matcher: subscription files from boundary data and
tile files cut to a fixed number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.functions.geometry import envelope


def to_features(df: DataFrame, id_col: str, geom_col: str) -> DataFrame:
    """Project any WKB table to the feature columns ``pk_and_model`` and ``geometry``."""
    return df.select(F.col(id_col).alias("pk_and_model"), F.col(geom_col).alias("geometry"))


def with_bbox(df: DataFrame, geometry: str = "geometry", box: str = "geometry_bbox") -> DataFrame:
    """Add each row's envelope (null for null, empty or undecodable geometry)."""
    return df.withColumn(box, envelope(geometry))


def with_srid(df: DataFrame, srid: int = 4326) -> DataFrame:
    """Tag the coordinate reference system; coordinates are unchanged."""
    return df.withColumn("srid", F.lit(srid).cast("int"))


def places_to_subscriptions(places: DataFrame, srid: int = 4326) -> DataFrame:
    return with_srid(with_bbox(to_features(places, "id", "geometry")), srid)


def number_rows(df: DataFrame, name: str = "_idx") -> DataFrame:
    """A dense 0-based row number without moving rows into one partition.

    Rows are counted per input partition (one small aggregate), partition
    offsets are prefix sums over that small table, and each row adds its
    position inside its partition.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        "_pid", "_off")
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, F.col("_off") + pos)
                  .drop("_mid", "_pid", "_off"))
