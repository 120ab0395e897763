"""Written intermediate tables and running totals, shared by the operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.session import run_dir


def save(df: DataFrame, name: str, kind: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither
    repeat its work nor depend on executors that held it."""
    path = run_dir(df.sparkSession, name)
    df.write.format(kind).options(**options).save(path)
    table = df.sparkSession.read.schema(df.schema).format(kind).load(path)
    table.saved_at = path
    return table


def drop_saved(*tables: DataFrame) -> None:
    """Delete tables that ``save`` wrote, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.saved_at)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_total_before(df: DataFrame, keys: list[str], order: str, value: Column | int, name: str,
                      buckets: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a key's earlier rows.

    A key's rows are dealt into ``buckets`` by a hash of ``order`` and sorted
    within them, so a key with most of the rows is still summed by many tasks.
    Rows are ordered by bucket, then ``order``, which must tell a key's rows
    apart.  Keys may not be null.  ``df`` is evaluated twice: save it first.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets))).withColumn(
        "_value", value if isinstance(value, Column) else F.lit(value).cast("long"))
    by_key = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(by_key), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return df.join(sums, [*keys, "_bucket"]).withColumn(
        name, F.col("_before") + F.col("_within")).drop("_bucket", "_value", "_before", "_within")
