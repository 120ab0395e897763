"""Writers: match results, GeoParquet files and notice tables.

Plain results go through Spark's Parquet writer (zstd, bounded row groups,
job-level commit).  GeoParquet needs a ``geo`` key in each file's footer,
which Spark's writer cannot add, so :func:`write_geoparquet` writes each
partition's files with pyarrow on the executors, to a temporary name first
and then renamed, so a retried task overwrites rather than duplicates.
"""

from __future__ import annotations

import itertools
import json
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tilewatch.sources.tables import versions

ROW_GROUP_ROWS = 100_000


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """zstd Parquet with row groups of at most 100,000 rows."""
    (df.write.mode(mode)
       .option("compression", "zstd")
       .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
       .parquet(path))
    return path


def write_keyed(df: DataFrame, path: str, keys: list, gather: bool = True, tasks: int | None = None) -> str:
    """zstd Parquet partitioned by ``keys``; only the partitions present are replaced.

    With ``gather``, rows are first hash-partitioned by the keys so each key's
    folder gets one file.  Leave it out where few key values hold all rows.
    ``tasks`` is for few rows with many keys: adaptive execution, which goes by
    size, would have one task write all the folders.
    """
    rows = df.repartition(*([tasks] if tasks else []), *keys) if gather else df
    (rows.write.mode("overwrite").partitionBy(*keys)
         .option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd")
         .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
         .parquet(path))
    return path


def _local(path: str):
    """A pyarrow filesystem and path for a URI (file:, hdfs:, s3:, ...)."""
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


#: PROJJSON of geographic coordinates on the WGS 84 ellipsoid, without its id.
WGS84 = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137, "inverse_flattening": 298.257223563},
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": "degree"},
            {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": "degree"},
        ],
    },
}


def geo_metadata(bbox, srid: int = 4326, geometry: str = "geometry",
                 box: str = "geometry_bbox") -> bytes:
    """GeoParquet 1.1 file metadata: WKB encoding, CRS, file bbox and covering column."""
    meta = {
        "version": "1.1.0",
        "primary_column": geometry,
        "columns": {
            geometry: {
                "encoding": "WKB",
                "geometry_types": [],
                "crs": {**WGS84, "id": {"authority": "EPSG", "code": srid}},
                "covering": {"bbox": {k: [box, k] for k in ("xmin", "ymin", "xmax", "ymax")}},
            }
        },
    }
    if bbox is not None:
        meta["columns"][geometry]["bbox"] = list(bbox)
    return json.dumps(meta).encode()


FILE_SUMMARY = StructType([
    StructField("file", StringType()),
    StructField("n_rows", LongType()),
])


def _row_groups(batches):
    """The batches gathered into tables of about one row group."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROW_GROUP_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _put(tables, folder: str, stem: str, srid: int, float32_bbox: bool, box: str) -> tuple[str, int]:
    """Write one GeoParquet file, table by table, under another name until it is whole.

    Returns its path and number of rows.
    """
    fs, base = _local(folder)
    fs.create_dir(base, recursive=True)
    final, draft = f"{base}/{stem}.parquet", f"{base}/_tmp-{stem}-{uuid.uuid4().hex}.parquet"
    writer, extents, n_rows = None, [], 0
    with fs.open_output_stream(draft) as out:
        for table in tables:
            if float32_bbox and box in table.column_names:
                f32 = pa.struct([(k, pa.float32()) for k in ("xmin", "ymin", "xmax", "ymax")])
                table = table.set_column(table.column_names.index(box), box, table.column(box).cast(f32))
            if box in table.column_names:
                b = table.column(box).combine_chunks()
                extents.append([pa.compute.min_max(b.field(k))[end].as_py()
                                for k, end in (("xmin", "min"), ("ymin", "min"), ("xmax", "max"), ("ymax", "max"))])
            writer = writer or pq.ParquetWriter(out, table.schema, compression="zstd")
            writer.write_table(table, row_group_size=ROW_GROUP_ROWS)
            n_rows += table.num_rows
        extents = [e for e in extents if None not in e]
        extent = [f(side) for f, side in zip((min, min, max, max), zip(*extents, strict=True), strict=True)] if extents else None
        writer.add_key_value_metadata({b"geo": geo_metadata(extent, srid, box=box)})
        writer.close()
    fs.move(draft, final)
    return final, n_rows


def write_geoparquet(df: DataFrame, path: str, srid: int = 4326, file_col: str | None = None,
                     float32_bbox: bool = False, box: str = "geometry_bbox") -> int:
    """Write ``df`` as zstd GeoParquet files under ``path``; returns files written.

    Without ``file_col`` each partition becomes one file.  With it, rows are
    grouped by that integer column, and each group becomes one file named
    after it (callers hash-partition by it first).  ``float32_bbox`` stores
    the box fields as float32; callers round them outwards first.  ``path``
    must be new: files of an earlier write would be read along with these.
    """
    cols = [c for c in df.columns if c != file_col]
    target = path.rstrip("/")
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(target)
    if folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(f"{target} exists; write to a new folder")

    def pieces(batches):
        for batch in batches:
            numbers = batch.column(file_col).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, end in itertools.pairwise(cuts):
                if start < end:
                    yield f"part-{numbers[start]:07d}", batch.slice(start, end - start).select(cols)

    def write(batches):
        from pyspark import TaskContext

        if file_col is None:
            stem = f"part-{TaskContext.get().partitionId():05d}"
            parts = ((stem, batch) for batch in batches)
        else:
            parts = pieces(batches)
        for stem, part in itertools.groupby(parts, key=lambda x: x[0]):
            file, n_rows = _put(_row_groups(batch for _, batch in part), target, stem, srid, float32_bbox, box)
            yield pa.RecordBatch.from_pydict({"file": [file], "n_rows": [n_rows]},
                                             schema=pa.schema([("file", pa.string()), ("n_rows", pa.int64())]))

    if file_col is not None:
        df = df.sortWithinPartitions(file_col)
    files = df.mapInArrow(write, FILE_SUMMARY).agg(F.count(F.lit(1))).first()[0]
    if not files:  # readers need one file to learn the columns from
        _put([to_arrow_schema(df.select(cols).schema).empty_table()], target, "part-00000", srid, float32_bbox, box)
    return max(files, 1)


def publish_geoparquet(df: DataFrame, path: str, **options) -> str:
    """Replace the dataset at ``path`` whole: write ``df`` as its next version.

    A version is a numbered folder that counts once its ``_SUCCESS`` file is
    there, so readers of :func:`tilewatch.sources.tables.current_version` see
    all of it or all of the one before.  Returns the folder written.
    """
    spark = df.sparkSession
    numbers = [int(v.rsplit("/v", 1)[1]) for v in versions(spark, path)]
    target = f"{path.rstrip('/')}/v{max(numbers, default=0) + 1:06d}"
    write_geoparquet(df, target, **options)
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()
    return target
