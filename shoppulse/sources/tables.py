"""Batch and streaming readers for Parquet tables, always with an explicit schema."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoppulse import storage
from shoppulse.sources.logs import Table


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = _to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any union or join."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in _to_struct_type(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder, dropping any partition columns not in ``schema``."""
    struct = _to_struct_type(schema)
    return spark.read.schema(struct).parquet(path).select(*struct.names)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return read_table(spark, path, schema)


def load(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Load one of the shop's tables from the root data folder."""
    return read_table(spark, table.path_in(folder), table.schema)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file or flat folder path to an equivalent glob; return other paths unchanged.

    The file stream source does not accept a single file, and a literal folder path ties the
    checkpoint to that folder. The literal path is only needed for partition discovery or to find
    another stream's commit log.
    """
    needs_literal_path = storage.has_glob_matches(
        spark, f"{path}/{{*=*,_spark_metadata}}"
    )
    is_flat = (
        not needs_literal_path
        and storage.exists(spark, path)
        and storage.has_glob_matches(spark, f"{path}/*")
    )
    parent, slash, basename = path.rstrip("/").rpartition("/")
    has_basename = basename not in {"", ".", ".."} and not parent.endswith(":/")
    if not (is_flat and has_basename) and not storage.is_file(spark, path):
        return path
    return parent + slash + "{" + basename.replace(",", r"\,") + "}"


def stream_table(
    spark: SparkSession, path: str, schema: StructType | str, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file or folder as a stream that picks up new files."""
    struct = _to_struct_type(schema)
    reader = spark.readStream.schema(struct).options(**options)
    return reader.parquet(to_stream_path(spark, path)).select(*struct.names)


def are_files_ordered_by_seq(spark: SparkSession, path: str) -> bool:
    """Return whether the files' ``seq`` ranges are disjoint and increase with modification time."""
    df = spark.read.schema("seq bigint").parquet(path)
    by_file = df.groupBy("_metadata.file_path", "_metadata.file_modification_time")
    seq_ranges_df = by_file.agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    file_ranges = seq_ranges_df.where("first IS NOT NULL").orderBy("first").collect()
    return all(
        older.last < newer.first
        and older.file_modification_time < newer.file_modification_time
        for older, newer in itertools.pairwise(file_ranges)
    )
