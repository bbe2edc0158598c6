"""Read the source tables of a crop-statistics folder with explicit schemas.

A source folder holds one Parquet dataset per table: ``survey_cells`` (the raw
archive), ``wide_cells`` (raw records of extracts with every variable), ``payloads`` (newly landed response files), ``api_requests``, and the
fixed lookups ``variable_codes``, ``crop_codes`` and ``cluster_names``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agrilens.constants import RAW_KEYS

# The raw archive: one row per record of a response file, every raw key as text.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("product", T.StringType()),
    ]
    + [T.StructField(k, T.StringType()) for k in RAW_KEYS]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)

VARIABLE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("variable_code", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("unit_code", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("caption", T.StringType()),
    ]
)

CROP_CODES_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("crop_code", T.StringType()),
        T.StructField("crop_label", T.StringType()),
    ]
)

CLUSTER_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("cluster_name", T.StringType()),
    ]
)

SCHEMAS = {
    "survey_cells": ARCHIVE_SCHEMA,
    "wide_cells": ARCHIVE_SCHEMA,
    "payloads": PAYLOAD_SCHEMA,
    "api_requests": REQUEST_SCHEMA,
    "variable_codes": VARIABLE_CODES_SCHEMA,
    "crop_codes": CROP_CODES_SCHEMA,
    "cluster_names": CLUSTER_NAMES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference, no full-file schema merge)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "survey_cells")


def read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "payloads")


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "api_requests")


def read_variable_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "variable_codes")


def read_crop_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "crop_codes")


def read_cluster_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "cluster_names")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The source watches a folder or a glob; a single file becomes a glob that
    matches exactly that file (its last character written as a class).
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path
