"""Read the loader's tables from a folder of Parquet files.

Each table is read with its declared schema so that every job sees the same
column names and types whatever wrote the files.  Reading is lazy: Catalyst
prunes the columns and pushes the filters of the job down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``.

    A table is either a single ``NAME.parquet`` file or a ``NAME`` directory.
    """
    single = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(single):
        return single
    return os.path.join(folder, name)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, casting only where types differ.

    Missing columns become typed nulls, so an older file with fewer columns
    still reads.  Casts that already match are no-ops that Catalyst removes.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` in its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, TABLE_SCHEMAS[name])


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact history, ``indicator_data``."""
    return read_table(spark, folder, "indicator_data")


def catalogue_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator catalogue as published, dates still text."""
    return read_table(spark, folder, "indicator_catalogue")


def area_types(spark: SparkSession, folder: str) -> DataFrame:
    """The area-type catalogue, one row per area type."""
    return read_table(spark, folder, "area_types")


def availability(spark: SparkSession, folder: str) -> DataFrame:
    """The availability feed: indicator to list of area types."""
    return read_table(spark, folder, "area_availability")


def errors(spark: SparkSession, folder: str) -> DataFrame:
    """The download error log."""
    return read_table(spark, folder, "ingestion_errors")


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The current run's download attempts."""
    return read_table(spark, folder, "fetch_attempts")


def fetched(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received by the current run's successful downloads, as text; unknown columns are an error."""
    found = spark.read.parquet(table_path(folder, "fetched_rows"))
    if unknown := set(found.columns) - set(TABLE_SCHEMAS["fetched_rows"].fieldNames()):
        raise ValueError(f"unknown columns in fetched_rows: {sorted(unknown)}")
    return conform(found, TABLE_SCHEMAS["fetched_rows"])
