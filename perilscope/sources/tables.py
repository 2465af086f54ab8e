"""Landed Parquet tables, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from perilscope.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the hazard tables use their declared schemas."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def disaster_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "disaster_events")


def forecast_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_payloads")


def state_climate(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_climate")


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_observations")
