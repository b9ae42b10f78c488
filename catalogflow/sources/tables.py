"""Readers for the catalog tables stored as Parquet, one folder per scale."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = (
    "course_records",
    "catalog_pages",
    "subject_links",
    "program_tiles",
    "program_calendars",
    "requisite_rows",
    "golden_records",
    "model_replies",
    "processing_ledger",
    "departments",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the Parquet scan
    because every job selects from the returned frame lazily."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in CATALOG_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
