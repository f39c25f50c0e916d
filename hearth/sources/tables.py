"""Loading the register tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def price_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale records, one row per registered sale (uncleaned)."""
    return read_table(spark, tables_dir, "price_paid")


def price_paid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed CSV extract files with file name, line number and landing time."""
    return read_table(spark, tables_dir, "price_paid_lines")


def price_paid_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly change records (add, change, delete) for the register."""
    return read_table(spark, tables_dir, "price_paid_updates")


def price_paid_resales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale records of homes that are sold several times, a register of its own."""
    return read_table(spark, tables_dir, "price_paid_resales")
