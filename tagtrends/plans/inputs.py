"""Loading the service's tables for a job, with the session settings jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrends.session import configure
from tagtrends.sources.tables import read_table


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message archive (``messages``), read with its declared schema."""
    return read_table(configure(spark), base_dir, "messages")


def topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracked-topic definitions (``topics``)."""
    return read_table(configure(spark), base_dir, "topics")


def history_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every write of the long trend history (``trend_cells``)."""
    return read_table(configure(spark), base_dir, "trend_cells")


def legacy_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export of the old wide store (``legacy_rows``)."""
    return read_table(configure(spark), base_dir, "legacy_rows")


def relevance_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand labels of message relevance (``relevance_labels``)."""
    return read_table(configure(spark), base_dir, "relevance_labels")


def replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which message answers which (``replies``)."""
    return read_table(configure(spark), base_dir, "replies")


def hourly_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly tag counts of earlier weeks, by writer (``hourly_rollups``)."""
    return read_table(configure(spark), base_dir, "hourly_rollups")
