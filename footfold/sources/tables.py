"""Readers for the feed's tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the event feed.
MATCH_EVENTS = "match_events"
MATCHES = "matches"
EVENT_FILES = "event_files"
EVENT_TEMPLATE = "event_template"
TEAMS = "teams"
PLAYERS = "players"
GOAL_MODEL_NODES = "goal_model_nodes"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MATCH_EVENTS)


def matches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MATCHES)
