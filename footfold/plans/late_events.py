"""Merging late patch files into the stored events and the series built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.operators.series import action_series, shot_windows
from footfold.plans.match_tables import rebuild, stored, upsert_events
from footfold.plans.storage import new_table_path
from footfold.sources.tables import matches, raw_events


def merge_rows(spark: SparkSession, rows: DataFrame, m: DataFrame, root: str, merge: str, late: bool = True) -> None:
    """Merge ``rows`` into the events by id and rebuild the series of the touched matches.

    ``n_late`` of a series counts the events of its window whose ids come in
    these rows; it is 0 where they are not ``late``.
    """
    touched = upsert_events(spark, rows, root, merge)
    ids = rows.select(F.col("id").alias("_late")).distinct()

    def build(events: DataFrame) -> DataFrame:
        if not late:
            return action_series(events).withColumn("n_late", F.lit(0))
        window = shot_windows(events).select("shot_id", F.explode("ctx.id").alias("_id"))
        counts = window.join(ids, window["_id"] == ids["_late"], "left_semi")
        counts = counts.groupBy("shot_id").agg(F.count("*").cast("int").alias("_n"))
        series = action_series(events).join(counts, "shot_id", "left")
        return series.withColumn("n_late", F.coalesce("_n", F.lit(0))).drop("_n")

    rebuild(spark, root, "series", m, touched, build)


def run_late_event_merge(spark: SparkSession, base: str) -> DataFrame:
    """Series after patch rows have been merged into the tables that the main files gave."""
    rows, m = raw_events(spark, base), matches(spark, base)
    patch = F.coalesce(F.col("source_file").contains("_patch"), F.lit(False))
    root = new_table_path(spark, "late_merge")
    merge_rows(spark, rows.where(~patch), m, root, "main", late=False)
    merge_rows(spark, rows.where(patch), m, root, "patch")
    return stored(spark, root, "series").select("shot_id", "match_id", "season", "n_late")
