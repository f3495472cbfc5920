"""What is wrong with the delivered events of each match, and what it costs.

Every finding is a grouped count that combines before the shuffle; no match is
ordered or held in one task. Gaps come from the highest index less the number
of indexes seen, so missing indexes never become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.functions.parsing import parse_point, to_int, to_long
from footfold.operators.series import LOOK_BACK, is_anchor
from footfold.sources.tables import matches, raw_events

COUNTS = ["rows", "copies", "id_conflicts", "missing_indexes", "bad_locations", "shots", "lost_shots"]


def content(columns: list[str]) -> Column:
    """Digest of the named values of a row; rows get the same one only if all values are equal, nulls included."""
    return F.sha2(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in columns))), 256)


def match_feed_quality(raw: DataFrame, m: DataFrame) -> DataFrame:
    """Counts (``COUNTS``) for each match of either table; rows whose match_id is no integer share a null one.

    copies: rows beyond the distinct ones. id_conflicts: ids whose rows differ in
    more than file and time of arrival. missing_indexes: whole numbers from 1 to the
    highest index without a row. bad_locations: ids with a location that gives no
    point. shots: ids of shots that have enough events before them. lost_shots:
    those whose series misses one of these events.
    """
    arrival = ("source_file", "ingested_at")
    rows = raw.select(
        to_long(F.col("match_id")).alias("match_id"),
        "id",
        "type",
        to_int(F.col("index")).alias("index"),
        content(raw.columns).alias("whole"),
        content([c for c in raw.columns if c not in arrival]).alias("event"),
        (F.col("location").isNotNull() & parse_point(F.col("location"))[0].isNull()).alias("bad"),
    )
    shot = F.coalesce(is_anchor(), F.lit(False))
    distinct = rows.groupBy("match_id", "id", "whole").agg(
        F.count("*").alias("rows"), F.first("event").alias("event"), F.max("bad").alias("bad"), F.max(shot).alias("shot")
    )
    ids = distinct.groupBy("match_id", "id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("distinct"),
        (F.min("event") != F.max("event")).cast("long").alias("id_conflicts"),
        F.max("bad").cast("long").alias("bad_locations"),
        F.max("shot").cast("long").alias("shots"),
    )
    ids = ids.withColumn("copies", F.col("rows") - F.col("distinct")).drop("distinct", "id")

    indexes = rows.where("index is not null").select("match_id", "index").distinct()
    missing = indexes.groupBy("match_id").agg((F.greatest(F.max("index"), F.lit(0)) - F.count_if(F.col("index") >= 1)).alias("missing_indexes"))

    needed = rows.where(shot).select("match_id", "id", "index").distinct()
    needed = needed.withColumn("before", F.explode(F.sequence(F.col("index") - LOOK_BACK, F.col("index") - 1)))
    seen = indexes.select(F.col("match_id").alias("of"), F.col("index").alias("before"))
    lost = needed.join(seen, needed["match_id"].eqNullSafe(seen["of"]) & (needed["before"] == seen["before"]), "left_anti")
    lost = lost.select("match_id", "id").distinct().groupBy("match_id").agg(F.count("*").alias("lost_shots"))

    found = m.select(F.col("match_id").cast("long").alias("match_id"))
    for part in (ids, missing, lost):
        found = found.unionByName(part, allowMissingColumns=True)
    return found.groupBy("match_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS))


def run_match_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Repeats, conflicts, gaps, bad locations and lost shots of every match's delivered events."""
    return match_feed_quality(raw_events(spark, base), matches(spark, base))
