"""Typed events: from the feed's all-text rows to one typed row per event.

The feed delivers every event as text, sometimes more than once (repeated
rows, late patch files). These operators pick one version per event id, cast
keys and clock, parse coordinates and attach the season, all as built-in
column expressions so Catalyst prunes columns and codegen runs them.

Scale notes
-----------
* Deduplication is a window ``row_number() = 1`` per id over rows that are dealt
  by id first. Without that, Spark sorts every scanned file part before the
  shuffle as well, which takes memory by the size of the files and finds few copies.
* Whatever sorts all events gets as many tasks as their number asks for
  (``tasks_for``), so a task's memory does not grow with the table and none spills.
* The "next event" of an event is found inside fixed index blocks of a match
  (``match_id``, ``index div BLOCK``), so even a match holding a large share of
  all rows is spread over many tasks; the few block-last events get their
  successor from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.functions.outcomes import OUTCOME_INPUTS, outcome_code, outcome_codes
from footfold.functions.parsing import (
    END_LOCATION_COLUMNS,
    clock_ms,
    end_point,
    first_point,
    numbers,
    parse_point,
    point,
    to_double,
    to_int,
    to_long,
)
from footfold.sources.tables import matches as read_matches
from footfold.sources.tables import raw_events

# Index span of one block for match-ordered windows.
BLOCK = 4096

# Rows that one task sorts, on average: about 150 MB of raw events.
TASK_ROWS = 250_000

TYPED_COLUMNS = [
    "id", "match_id", "season", "index", "period", "minute", "second", "clock_ms", "type", "team",
    "possession_team", "player", "location_x", "location_y", "end_location_x", "end_location_y", "xg",
]


# Raw columns that typing reads.
RAW_INPUTS = [
    "id", "match_id", "index", "period", "minute", "second", "timestamp", "type", "team", "possession_team",
    "player", "location", "carry_end_location", "pass_end_location", "shot_end_location", "shot_statsbomb_xg",
    *OUTCOME_INPUTS, "source_file", "ingested_at",
]


# Text columns that settle copies of an id equal in ingest time, file and index.
TIE_BREAK_COLUMNS = [
    c for c in RAW_INPUTS if c not in ("id", "index", "source_file", "ingested_at")
]


def _version_order(newest_first: bool) -> list[Column]:
    """Which copy of an id wins: latest ingest, then greatest file, then greatest index.

    Copies equal in all three (distinct events sharing an id within one file)
    are settled by their text fields, so the choice never depends on layout.
    """
    idx = to_int(F.col("index"))
    text = TIE_BREAK_COLUMNS
    if newest_first:
        return [
            F.col("ingested_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(), idx.desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in text],
        ]
    return [
        F.col("ingested_at").asc_nulls_last(), F.col("source_file").asc_nulls_last(), idx.asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in text],
    ]


def tasks_for(rows: DataFrame) -> int:
    """How many tasks are to sort ``rows``, at least; counting a Parquet table reads only its files' ends."""
    return -(-rows.count() // TASK_ROWS)


def dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` over ``tasks`` tasks or more; as they are where one is enough."""
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def latest_version(raw: DataFrame, newest_first: bool = True, columns: list[str] | None = None, tasks: int = 0) -> DataFrame:
    """One row per ``id`` over ``columns`` (default: the columns typing reads).

    ``newest_first``: the row with the latest ``ingested_at`` wins, ties by the
    greatest ``source_file``; otherwise the earliest and the smallest win (first
    arrival). Further ties go by index and text fields (see ``_version_order``).
    ``tasks``: see ``tasks_for``.
    """
    cols = columns or [c for c in RAW_INPUTS if c in raw.columns]
    raw = raw.select(*cols)
    for c in TIE_BREAK_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    w = Window.partitionBy("id").orderBy(*_version_order(newest_first))
    by_id = dealt(raw, tasks, "id") if tasks > 1 else raw.repartition("id")
    return by_id.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def type_rows(rows: DataFrame) -> DataFrame:
    """Cast and parse raw text rows (no deduplication, no season).

    Keeps the outcome input columns, ``source_file`` and ``ingested_at`` for
    the jobs that need them; callers select what they return. Each location text
    is parsed once, into a column of its own.
    """
    c = F.col
    minute = to_int(c("minute"))
    second = to_int(c("second"))
    rows = rows.withColumns({f"_{name}": numbers(c(name)) for name in ("location", *END_LOCATION_COLUMNS)})
    lx, ly = point(c("_location"))
    ex, ey = first_point([c(f"_{name}") for name in END_LOCATION_COLUMNS])
    return rows.select(
        c("id"),
        to_long(c("match_id")).alias("match_id"),
        to_int(c("index")).alias("index"),
        to_int(c("period")).alias("period"),
        minute.alias("minute"),
        second.alias("second"),
        clock_ms(minute, second, c("timestamp")).alias("clock_ms"),
        c("type"),
        c("team"),
        c("possession_team"),
        c("player"),
        lx.alias("location_x"),
        ly.alias("location_y"),
        F.coalesce(ex, lx).alias("end_location_x"),
        F.coalesce(ey, ly).alias("end_location_y"),
        to_double(c("shot_statsbomb_xg")).alias("xg"),
        *[c(n) for n in OUTCOME_INPUTS],
        c("source_file"),
        c("ingested_at"),
    )


def with_season(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach ``season`` by ``match_id``; events of unknown matches keep a null season.

    The matches side is one row per match; Spark broadcasts it only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    seasons = matches.select(F.col("match_id").alias("_mid"), "season")
    return (
        events.join(seasons, events["match_id"] == seasons["_mid"], "left")
        .drop("_mid")
    )


def typed_events_full(raw: DataFrame, matches: DataFrame, tasks: int = 0) -> DataFrame:
    """One typed row per distinct id, with season and the outcome inputs."""
    return with_season(type_rows(latest_version(raw, tasks=tasks)), matches)


def typed_events(raw: DataFrame, matches: DataFrame) -> DataFrame:
    return typed_events_full(raw, matches).select(*TYPED_COLUMNS)


def with_next_event(events: DataFrame, fields: list[str], block: int = BLOCK, tasks: int = 0) -> DataFrame:
    """Add ``next``: a struct of ``fields`` of the next event in the same match.

    The next event has the smallest index greater than this one's; among
    events sharing that index, the smallest id. Null for the last event of a
    match and for events without a match or index.
    """
    keyed = events.withColumn(
        "_blk", F.when(F.col("index").isNotNull(), F.floor(F.col("index") / F.lit(block)))
    )
    # Newest-first order inside a block: the last row of each index group is
    # that index's smallest id, its representative.
    w = Window.partitionBy("match_id", "_blk").orderBy(F.col("index").desc(), F.col("id").desc())
    valid = F.col("index").isNotNull() & F.col("match_id").isNotNull()
    val = F.struct(*[F.col(f) for f in fields])
    staged = dealt(keyed, tasks, "match_id", "_blk").withColumn(
        "_rep",
        F.when(
            valid & F.coalesce(F.lead("index").over(w) != F.col("index"), F.lit(True)),
            val,
        ),
    )
    staged = staged.withColumn(
        "_nxt", F.last("_rep", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    # Successor of a block's last events: the first event of the next non-empty block.
    firsts = (
        keyed.where(valid)
        .groupBy("match_id", "_blk")
        .agg(F.min(F.struct(F.col("index"), F.col("id"), *[F.col(f) for f in fields])).alias("_first"))
    )
    nb = firsts.select(
        "match_id",
        "_blk",
        F.lead("_first").over(Window.partitionBy("match_id").orderBy("_blk")).alias("_nb"),
    )
    out = staged.join(nb, ["match_id", "_blk"], "left")
    nb_val = F.struct(*[F.col("_nb")[f].alias(f) for f in fields])
    nxt = F.when(valid, F.coalesce(F.col("_nxt"), F.when(F.col("_nb").isNotNull(), nb_val)))
    return out.withColumn("next", nxt).drop("_blk", "_rep", "_nxt", "_nb")


def next_event(events: DataFrame, tasks: int = 0) -> DataFrame:
    n = with_next_event(events, ["type", "team", "possession_team"], tasks=tasks)
    return n.select(
        "id",
        F.col("next.type").alias("next_type"),
        F.col("next.team").alias("next_team"),
        F.col("next.possession_team").alias("next_possession_team"),
    )


def action_outcome(events: DataFrame, tasks: int = 0) -> DataFrame:
    """Outcome code of every event, reading the next event of its match."""
    coded = events.select("id", "match_id", "index", "possession_team", outcome_codes().alias("_codes"))
    n = with_next_event(coded, ["possession_team"], tasks=tasks)
    return n.select("id", outcome_code(F.col("_codes"), F.col("next.possession_team")).alias("outcome"))


# ---------------------------------------------------------------------------
# Queries over the feed tables.


def _typed(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_events(spark, base)
    return typed_events_full(raw, read_matches(spark, base), tasks_for(raw))


def run_typed_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed events: one row per distinct event id, keys cast, points parsed, season attached."""
    return _typed(spark, base).select(*TYPED_COLUMNS)


def run_match_clock(spark: SparkSession, base: str) -> DataFrame:
    """Match clock of every delivered row (repeats kept), in ms and as an interval."""
    raw = raw_events(spark, base)
    ms = clock_ms(to_int(F.col("minute")), to_int(F.col("second")), F.col("timestamp"))
    return raw.select(
        "id",
        ms.alias("clock_ms"),
        F.make_dt_interval(secs=(ms / F.lit(1000)).cast("decimal(18,6)")).alias("clock"),
    )


def run_parse_location(spark: SparkSession, base: str) -> DataFrame:
    """Start point of every delivered row."""
    raw = raw_events(spark, base)
    x, y = parse_point(F.col("location"))
    return raw.select("id", x.alias("location_x"), y.alias("location_y"))


def run_end_location(spark: SparkSession, base: str) -> DataFrame:
    """First parseable end point among carry, pass and shot end locations."""
    raw = raw_events(spark, base)
    x, y = end_point(F.col("carry_end_location"), F.col("pass_end_location"), F.col("shot_end_location"))
    return raw.select("id", x.alias("end_location_x"), y.alias("end_location_y"))


def run_end_location_fill(spark: SparkSession, base: str) -> DataFrame:
    """End point with each missing axis filled from the start point."""
    raw = raw_events(spark, base)
    lx, ly = parse_point(F.col("location"))
    x, y = end_point(F.col("carry_end_location"), F.col("pass_end_location"), F.col("shot_end_location"))
    return raw.select("id", F.coalesce(x, lx).alias("end_location_x"), F.coalesce(y, ly).alias("end_location_y"))


def run_next_event(spark: SparkSession, base: str) -> DataFrame:
    """Type, team and possession team of each event's successor in its match."""
    raw = raw_events(spark, base)
    tasks = tasks_for(raw)
    return next_event(type_rows(latest_version(raw, tasks=tasks)), tasks)


def run_action_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Success/failure/neutral code of every distinct event."""
    raw = raw_events(spark, base)
    tasks = tasks_for(raw)
    return action_outcome(type_rows(latest_version(raw, tasks=tasks)), tasks)


def goal_counts(events: DataFrame) -> DataFrame:
    """Goals credited per (match_id, team): shots scored plus own goals credited."""
    is_goal = ((F.col("type") == "Shot") & (F.col("shot_outcome") == "Goal")) | (F.col("type") == "Own Goal For")
    return events.where(is_goal).groupBy("match_id", "team").agg(F.count("*").alias("goals"))


def score_reconciliation(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Reported score against goals counted from the delivered events, per match."""
    goals = goal_counts(events)
    home = goals.select(F.col("match_id").alias("_hm"), F.col("team").alias("_ht"), F.col("goals").alias("_hg"))
    away = goals.select(F.col("match_id").alias("_am"), F.col("team").alias("_at"), F.col("goals").alias("_ag"))
    m = matches.select("match_id", "home_team", "away_team", "home_score", "away_score")
    out = (
        m.join(home, (m["match_id"] == home["_hm"]) & (m["home_team"] == home["_ht"]), "left")
        .join(away, (m["match_id"] == away["_am"]) & (m["away_team"] == away["_at"]), "left")
    )
    ch = F.coalesce(F.col("_hg"), F.lit(0)).cast("int")
    ca = F.coalesce(F.col("_ag"), F.lit(0)).cast("int")
    status = (
        F.when(F.col("home_score").isNull() | F.col("away_score").isNull(), "missing")
        .when((ch == F.col("home_score")) & (ca == F.col("away_score")), "match")
        .otherwise("mismatch")
    )
    return out.select(
        "match_id", "home_score", "away_score", ch.alias("counted_home"), ca.alias("counted_away"), status.alias("status")
    )


def run_score_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each match's reported score beside the goals counted from its events."""
    raw = raw_events(spark, base)
    events = type_rows(latest_version(raw, tasks=tasks_for(raw))).select("match_id", "team", "type", "shot_outcome")
    return score_reconciliation(events, read_matches(spark, base))


def distinct_values(events: DataFrame) -> DataFrame:
    """Distinct seasons, teams, players and players per team, with first appearance.

    An event without a match or an index comes after those that have one. Each
    event gives its up to four values at once, so one aggregation finds all kinds;
    its partial sums keep a team with many events from filling one task.
    """
    def value(kind: str, team: Column, of: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), team.alias("team"), of.alias("value"))

    none, team, player = F.lit(None).cast("string"), F.col("team"), F.col("player")
    on_team = value("team_player", team, F.when(team.isNotNull(), player))
    kinds = F.array(value("season", none, F.col("season")), value("team", none, team), value("player", none, player), on_team)
    place = F.struct(F.isnull("match_id").alias("a"), "match_id", F.isnull("index").alias("b"), "index")
    values = events.select(place.alias("_place"), F.inline(kinds)).where("value is not null")
    first = values.groupBy("kind", "team", "value").agg(F.min("_place").alias("_first"))
    return first.select("kind", "team", "value", F.col("_first.match_id").alias("first_match_id"), F.col("_first.index").alias("first_index"))


def run_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Seasons, teams, players and team rosters in order of first appearance."""
    return distinct_values(_typed(spark, base))
