"""Action series: each shot with the ten events before it.

A series is cut around every shot: the events of the same match whose index
lies from the shot's index minus ten up to the shot's, overlapping freely.

Plan: one range window ``rangeBetween(-10, 0)`` over index, partitioned by
(``match_id``, index block). Each block spans ``BLOCK`` indexes, and the last
ten indexes of a block are copied into the next block, so every shot finds
its whole window inside one partition. Partitions are therefore bounded by
the block size, even when one match holds a large share of all events, and
the series need a single shuffle after deduplication, with no self-join. The
outcome of every action, which reads the next event, is a ``lead`` on the
same window specification, so it shares that shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.functions.outcomes import STOPPAGE_TYPES, outcome_code, outcome_codes
from footfold.functions.parsing import PITCH_LENGTH, PITCH_WIDTH, same
from footfold.operators.events import BLOCK, dealt, latest_version, tasks_for, type_rows, typed_events_full, with_season
from footfold.sources.tables import matches as read_matches
from footfold.sources.tables import raw_events

LOOK_BACK = 10
SLOTS = LOOK_BACK + 1

ACTION_FIELDS = [
    ("index", "int"), ("team", "string"), ("player", "string"), ("type", "string"),
    ("location_x", "double"), ("location_y", "double"), ("end_location_x", "double"),
    ("end_location_y", "double"), ("outcome", "int"),
]
ACTIONS_TYPE = "array<struct<" + ",".join(f"{n}:{t}" for n, t in ACTION_FIELDS) + ">>"

# Per-slot fields of the wide series, in column order.
WIDE_FIELDS = ["team", "location_x", "location_y", "end_location_x", "end_location_y", "type", "outcome", "player"]

# Event fields kept for each event of a shot's window.
CONTEXT_FIELDS = [
    "index", "id", "team", "player", "type", "location_x", "location_y", "end_location_x", "end_location_y", "outcome",
]


def is_anchor(look_back: int = LOOK_BACK) -> Column:
    return (F.col("type") == "Shot") & (F.col("index") >= look_back)


def shot_anchors(events: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Shots that can anchor a series: type ``Shot`` at index ``look_back`` or later."""
    return events.where(is_anchor(look_back)).select(F.col("id").alias("shot_id"), "match_id", "index")


def shot_windows(
    events: DataFrame, look_back: int = LOOK_BACK, block: int = BLOCK, tasks: int = 0, matches: DataFrame | None = None
) -> DataFrame:
    """One row per anchor shot with ``ctx``: its window's events in index order.

    Each context element carries the event's fields and its outcome code read
    against the next event of the match. Shot columns (``shot_id``,
    ``match_id``, ``season``, ``xg``, ``shot_team``, ``shot_index``) come along.
    ``tasks`` says how many tasks sort the events, at least (see ``tasks_for``).
    With ``matches``, the shots get their season from there, and events need none.
    """
    season = ["season"] if matches is None else []
    kept = ["match_id", *season, "xg", "possession_team", *(c for c in CONTEXT_FIELDS if c != "outcome")]
    ev = events.select(*kept, outcome_codes().alias("_codes")).where(F.col("match_id").isNotNull() & F.col("index").isNotNull())
    own = F.floor(F.col("index") / F.lit(block))
    blocks = F.when(
        F.col("index") - own * F.lit(block) >= F.lit(block - look_back), F.array(own, own + 1)
    ).otherwise(F.array(own))
    ev = ev.withColumn("_own", own).withColumn("_blk", F.explode(blocks))
    ev = dealt(ev, tasks, "match_id", "_blk")
    w = Window.partitionBy("match_id", "_blk").orderBy("index")
    ev = ev.withColumn("_npt", F.lead("possession_team").over(w))
    ev = ev.withColumn("outcome", outcome_code(F.col("_codes"), F.col("_npt")))
    # Only events shortly before a shot are in a window; the rest need no list of their own.
    ev = ev.withColumn("_near", F.max(is_anchor(look_back)).over(w.rangeBetween(0, look_back))).where("_near")
    item = F.struct(*[F.col(c) for c in CONTEXT_FIELDS])
    ev = ev.withColumn("ctx", F.collect_list(item).over(w.rangeBetween(-look_back, 0)))
    shots = ev.where(is_anchor(look_back) & (F.col("_own") == F.col("_blk")))
    shots = shots if matches is None else with_season(shots, matches)
    return shots.select(
        F.col("id").alias("shot_id"),
        "match_id",
        "season",
        "xg",
        F.col("team").alias("shot_team"),
        F.col("index").alias("shot_index"),
        F.array_sort("ctx").alias("ctx"),
    )


def shot_context(events: DataFrame, look_back: int = LOOK_BACK, tasks: int = 0) -> DataFrame:
    """Every event of the shot's match from ``look_back`` indexes before it to the shot.

    One row per (shot_id, event id); short windows are kept.
    """
    w = shot_windows(events, look_back, tasks=tasks)
    return w.select("shot_id", "match_id", "shot_index", "shot_team", F.explode("ctx").alias("e")).select(
        "shot_id", "match_id", "shot_index", "shot_team", "e.*"
    )


def complete_windows(windows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Windows with exactly ``slots`` events at ``slots`` distinct indexes."""
    return windows.where(
        (F.size("ctx") == slots) & (F.size(F.array_distinct(F.col("ctx.index"))) == slots)
    )


def action_series(
    events: DataFrame, look_back: int = LOOK_BACK, tasks: int = 0, matches: DataFrame | None = None
) -> DataFrame:
    """One row per complete series: shot_id, match_id, season, xg and the ordered actions.

    The non-shooting team's start and end points are mirrored into the
    shooting team's direction of play. ``matches``: see ``shot_windows``.
    """
    full = complete_windows(shot_windows(events, look_back, tasks=tasks, matches=matches), look_back + 1)
    same_team = "coalesce(a.team = shot_team, false)"
    fields = ", ".join(
        [
            "'index', a.index", "'team', a.team", "'player', a.player", "'type', a.type",
            f"'location_x', IF({same_team}, a.location_x, {PITCH_LENGTH} - a.location_x)",
            f"'location_y', IF({same_team}, a.location_y, {PITCH_WIDTH} - a.location_y)",
            f"'end_location_x', IF({same_team}, a.end_location_x, {PITCH_LENGTH} - a.end_location_x)",
            f"'end_location_y', IF({same_team}, a.end_location_y, {PITCH_WIDTH} - a.end_location_y)",
            "'outcome', a.outcome",
        ]
    )
    actions = F.expr(f"transform(ctx, a -> named_struct({fields}))")
    return full.select("shot_id", "match_id", "season", "xg", actions.alias("actions"))


def series_wide(series: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Eight columns per slot (team, points, type, outcome, player), then keys and xG."""
    cols = []
    for i in range(slots):
        for f in WIDE_FIELDS:
            cols.append(F.get(F.col("actions"), i)[f].alias(f"{f}_{i}"))
    return series.select(
        *cols, "match_id", "shot_id", "season", F.col("xg").alias("shot_statsbomb_xg")
    )


def team_roles(series: DataFrame) -> DataFrame:
    """Offensive team (the shooter's) and defensive team (first other team by slot, else null)."""
    off = F.get(F.col("actions"), SLOTS - 1)["team"]
    others = F.filter(F.col("actions"), lambda a: ~same(a["team"], off) & a["team"].isNotNull())
    return series.select(
        "shot_id", off.alias("offensive_team"), F.get(others, 0)["team"].alias("defensive_team")
    )


def exclude_stoppages(series: DataFrame) -> DataFrame:
    """Series with no stoppage event among their actions."""
    return series.where(~F.exists("actions", lambda a: F.coalesce(a["type"].isin(STOPPAGE_TYPES), F.lit(False))))


def nth_series(series: DataFrame, order_col: str = "shot_id") -> DataFrame:
    """Number each attacking team's series in a match from 0, with the team's count.

    The window is keyed by (match_id, offensive team): bounded by the shots of
    one team in one match.
    """
    off = F.get(F.col("actions"), SLOTS - 1)["team"]
    s = series.select("shot_id", "match_id", off.alias("offensive_team"), F.col(order_col).alias("_o"))
    w = Window.partitionBy("match_id", "offensive_team")
    return s.select(
        "shot_id",
        "match_id",
        "offensive_team",
        (F.row_number().over(w.orderBy("_o", "shot_id")) - 1).cast("int").alias("n"),
        F.count("*").over(w).cast("int").alias("total"),
    )


# ---------------------------------------------------------------------------
# Queries over the feed tables.


def events_of(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """Typed events, and how many tasks are to sort them."""
    raw = raw_events(spark, base)
    tasks = tasks_for(raw)
    return typed_events_full(raw, read_matches(spark, base), tasks), tasks


def series_of(spark: SparkSession, base: str) -> DataFrame:
    """The feed's action series. Only shots are joined with their matches, never all events."""
    raw = raw_events(spark, base)
    tasks = tasks_for(raw)
    events = type_rows(latest_version(raw, tasks=tasks))
    return action_series(events, tasks=tasks, matches=read_matches(spark, base))


def run_shot_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Shots at index 10 or later, which can anchor a series."""
    return shot_anchors(events_of(spark, base)[0])


def run_shot_context(spark: SparkSession, base: str) -> DataFrame:
    """Each shot with the events of its match from ten indexes before it to the shot."""
    events, tasks = events_of(spark, base)
    return shot_context(events, tasks=tasks).select(
        "shot_id", "match_id", "index", "id", "type", "team", "player", "location_x", "location_y"
    )


def run_ordered_context(spark: SparkSession, base: str) -> DataFrame:
    """Shot-context rows sorted for export: match, shot, index."""
    events, tasks = events_of(spark, base)
    ctx = shot_context(events, tasks=tasks)
    return ctx.select("match_id", "shot_id", "index", "id").orderBy("match_id", "shot_id", "index", "id")


def run_series_position(spark: SparkSession, base: str) -> DataFrame:
    """Slot 0-10 of each event in its shot's window, and the shot's team, for full windows."""
    events, tasks = events_of(spark, base)
    full = complete_windows(shot_windows(events, tasks=tasks))
    return full.select("shot_id", "shot_team", F.posexplode("ctx").alias("slot", "e")).select(
        "shot_id", F.col("e.id").alias("id"), F.col("slot").cast("int").alias("slot"), "shot_team"
    )


def run_action_series(spark: SparkSession, base: str) -> DataFrame:
    """Fold every shot and its ten preceding events into an ordered action list.

    The series are written as a table partitioned by season under the
    session's checkpoint folder and read back.
    """
    from footfold.plans.storage import write_partitioned

    series = series_of(spark, base).select(
        "shot_id", "match_id", "season", "xg", F.col("actions").cast(ACTIONS_TYPE).alias("actions")
    )
    return write_partitioned(spark, series, "action_series", ["season"]).select(
        "shot_id", "match_id", "season", "xg", "actions"
    )


def run_series_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide series: eight fields for each of the eleven slots, then match, shot, season and xG."""
    return series_wide(series_of(spark, base))


def run_attack_frame(spark: SparkSession, base: str) -> DataFrame:
    """Points of every action of every full window in the shooting team's direction of play."""
    raw = raw_events(spark, base)
    tasks = tasks_for(raw)
    events = type_rows(latest_version(raw, tasks=tasks))
    full = complete_windows(shot_windows(events, tasks=tasks, matches=read_matches(spark, base)))
    e = full.select("shot_id", "shot_team", F.explode("ctx").alias("e"))
    flip = ~same(F.col("e.team"), F.col("shot_team"))

    def m(c: str, size: float) -> Column:
        return F.when(flip, F.lit(size) - F.col(f"e.{c}")).otherwise(F.col(f"e.{c}")).alias(c)

    return e.select(
        "shot_id", F.col("e.id").alias("id"),
        m("location_x", PITCH_LENGTH), m("location_y", PITCH_WIDTH),
        m("end_location_x", PITCH_LENGTH), m("end_location_y", PITCH_WIDTH),
    )


def run_team_roles(spark: SparkSession, base: str) -> DataFrame:
    """Offensive and defensive team of each series."""
    return team_roles(series_of(spark, base))


def run_team_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per series, 1 for each slot whose team is the shooting team, else 0."""
    s = series_of(spark, base)
    off = F.get(F.col("actions"), SLOTS - 1)["team"]
    return s.select("shot_id", F.transform("actions", lambda a: same(a["team"], off).cast("int")).alias("flags"))


def run_exclude_stoppages(spark: SparkSession, base: str) -> DataFrame:
    """Series without any stoppage among their eleven actions."""
    return exclude_stoppages(series_of(spark, base)).select("shot_id", "match_id")


def run_nth_series(spark: SparkSession, base: str) -> DataFrame:
    """Position of each series among its attacking team's series in the match."""
    return nth_series(series_of(spark, base))


def run_union_seasons(spark: SparkSession, base: str) -> DataFrame:
    """Per-season wide series tables appended by column name, keeping every row."""
    wide = series_wide(series_of(spark, base))
    seasons = ["2018/2019", "2019/2020", "2020/2021"]
    parts = [wide.where(F.col("season") == s) for s in seasons]
    parts.append(wide.where(~F.coalesce(F.col("season").isin(seasons), F.lit(False))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
