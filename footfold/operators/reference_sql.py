"""Reference SQL (DuckDB dialect) for the event, series and feature queries.

Each constant states what one query returns, written independently of the
Spark plan (band joins instead of block windows, list casts instead of JSON
parsing), over the feed tables registered as views under their own names.
The tests run both and compare the results.
"""

from __future__ import annotations

from footfold.operators.events import TIE_BREAK_COLUMNS
from footfold.functions.outcomes import (
    ALWAYS_FAIL_TYPES,
    ALWAYS_SUCCESS_TYPES,
    BALL_RECEIPT_FAIL,
    DRIBBLE_FAIL,
    DRIBBLE_SUCCESS,
    DUEL_FAIL,
    GOALKEEPER_FAIL,
    GOALKEEPER_SUCCESS,
    INTERCEPTION_FAIL,
    INTERCEPTION_SUCCESS,
    NEUTRAL_TYPES,
    PASS_FAIL,
    SHOT_SUCCESS,
    STOPPAGE_TYPES,
    SUBSTITUTION_FAIL,
    SUBSTITUTION_SUCCESS,
)


def _lst(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _int(col: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({col}) AS {typ}) END"


def _pt(col: str, i: int) -> str:
    lst = f"TRY_CAST({col} AS DOUBLE[])"
    return f"CASE WHEN isfinite({lst}[1]) AND isfinite({lst}[2]) THEN {lst}[{i}] END"


def _end(i: int) -> str:
    return f"COALESCE({_pt('carry_end_location', i)}, {_pt('pass_end_location', i)}, {_pt('shot_end_location', i)})"


def _outcome(npt: str) -> str:
    eq = "COALESCE(team = {npt}, false)".format(npt=npt)
    return f"""CASE
  WHEN type = 'Ball Receipt*' THEN CASE WHEN COALESCE(ball_receipt_outcome IN {_lst(BALL_RECEIPT_FAIL)}, false) THEN 0 ELSE 1 END
  WHEN type = 'Dribble' THEN CASE WHEN COALESCE(dribble_outcome IN {_lst(DRIBBLE_FAIL)}, false) THEN 0
       WHEN COALESCE(dribble_outcome IN {_lst(DRIBBLE_SUCCESS)}, false) THEN 1 END
  WHEN type = 'Duel' THEN CASE WHEN COALESCE(duel_outcome IN {_lst(DUEL_FAIL)}, false) OR NOT {eq} THEN 0 ELSE 1 END
  WHEN type = 'Goal Keeper' THEN CASE WHEN COALESCE(goalkeeper_outcome IN {_lst(GOALKEEPER_FAIL)}, false) THEN 0
       WHEN goalkeeper_outcome IS NULL OR goalkeeper_outcome IN {_lst(GOALKEEPER_SUCCESS)} THEN 1 END
  WHEN type = 'Interception' THEN CASE WHEN COALESCE(interception_outcome IN {_lst(INTERCEPTION_FAIL)}, false) THEN 0
       WHEN COALESCE(interception_outcome IN {_lst(INTERCEPTION_SUCCESS)}, false) THEN 1 END
  WHEN type = 'Pass' THEN CASE WHEN COALESCE(pass_outcome IN {_lst(PASS_FAIL)}, false) THEN 0 ELSE 1 END
  WHEN type = 'Shot' THEN CASE WHEN COALESCE(shot_outcome IN {_lst(SHOT_SUCCESS)}, false) THEN 1 ELSE 0 END
  WHEN type = 'Substitution' THEN CASE WHEN COALESCE(substitution_outcome IN {_lst(SUBSTITUTION_FAIL)}, false) THEN 0
       WHEN COALESCE(substitution_outcome IN {_lst(SUBSTITUTION_SUCCESS)}, false) THEN 1 END
  WHEN type = 'Block' THEN CASE WHEN COALESCE(block_deflection = 'True', false) OR NOT {eq} THEN 0 ELSE 1 END
  WHEN type = 'Ball Recovery' THEN CASE WHEN COALESCE(ball_recovery_recovery_failure = 'True', false) THEN 0 ELSE 1 END
  WHEN type = '50/50' THEN CASE WHEN COALESCE(possession_team = {npt}, false) <> COALESCE(team = possession_team, false)
       THEN 0 ELSE 1 END
  WHEN type IN {_lst(ALWAYS_FAIL_TYPES)} THEN 0
  WHEN type IN {_lst(ALWAYS_SUCCESS_TYPES)} THEN 1
  WHEN type IN {_lst(NEUTRAL_TYPES)} THEN -1
END"""


_TIE = ", ".join(f'"{c}" DESC NULLS LAST' for c in TIE_BREAK_COLUMNS)

# Deduplicated, typed events with every column later queries read.
EVENTS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
      {_int('"index"')} DESC NULLS LAST, {_TIE}) AS rn
  FROM match_events
),
ev AS (
  SELECT r.id, {_int('r.match_id', 'BIGINT')} AS match_id, m.season,
    {_int('r.index')} AS "index", {_int('r.period')} AS period,
    {_int('r.minute')} AS minute, {_int('r.second')} AS second,
    CASE WHEN r.timestamp IS NOT NULL THEN
      CAST({_int('r.minute')} AS BIGINT) * 60000 + CAST({_int('r.second')} AS BIGINT) * 1000
      + COALESCE(TRY_CAST(NULLIF(regexp_extract(r.timestamp, '^[^.]*\\.([0-9]+)', 1), '') AS BIGINT), 0)
    END AS clock_ms,
    r.type, r.team, r.possession_team, r.player,
    {_pt('r.location', 1)} AS location_x, {_pt('r.location', 2)} AS location_y,
    COALESCE({_end(1)}, {_pt('r.location', 1)}) AS end_location_x,
    COALESCE({_end(2)}, {_pt('r.location', 2)}) AS end_location_y,
    TRY_CAST(trim(r.shot_statsbomb_xg) AS DOUBLE) AS xg,
    r.ball_receipt_outcome, r.dribble_outcome, r.duel_outcome, r.goalkeeper_outcome, r.interception_outcome,
    r.pass_outcome, r.shot_outcome, r.substitution_outcome, r.block_deflection, r.ball_recovery_recovery_failure
  FROM ranked r LEFT JOIN matches m ON m.match_id = {_int('r.match_id', 'BIGINT')}
  WHERE r.rn = 1
)"""

TYPED_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT id, match_id, season, "index", period, minute, second, clock_ms, type, team, possession_team, player,
  location_x, location_y, end_location_x, end_location_y, xg
FROM ev"""

# Seasons, teams, players and team rosters, each with the earliest (match_id, index) showing it.
DISTINCT_VALUES_SQL = f"""WITH {EVENTS_CTE},
kinds AS (
  SELECT 'season' AS kind, CAST(NULL AS VARCHAR) AS team, season AS value, match_id, "index" FROM ev
  UNION ALL SELECT 'team', NULL, team, match_id, "index" FROM ev
  UNION ALL SELECT 'player', NULL, player, match_id, "index" FROM ev
  UNION ALL SELECT 'team_player', team, player, match_id, "index" FROM ev WHERE team IS NOT NULL
)
SELECT kind, team, value,
  (arg_min({{'m': match_id, 'i': "index"}}, (match_id IS NULL, coalesce(match_id, 0), "index" IS NULL, coalesce("index", 0)))).m AS first_match_id,
  CAST((arg_min({{'m': match_id, 'i': "index"}}, (match_id IS NULL, coalesce(match_id, 0), "index" IS NULL, coalesce("index", 0)))).i AS INTEGER) AS first_index
FROM kinds WHERE value IS NOT NULL
GROUP BY kind, team, value"""

# Successor of each event: smallest greater index in the match, smallest id among ties.
NEXT_CTE = """
reps AS (
  SELECT match_id, "index", arg_min(type, id) AS t, arg_min(team, id) AS tm, arg_min(possession_team, id) AS pt
  FROM ev WHERE match_id IS NOT NULL AND "index" IS NOT NULL GROUP BY match_id, "index"
),
succ AS (
  SELECT match_id, "index",
    lead(t) OVER w AS next_type, lead(tm) OVER w AS next_team, lead(pt) OVER w AS next_possession_team
  FROM reps WINDOW w AS (PARTITION BY match_id ORDER BY "index")
),
evn AS (
  SELECT ev.*, succ.next_type, succ.next_team, succ.next_possession_team
  FROM ev LEFT JOIN succ ON succ.match_id = ev.match_id AND succ."index" = ev."index"
)"""

NEXT_EVENT_SQL = f"""WITH {EVENTS_CTE}, {NEXT_CTE}
SELECT id, next_type, next_team, next_possession_team FROM evn"""

ACTION_OUTCOME_SQL = f"""WITH {EVENTS_CTE}, {NEXT_CTE}
SELECT id, {_outcome('next_possession_team')} AS outcome FROM evn"""

MATCH_CLOCK_SQL = f"""SELECT id,
  CASE WHEN timestamp IS NOT NULL THEN
    CAST({_int('minute')} AS BIGINT) * 60000 + CAST({_int('second')} AS BIGINT) * 1000
    + COALESCE(TRY_CAST(NULLIF(regexp_extract(timestamp, '^[^.]*\\.([0-9]+)', 1), '') AS BIGINT), 0)
  END AS clock_ms
FROM match_events"""

PARSE_LOCATION_SQL = f"""SELECT id, {_pt('location', 1)} AS location_x, {_pt('location', 2)} AS location_y
FROM match_events"""

END_LOCATION_SQL = f"""SELECT id, {_end(1)} AS end_location_x, {_end(2)} AS end_location_y FROM match_events"""

END_LOCATION_FILL_SQL = f"""SELECT id, COALESCE({_end(1)}, {_pt('location', 1)}) AS end_location_x,
  COALESCE({_end(2)}, {_pt('location', 2)}) AS end_location_y
FROM match_events"""

SHOT_ANCHORS_SQL = f"""WITH {EVENTS_CTE}
SELECT id AS shot_id, match_id, "index" FROM ev WHERE type = 'Shot' AND "index" >= 10"""

# Band join: each shot with the events of its match ten indexes back.
CONTEXT_CTE = """
ctx AS (
  SELECT s.id AS shot_id, s.team AS shot_team, s.season, s.xg AS shot_xg, s."index" AS shot_index, e.*
  FROM ev s JOIN ev e ON e.match_id = s.match_id AND e."index" BETWEEN s."index" - 10 AND s."index"
  WHERE s.type = 'Shot' AND s."index" >= 10
)"""

SHOT_CONTEXT_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}
SELECT shot_id, match_id, "index", id, type, team, player, location_x, location_y FROM ctx"""

# Shot-context rows in export order.
ORDERED_CONTEXT_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}
SELECT match_id, shot_id, "index", id FROM ctx ORDER BY match_id, shot_id, "index", id"""

SEASON_SHOT_CONTEXT_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}
SELECT shot_id, match_id, "index", id, type FROM ctx WHERE season = '2019/2020'"""

SERIES_CTE = f"""
full_ids AS (
  SELECT shot_id FROM ctx GROUP BY shot_id HAVING count(*) = 11 AND count(DISTINCT "index") = 11
),
slots AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.shot_id ORDER BY c."index") - 1 AS slot,
    lead(c.possession_team) OVER (PARTITION BY c.shot_id ORDER BY c."index") AS npt
  FROM ctx c WHERE c.shot_id IN (SELECT shot_id FROM full_ids)
),
coded AS (
  SELECT shot_id, match_id, season, shot_xg, shot_team, slot, id, "index", team, player, type,
    {_outcome('npt')} AS outcome,
    CASE WHEN COALESCE(team = shot_team, false) THEN location_x ELSE 120 - location_x END AS ax,
    CASE WHEN COALESCE(team = shot_team, false) THEN location_y ELSE 80 - location_y END AS ay,
    CASE WHEN COALESCE(team = shot_team, false) THEN end_location_x ELSE 120 - end_location_x END AS aex,
    CASE WHEN COALESCE(team = shot_team, false) THEN end_location_y ELSE 80 - end_location_y END AS aey
  FROM slots
)"""

SERIES_POSITION_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}
SELECT shot_id, id, CAST(slot AS INTEGER) AS slot, shot_team FROM coded"""

ATTACK_FRAME_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}
SELECT shot_id, id, ax AS location_x, ay AS location_y, aex AS end_location_x, aey AS end_location_y FROM coded"""

_WIDE_PARTS = {
    "team": "team", "location_x": "ax", "location_y": "ay", "end_location_x": "aex", "end_location_y": "aey",
    "type": "type", "outcome": "outcome", "player": "player",
}
_WIDE_COLS = ",\n  ".join(
    f"max(CASE WHEN slot = {i} THEN {src} END) AS {name}_{i}" for i in range(11) for name, src in _WIDE_PARTS.items()
)

WIDE_CTE = f"""
wide AS (
  SELECT {_WIDE_COLS},
    match_id, shot_id, season, shot_xg AS shot_statsbomb_xg
  FROM coded GROUP BY shot_id, match_id, season, shot_xg
)"""

SERIES_WIDE_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}
SELECT * FROM wide"""

_FEATURE_COLS = ",\n  ".join(
    [
        f"CASE WHEN COALESCE(team_{i} = team_10, false) THEN 1 ELSE 0 END AS team_{i}, location_x_{i}, location_y_{i}, "
        f"end_location_x_{i}, end_location_y_{i}, type_{i}, outcome_{i}"
        for i in range(10)
    ]
)
_FEATURE_NAMES = [
    f"{f}_{i}"
    for i in range(10)
    for f in ("team", "location_x", "location_y", "end_location_x", "end_location_y", "type", "outcome")
] + ["team_10", "location_x_10", "location_y_10", "shot_angle"]

FEATURES_CTE = f"""
feat_all AS (
  SELECT shot_id, match_id, season, {_FEATURE_COLS},
    1 AS team_10, location_x_10, location_y_10,
    atan2(end_location_y_10 - location_y_10, end_location_x_10 - location_x_10) AS shot_angle,
    outcome_10 AS label
  FROM wide
),
feat AS (
  SELECT * FROM feat_all WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _FEATURE_NAMES + ['label'])}
)"""

FEATURE_TABLE_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT * FROM feat"""

# Slot flags: 1 where the slot's team is the shooting team.
TEAM_FLAGS_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}
SELECT shot_id, list(CASE WHEN COALESCE(team = shot_team, false) THEN 1 ELSE 0 END ORDER BY slot) AS flags
FROM coded GROUP BY shot_id"""

# Feature rows without the shot's own point, team flag and angle.
BUILDUP_FEATURES_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT * EXCLUDE (location_x_10, location_y_10, team_10, shot_angle) FROM feat"""

# Key plus every feature-table column whose name contains 'location_x'.
COLUMNS_LIKE_LOCATION_X_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT shot_id, COLUMNS('location_x') FROM feat"""

SHOT_ANGLE_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT shot_id, shot_angle FROM feat_all"""

COMPLETE_ROWS_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT shot_id, label FROM feat"""

SEASON_SPLIT_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT shot_id, CASE WHEN season IN ('2018/2019', '2019/2020') THEN 'train' ELSE 'test' END AS split
FROM feat WHERE season IN ('2018/2019', '2019/2020', '2020/2021')"""

TEAM_ROLES_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}
SELECT shot_id, any_value(shot_team) AS offensive_team,
  arg_min(team, slot) FILTER (WHERE team IS NOT NULL AND NOT COALESCE(team = shot_team, false)) AS defensive_team
FROM coded GROUP BY shot_id"""

EXCLUDE_STOPPAGES_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}
SELECT shot_id, any_value(match_id) AS match_id FROM coded GROUP BY shot_id
HAVING count(*) FILTER (WHERE type IN {_lst(STOPPAGE_TYPES)}) = 0"""

NTH_SERIES_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE},
s AS (SELECT DISTINCT shot_id, match_id, shot_team AS offensive_team FROM coded)
SELECT shot_id, match_id, offensive_team,
  CAST(row_number() OVER (PARTITION BY match_id, offensive_team ORDER BY shot_id) - 1 AS INTEGER) AS n,
  CAST(count(*) OVER (PARTITION BY match_id, offensive_team) AS INTEGER) AS total
FROM s"""

SCORE_RECONCILIATION_SQL = f"""WITH {EVENTS_CTE},
goals AS (
  SELECT match_id, team, count(*) AS g FROM ev
  WHERE (type = 'Shot' AND shot_outcome = 'Goal') OR type = 'Own Goal For' GROUP BY match_id, team
)
SELECT m.match_id, m.home_score, m.away_score,
  CAST(COALESCE(h.g, 0) AS INTEGER) AS counted_home, CAST(COALESCE(a.g, 0) AS INTEGER) AS counted_away,
  CASE WHEN m.home_score IS NULL OR m.away_score IS NULL THEN 'missing'
       WHEN COALESCE(h.g, 0) = m.home_score AND COALESCE(a.g, 0) = m.away_score THEN 'match'
       ELSE 'mismatch' END AS status
FROM matches m
LEFT JOIN goals h ON h.match_id = m.match_id AND h.team = m.home_team
LEFT JOIN goals a ON a.match_id = m.match_id AND a.team = m.away_team"""

ROW_RETENTION_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}
SELECT 'raw_rows' AS step, (SELECT count(*) FROM match_events) AS "rows"
UNION ALL SELECT 'events', (SELECT count(*) FROM ev)
UNION ALL SELECT 'shots', (SELECT count(*) FROM ev WHERE type = 'Shot' AND "index" >= 10)
UNION ALL SELECT 'context_rows', (SELECT count(*) FROM ctx)
UNION ALL SELECT 'series', (SELECT count(*) FROM wide)
UNION ALL SELECT 'features', (SELECT count(*) FROM feat)
UNION ALL SELECT 'goals', (SELECT count(*) FROM feat WHERE label = 1)"""

MATCH_LABEL_SQL = """SELECT match_id, season,
  CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL
       THEN home_team || ' ' || home_score || ' : ' || away_score || ' ' || away_team END AS label
FROM matches"""

LAST_NAME_SQL = """SELECT player_id,
  CASE WHEN player_name IS NULL THEN NULL
       WHEN strpos(player_name, ' ') = 0 THEN player_name
       ELSE regexp_extract(player_name, '([^ ]*)$', 1) END AS last_name
FROM players"""


# Frozen ensemble walked row by row: every feature row starts at node 0 of every
# tree and follows the split rules down to a leaf; the margin sums the leaves.
_FEATURE_LONG = "\n  UNION ALL ".join(
    f"SELECT shot_id, '{c}' AS feature, TRY_CAST({c} AS DOUBLE) AS num, CAST({c} AS VARCHAR) AS txt FROM feat"
    for c in _FEATURE_NAMES
)

SCORE_CTE = f"""
nodes AS (
  SELECT * FROM goal_model_nodes QUALIFY row_number() OVER (PARTITION BY tree_id, node_id) = 1
),
vals AS (
  {_FEATURE_LONG}
),
walk AS (
  WITH RECURSIVE w(shot_id, tree_id, node_id) AS (
    SELECT f.shot_id, t.tree_id, 0 FROM feat f, (SELECT DISTINCT tree_id FROM nodes) t
    UNION ALL
    SELECT w.shot_id, w.tree_id,
      CASE WHEN (CASE
          WHEN v.txt IS NULL THEN n.missing_goes_left
          WHEN n.categories IS NOT NULL THEN list_contains(n.categories, v.txt)
          ELSE v.num <= n.threshold END) THEN n.left_child ELSE n.right_child END
    FROM w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    LEFT JOIN vals v ON v.shot_id = w.shot_id AND v.feature = n.feature
    WHERE n.feature IS NOT NULL
  )
  SELECT * FROM w
),
scores AS (
  SELECT w.shot_id, sum(n.leaf_value) AS margin, 1 / (1 + exp(-sum(n.leaf_value))) AS probability
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.shot_id
)"""

SCORE_SERIES_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}, {SCORE_CTE}
SELECT shot_id, margin, probability FROM scores"""

# Predicted goal at the default threshold 0.5 (equality counts as a goal).
THRESHOLD_LABEL_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}, {SCORE_CTE}
SELECT shot_id, CAST(probability >= 0.5 AS INTEGER) AS predicted FROM scores"""

# Every wide series with its probability; series without a feature row get null.
ATTACH_SCORES_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}, {SCORE_CTE}
SELECT wide.shot_id, wide.match_id, scores.probability FROM wide LEFT JOIN scores ON scores.shot_id = wide.shot_id"""


# Encoded feature rows: numeric features min-max scaled by the train rows' bounds
# (a constant column gives 0), then one indicator per train category of each
# type column, categories in byte order.
_NUMERIC_FEATURES = [f for f in _FEATURE_NAMES if not (f.startswith("type_"))]
_TYPE_FEATURES = [f"type_{i}" for i in range(10)]
_SCALED = ", ".join(
    f"CASE WHEN b.max_{c} = b.min_{c} THEN CASE WHEN f.{c} IS NOT NULL THEN 0.0 END "
    f"ELSE (f.{c} - b.min_{c}) / (b.max_{c} - b.min_{c}) END"
    for c in _NUMERIC_FEATURES
)
_ONE_HOT = ", ".join(
    f"list_transform(k.cats_{c}, lambda v: CASE WHEN f.{c} = v THEN 1.0 ELSE 0.0 END)" for c in _TYPE_FEATURES
)

ENCODE_CTE = f"""
split_rows AS (
  SELECT * FROM feat
),
train AS (SELECT * FROM feat WHERE season IN ('2018/2019', '2019/2020')),
bounds AS (
  SELECT {", ".join(f"CAST(min({c}) AS DOUBLE) AS min_{c}, CAST(max({c}) AS DOUBLE) AS max_{c}" for c in _NUMERIC_FEATURES)}
  FROM train
),
cats AS (
  SELECT {", ".join(f"list_sort(list_distinct(list({c}))) AS cats_{c}" for c in _TYPE_FEATURES)} FROM train
),
encoded AS (
  SELECT f.shot_id, f.season, list_concat([{_SCALED}], {_ONE_HOT}) AS vector
  FROM split_rows f, bounds b, cats k
)"""

ENCODE_SCALE_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}, {ENCODE_CTE}
SELECT shot_id, vector FROM encoded"""

# Distance of every train row to its 30th nearest other train row (equal
# vectors count at distance 0), by brute force; the 5% largest (rounded up,
# ties by shot_id) are outliers.
KNN_OUTLIERS_SQL = f"""WITH {EVENTS_CTE}, {CONTEXT_CTE}, {SERIES_CTE}, {WIDE_CTE}, {FEATURES_CTE}, {ENCODE_CTE},
tr AS (SELECT shot_id, vector FROM encoded WHERE season IN ('2018/2019', '2019/2020')),
pairs AS (
  SELECT a.shot_id, list_distance(a.vector, b.vector) AS d,
    row_number() OVER (PARTITION BY a.shot_id ORDER BY list_distance(a.vector, b.vector), b.shot_id) AS r
  FROM tr a JOIN tr b ON a.shot_id <> b.shot_id
),
scored AS (
  SELECT tr.shot_id, p.d AS score FROM tr LEFT JOIN pairs p ON p.shot_id = tr.shot_id AND p.r = 30
)
SELECT shot_id, score,
  row_number() OVER (ORDER BY score DESC NULLS LAST, shot_id) <= ceil(0.05 * (SELECT count(*) FROM tr)) AS outlier
FROM scored"""
