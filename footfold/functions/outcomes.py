"""Success/failure coding of actions.

Each event type has a rule that codes the action 1 (success), 0 (failure),
-1 (neutral stoppage) or null (no rule). Where a rule reads the next event, it
uses that event's possession team. Equality with a missing value is false and
inequality true; when both a success and a failure condition hold, failure wins.

The rules are one ``CASE`` expression, evaluated by Spark on the event rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Outcome values and type lists of the coding rules, as the feed spells them.
BALL_RECEIPT_FAIL = ["Incomplete"]
DRIBBLE_FAIL = ["Incomplete"]
DRIBBLE_SUCCESS = ["Complete"]
DUEL_FAIL = ["Lost In Play", "Lost Out"]
GOALKEEPER_FAIL = ["Fail", "In Play Danger", "Touched Out", "No Touch", "Lost In Play", "Touched In"]
GOALKEEPER_SUCCESS = ["Clear", "In Play Safe", "Success", "Claim", "Saved Twice", "Punched out", "Won"]
INTERCEPTION_FAIL = ["Lost In Play", "Lost Out"]
INTERCEPTION_SUCCESS = ["Won", "Success In Play"]
PASS_FAIL = ["Incomplete", "Pass Offside", "Out", "Injury Clearance"]
SHOT_SUCCESS = ["Goal"]
SUBSTITUTION_FAIL = ["Injury"]
SUBSTITUTION_SUCCESS = ["Tactical"]
ALWAYS_FAIL_TYPES = [
    "Miscontrol", "Foul Committed", "Dispossessed", "Dribbled Past", "Bad Behaviour", "Error",
    "Injury Stoppage",
]
ALWAYS_SUCCESS_TYPES = ["Clearance", "Foul Won", "Carry", "Pressure", "Shield"]
NEUTRAL_TYPES = ["Referee Ball-Drop", "Player Off", "Player On", "Tactical Shift", "Starting XI", "Half Start"]
# Stoppages that the optional series filter removes: the neutral types and Half End.
STOPPAGE_TYPES = NEUTRAL_TYPES + ["Half End"]

# Types whose rule reads the next event.
NEXT_EVENT_TYPES = ["Duel", "Block", "50/50"]

# Raw columns the rules read.
OUTCOME_INPUTS = (
    "ball_receipt_outcome", "dribble_outcome", "duel_outcome", "goalkeeper_outcome",
    "interception_outcome", "pass_outcome", "shot_outcome", "substitution_outcome",
    "block_deflection", "ball_recovery_recovery_failure",
)


def _lst(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values) + ")"


def _in(col: str, values: list[str]) -> str:
    """Membership that is false (never null) for a missing value."""
    return f"coalesce({col} IN {_lst(values)}, false)"


def outcome_sql(keeps_ball: str) -> str:
    """The coding rules as one Spark SQL expression over the event's columns.

    ``keeps_ball`` is the expression that is true where ``ball_team()`` has the ball in the next event.
    """
    gk = "goalkeeper_outcome"
    return f"""CASE
  WHEN type = 'Ball Receipt*' THEN CASE WHEN {_in('ball_receipt_outcome', BALL_RECEIPT_FAIL)} THEN 0 ELSE 1 END
  WHEN type = 'Dribble' THEN CASE WHEN {_in('dribble_outcome', DRIBBLE_FAIL)} THEN 0
    WHEN {_in('dribble_outcome', DRIBBLE_SUCCESS)} THEN 1 END
  WHEN type = 'Duel' THEN CASE WHEN {_in('duel_outcome', DUEL_FAIL)} OR NOT {keeps_ball} THEN 0 ELSE 1 END
  WHEN type = 'Goal Keeper' THEN CASE WHEN {_in(gk, GOALKEEPER_FAIL)} THEN 0
    WHEN {_in(gk, GOALKEEPER_SUCCESS)} OR {gk} IS NULL THEN 1 END
  WHEN type = 'Interception' THEN CASE WHEN {_in('interception_outcome', INTERCEPTION_FAIL)} THEN 0
    WHEN {_in('interception_outcome', INTERCEPTION_SUCCESS)} THEN 1 END
  WHEN type = 'Pass' THEN CASE WHEN {_in('pass_outcome', PASS_FAIL)} THEN 0 ELSE 1 END
  WHEN type = 'Shot' THEN CASE WHEN {_in('shot_outcome', SHOT_SUCCESS)} THEN 1 ELSE 0 END
  WHEN type = 'Substitution' THEN CASE WHEN {_in('substitution_outcome', SUBSTITUTION_FAIL)} THEN 0
    WHEN {_in('substitution_outcome', SUBSTITUTION_SUCCESS)} THEN 1 END
  WHEN type = 'Block' THEN CASE WHEN coalesce(block_deflection = 'True', false) OR NOT {keeps_ball} THEN 0 ELSE 1 END
  WHEN type = 'Ball Recovery' THEN CASE WHEN coalesce(ball_recovery_recovery_failure = 'True', false) THEN 0 ELSE 1 END
  WHEN type = '50/50' THEN CASE WHEN {keeps_ball} <> coalesce(team = possession_team, false)
    THEN 0 ELSE 1 END
  WHEN type IN {_lst(ALWAYS_FAIL_TYPES)} THEN 0
  WHEN type IN {_lst(ALWAYS_SUCCESS_TYPES)} THEN 1
  WHEN type IN {_lst(NEUTRAL_TYPES)} THEN -1
END"""


def ball_team() -> Column:
    """The team whose hold on the ball after the event settles its outcome."""
    return F.when(F.col("type") == "50/50", F.col("possession_team")).otherwise(F.col("team"))


def outcome_codes() -> Column:
    """Outcome codes of each event row, which needs no other event: ``kept`` if ``ball`` has the ball next, else ``lost``.

    ``ball`` is ``ball_team()`` for the few types whose two codes may differ, else null.
    """
    return F.struct(
        F.expr(outcome_sql("true")).cast("int").alias("kept"),
        F.expr(outcome_sql("false")).cast("int").alias("lost"),
        F.when(F.col("type").isin(NEXT_EVENT_TYPES), ball_team()).alias("ball"),
    )


def outcome_code(codes: Column, next_possession_team: Column) -> Column:
    """The one of an event's ``outcome_codes()`` that holds, given the next event's possession team."""
    return F.when(codes["ball"] == next_possession_team, codes["kept"]).otherwise(codes["lost"])
