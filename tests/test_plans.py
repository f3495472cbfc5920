"""The plans of the steps that every query over events shares."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from footfold.functions.outcomes import OUTCOME_INPUTS, outcome_codes
from footfold.operators import events
from footfold.operators.events import RAW_INPUTS, latest_version, run_action_outcome
from footfold.operators.series import run_attack_frame, series_of


def test_scanned_rows_are_not_sorted_before_they_are_dealt_by_id(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/match_events.parquet").select(*RAW_INPUTS)
    plan = latest_version(rows)._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan[plan.rindex("Exchange hashpartitioning(id") :]
    assert "Sort" not in before_exchange and "WindowGroupLimit" not in before_exchange


@pytest.mark.parametrize("run", [series_of, run_action_outcome])
def test_sorts_of_all_events_get_as_many_tasks_as_their_number_asks_for(spark, sf0001, monkeypatch, run):
    rows = spark.read.parquet(f"{sf0001}/match_events.parquet").count()
    monkeypatch.setattr(events, "TASK_ROWS", rows // 30)
    plan = run(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for keys in (r"id#\d+", r"match_id#\d+L, _blk#\d+L"):
        tasks = [int(n) for n in re.findall(rf"Exchange hashpartitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan)]
        assert tasks and min(tasks) >= 30


@pytest.mark.parametrize("run", [series_of, run_attack_frame])
def test_only_shots_are_joined_with_their_matches(spark, sf0001, run):
    plan = run(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Window")


def test_only_outcomes_that_need_the_next_event_carry_a_team(spark):
    types = ["Duel", "Block", "50/50", "Pass", "Shot", "Carry", "Goal Keeper", "Interception", "Offside", None]
    unset = {c: F.lit(None).cast("string") for c in OUTCOME_INPUTS}
    rows = spark.createDataFrame([(t, "A", "B") for t in types], "type string, team string, possession_team string")
    found = {r["type"]: r["c"] for r in rows.withColumns(unset).select("type", outcome_codes().alias("c")).collect()}
    assert {t: c["ball"] for t, c in found.items() if c["ball"]} == {"Duel": "A", "Block": "A", "50/50": "B"}
    assert {t for t, c in found.items() if c["kept"] != c["lost"]} == {"Duel", "Block", "50/50"}
