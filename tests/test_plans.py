"""Physical plans stay on the JVM, prune columns at the scan and avoid all-pairs joins."""

import os

import pytest

from campusflow.plans import dashboards, discovery
from conftest import data_root

JOBS = [
    dashboards.organizer_dashboard, dashboards.registration_funnel, dashboards.daily_views_by_event,
    dashboards.event_counts, dashboards.revenue_by_organizer, discovery.nearby_events,
    dashboards.top_registrant_cities, dashboards.team_lists,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_pairs(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(dashboards.event_counts(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<event_id:string,payment_status:string>" in plan


def _windows(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Window [" in line]


def test_hot_groups_are_windowed_by_range_partition(spark, tmp_path):
    """Running counts and positions never window over a whole event or organizer."""
    from campusflow.operators.analytics import organizer_registrations
    from campusflow.operators.registrations import admit_registrations
    from campusflow.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    jobs = [
        admit_registrations(t.attempts, t.campus_events, t.registrations),
        organizer_registrations(t.registrations, t.users, t.user_profiles, t.campus_events),
    ]
    for df in jobs:
        lines = _windows(df)
        assert lines
        for line in lines:
            assert "__part" in line, line


def _checkpointed(monkeypatch):
    """Record the columns of every table that is sorted into ranges and checkpointed."""
    from campusflow.functions import ranking

    seen, ranged = [], ranking._ranged
    monkeypatch.setattr(ranking, "_ranged", lambda df, *more: seen.append(set(df.columns)) or ranged(df, *more))
    return seen


def test_no_description_or_screenshot_is_checkpointed(spark, sf0001, monkeypatch):
    from campusflow.plans import discovery, registrations

    seen = _checkpointed(monkeypatch)
    for job in (discovery.event_listing, discovery.event_search, registrations.review_payments):
        job(spark, sf0001)
    assert len(seen) == 3
    wide = {"description", "special_instructions", "screenshot_base64", "payment_screenshot", "__proof0"}
    assert not any(columns & wide or len(columns) > 14 for columns in seen), seen


def test_rosters_are_put_in_order_once(spark, sf0001, monkeypatch, tmp_path):
    from campusflow.plans.exports import export_rosters

    calls, kind = [], type(spark.range(1))
    ranged = kind.repartitionByRange
    monkeypatch.setattr(kind, "repartitionByRange", lambda df, *keys: calls.append(keys) or ranged(df, *keys))
    export_rosters(spark, sf0001, path=str(tmp_path / "rosters"))
    assert len(calls) == 1
