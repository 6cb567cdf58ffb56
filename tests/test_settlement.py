"""Jobs that build on one another's tables lose no row and give no effect twice."""

import os

import pytest

from campusflow.plans import dashboards, registrations
from campusflow.plans.settlement import SETTLE_REGISTRATIONS_SQL, LostRows, settle_registrations
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables
from compare import assert_same, duck
from conftest import data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_settlement_equals_sql_and_keeps_every_row(spark, name, tmp_path):
    folder = os.path.join(data_root(), name)
    store = TableStore(spark, str(tmp_path))
    standing = settle_registrations(spark, folder, store)
    assert_same(standing, duck(folder), SETTLE_REGISTRATIONS_SQL)
    after, before = Tables(spark, folder, store), Tables(spark, folder)
    decided = registrations.admit_registrations(spark, folder)
    accepted = decided.filter("outcome = 'accepted'")
    assert after.registrations.count() == before.registrations.count() + accepted.count()
    assert accepted.join(after.registrations, ["event_id", "student_id"], "left_anti").isEmpty()
    counted = standing.join(after.campus_events.selectExpr("id as event_id", "current_registrations"), "event_id")
    assert counted.filter("registrations != current_registrations").isEmpty()
    # Dashboards over the same store show the settled tables.
    shown = dashboards.event_counts(spark, folder, store).groupBy().sum("reg_count").first()[0]
    assert shown == standing.groupBy().sum("registrations").first()[0]

    again = {r["event_id"]: r for r in settle_registrations(spark, folder, store).collect()}
    assert {i: r["registrations"] for i, r in again.items()} == {r["event_id"]: r["registrations"] for r in standing.collect()}


def test_jobs_without_a_store_do_not_meet(spark, sf0001):
    assert TableStore.new(spark).root != TableStore.new(spark).root


def test_lost_rows_are_noticed(spark, sf0001, tmp_path, monkeypatch):
    from campusflow.plans import settlement

    def careless(spark, base, store):
        store.write("registrations", Tables(spark, base, store).registrations.limit(5), "careless")

    monkeypatch.setattr(settlement, "review_payments", careless)
    with pytest.raises(LostRows):
        settle_registrations(spark, sf0001, TableStore(spark, str(tmp_path)))
