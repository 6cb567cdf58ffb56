"""Older rows conformed and moved into the current tables."""

import datetime
import os

import pytest

from campusflow.plans import admin, registrations
from campusflow.plans.migration import MIGRATE_LEGACY_TABLES_SQL, conform_legacy_tables, migrate_legacy_tables
from campusflow.sources.legacy import conform
from campusflow.sources.schemas import SIDE_SCHEMAS
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables
from compare import assert_same, duck
from conftest import data_root

OLD = SIDE_SCHEMAS["old_rows"]


def old_row(source, id, created="2024-05-09", **values):
    """A made-up row of the older export."""
    filled = {f.name: values.get(f.name) for f in OLD[source].dataType.fields}
    return {"id": id, "source": source, "created_at": created, source: filled}


def old_rows(spark, rows):
    names = OLD.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], OLD)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fates_equal_sql(spark, name, tmp_path):
    folder = os.path.join(data_root(), name)
    store = TableStore(spark, str(tmp_path))
    first = migrate_legacy_tables(spark, folder, store)
    assert assert_same(first, duck(folder), MIGRATE_LEGACY_TABLES_SQL) == Tables(spark, folder).old_rows.count()


def test_moving_again_inserts_nothing_and_other_jobs_build_on_it(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    before = Tables(spark, odd)
    fates = migrate_legacy_tables(spark, odd, store)
    inserted = {r["source"]: r["count"] for r in fates.filter("outcome = 'inserted'").groupBy("source").count().collect()}
    after = Tables(spark, odd, store)
    grown = {table: after[table].count() - before[table].count() for table in ("users", "user_profiles", "campus_events", "registrations")}
    people = inserted["organizer"] + inserted["student"]
    assert grown == {"users": people, "user_profiles": people, "campus_events": inserted["event"], "registrations": inserted["registration"]}
    kept = after.users.select(before.users.columns).join(before.users.select("id"), "id", "left_semi").select(before.users.columns)
    assert kept.exceptAll(before.users).isEmpty() and before.users.exceptAll(kept).isEmpty()
    refused = store.read("old_rows_refused")
    assert refused.count() == fates.filter("outcome in ('invalid', 'orphan')").count() > 0
    # New rows refer to accounts and events that exist.
    new = after.registrations.join(before.registrations, "id", "left_anti")
    assert new.join(after.users.selectExpr("id as student_id"), "student_id", "left_anti").isEmpty()
    assert new.join(after.campus_events.selectExpr("id as event_id"), "event_id", "left_anti").isEmpty()

    again = migrate_legacy_tables(spark, odd, store)
    assert again.filter("outcome = 'inserted'").isEmpty()
    assert again.select("source", "id", "target_id").exceptAll(fates.select("source", "id", "target_id")).isEmpty()
    assert Tables(spark, odd, store).users.count() == after.users.count()
    for job in (admin.merge_accounts, admin.upsert_profiles, admin.resolve_identities, admin.intake_events, registrations.admit_registrations):
        job(spark, odd, store=store).collect()
    assert Tables(spark, odd, store).users.filter("first_name IS NOT NULL").count() > 0


def test_conform_keeps_all_four_kinds(spark):
    got = {r["id"]: r for r in conform(old_rows(spark, [
        old_row("student", "s1", "2024-05-09 18:05:32", first_name="Asha", last_name="", email="a@x"),
        old_row("student", "s2", first_name="Ravi", last_name="Rao", email="r@x", skills="go"),
        old_row("student", "s3", email="n@x"),
        old_row("organizer", "o1", college_name="North College", email="o@x", verified=1, upi_id="north@upi"),
        old_row("event", "e1", organizer_id="o1", name="Fest", type="technical", start_date="2024-05-09T18:05", end_date="", registration_fee=49),
        old_row("event", "e2", organizer_id="o1", name="Later", start_date="to be announced"),
        old_row("registration", "r1", event_id="e1", student_id="s1", payment_amount=49, payment_time="2024-05-09T18:05:32.640498"),
    ])).collect()}
    assert [got[i]["account"]["name"] for i in ("s1", "s2", "s3", "o1")] == ["Asha", "Ravi Rao", None, "North College"]
    assert (got["s2"]["account"]["first_name"], got["s2"]["account"]["last_name"]) == ("Ravi", "Rao")
    assert got["s1"]["account"]["created_at"] == datetime.datetime(2024, 5, 9, 18, 5, 32)
    assert got["o1"]["profile"]["verified"] and got["o1"]["profile"]["upi_id"] == "north@upi"
    event = got["e1"]["event"]
    assert (event["event_date"], event["end_date"]) == (datetime.datetime(2024, 5, 9, 18, 5), None)
    assert (event["registration_fee"], event["is_paid"], event["mode"]) == (4900, True, "Offline")
    assert got["e2"]["event"]["event_date"] is None and not got["e2"]["event"]["is_paid"]
    assert got["r1"]["registration"]["payment_amount"] == 4900
    assert got["r1"]["registration"]["payment_time"].microsecond == 640498
    filled = {i: [k for k in ("account", "profile", "event", "registration") if row[k] is not None] for i, row in got.items()}
    assert filled["s1"] == filled["o1"] == ["account", "profile"] and filled["e1"] == ["event"] and filled["r1"] == ["registration"]


def test_conform_reads_the_export_once_without_a_shuffle(spark, odd):
    plan = conform_legacy_tables(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "Exchange" not in plan


def test_one_person_in_both_older_tables_is_one_account(spark, tmp_path):
    from campusflow.operators import migration as M

    rows = conform(old_rows(spark, [
        old_row("student", "s1", first_name="A", email="both@x"), old_row("organizer", "o9", college_name="C", email="both@x"),
        old_row("student", "s2", first_name="B", email="Both@x"), old_row("student", "s3", first_name="D"),
        old_row("student", "s4", first_name="E", email="held@x"),
    ]))
    users = spark.createDataFrame([("u1", "held@x", "local")], "id string, email string, auth_provider string")
    got = {r["id"]: (r["outcome"], r["target_id"]) for r in M.settle_accounts(rows, users).collect()}
    assert got == {"o9": ("inserted", "o9"), "s1": ("existing", "o9"), "s2": ("inserted", "s2"), "s3": ("invalid", None), "s4": ("existing", "u1")}
