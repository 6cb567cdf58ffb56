"""The nightly run keeps what every stage did."""

from pyspark.sql import functions as F

from campusflow.plans.nightly import nightly_run
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


def test_nightly_run_adds_up(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    standing = nightly_run(spark, sf0001, store)
    before, after = Tables(spark, sf0001), Tables(spark, sf0001, store)
    rows = standing.collect()
    assert len(rows) == after.campus_events.count() == len({r["origin"] for r in rows})
    assert any(r["origin"].startswith("request ") for r in rows)
    # Only deleted events take registrations along.
    assert sum(r["registrations"] for r in rows) == after.registrations.count()
    lost = before.registrations.join(after.registrations, "id", "left_anti")
    assert lost.join(after.campus_events.select(F.col("id").alias("event_id")), "event_id", "left_semi").isEmpty()
    assert after.registrations.count() == after.registrations.select("id").distinct().count()
    counted = after.registrations.groupBy("event_id").count()
    assert after.campus_events.join(counted, F.col("id") == F.col("event_id"), "left").filter("current_registrations != coalesce(count, 0)").isEmpty()
    # Accounts of signups and logins are both there, with a profile each.
    new = after.users.join(before.users, "id", "left_anti")
    assert {r["auth_provider"] for r in new.select("auth_provider").distinct().collect()} == {"local", "google"}
    assert new.join(after.user_profiles, F.col("id") == F.col("user_id"), "left_anti").isEmpty()
    assert before.users.join(after.users, "id", "left_anti").isEmpty()
    paid = after.payments.filter("status = 'completed' AND type = 'registration' AND completed_at IS NOT NULL")
    assert paid.count() > 0
    assert store.read("event_listing").count() > 0 and store.read("organizer_dashboard").count() > 0
