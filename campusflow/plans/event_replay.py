"""The job that brings events up to date from all event-admin requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import event_admin as EA
from campusflow.operators import event_replay as ER
from campusflow.operators.payments import approval_status
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables

KINDS = ("event_create", "event_patch", "event_delete", "event_approve", "event_reassign")


def replay_event_requests(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every event after all creations, edits, approvals, reassignments and deletions in order of time.

    Publishes campus_events, registrations and team_members without deleted events, and
    ``event_request_outcomes``: what became of each request. An event is told by its stored id, or by the
    request that created it; deleted ones are shown as they were just before.
    """
    t = Tables(spark, base, store)
    store, label = store or TableStore.new(spark), "replay_event_requests"
    requests = t.api_requests.filter(F.col("kind").isin(*KINDS))
    intake = store.stage("event_intake", EA.intake_events(requests, approval_status(t.settings)), label)
    made = intake.filter("outcome = 'created'").select(EA.stable_id("event", "request_id").alias("id"), "request_id")
    new = EA.new_event_rows(intake)
    paid = t.payments.select("event_id").unionByName(
        t.registrations.join(t.payments.select(F.col("registration_id").alias("id")), "id", "left_semi").select("event_id"))
    steps = ER.event_steps(requests, t.campus_events, new.join(made, "id"), t.users.filter("role = 'admin'"), paid.filter("event_id IS NOT NULL"))
    decided = store.stage("event_decisions", ER.decide_requests(steps), label)
    after = store.stage("events_after_requests", ER.events_after_requests(
        t.campus_events.unionByName(new, allowMissingColumns=True), requests, decided), label)

    gone = after.filter("deleted").select(F.col("id").alias("event_id"))
    lost = t.registrations.join(gone, "event_id", "left_semi").select(F.col("id").alias("registration_id"))
    reached = decided.filter("request_id IS NOT NULL").groupBy("request_id").agg(F.min("outcome").alias("outcome"))
    # A move of all events is settled event by event, so no event reports it.
    everything = F.coalesce((F.col("kind") == "event_reassign") & (F.col("body")["event_name"] == "*"), F.lit(False))
    outcomes = requests.select(F.col("id").alias("request_id"), "kind", everything.alias("everything")).join(
        reached.unionByName(intake.select("request_id", "outcome")), "request_id", "left").select(
        "request_id", "kind", F.when(F.col("everything"), "moved").otherwise(F.coalesce("outcome", F.lit("not_found"))).alias("outcome"))
    store.commit(label, {
        "campus_events": store.put("campus_events", after.filter("NOT deleted").drop("deleted"), label),
        "registrations": store.put("registrations", t.registrations.join(gone, "event_id", "left_anti"), label),
        "team_members": store.put("team_members", t.team_members.join(lost, "registration_id", "left_anti"), label),
        "event_request_outcomes": store.put("event_request_outcomes", outcomes, label),
    })
    origin = F.coalesce(F.concat(F.lit("request "), F.col("request_id")), F.col("id"))
    return after.join(made, "id", "left").select(origin.alias("origin"), "deleted", "organizer_id", "name", "event_type", "status")
