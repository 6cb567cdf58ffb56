"""The nightly run: every request log applied to the tables, and the pages that show the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.tables import stable_id
from campusflow.plans import admin, dashboards, discovery, payments, registrations
from campusflow.plans.event_replay import replay_event_requests
from campusflow.plans.settlement import event_standing
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables

# Each stage builds on the tables that the one before published.
STAGES = (
    admin.intake_accounts, admin.resolve_identities, admin.link_identities, admin.upsert_profiles, replay_event_requests,
    payments.price_boost_orders, registrations.admit_registrations, registrations.review_payments,
    payments.finalize_gateway_payments, admin.refresh_capacity, admin.apply_views, admin.hourly_maintenance,
)
PAGES = {"event_listing": discovery.event_listing, "organizer_dashboard": dashboards.organizer_dashboard}


def nightly_run(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Bring every table up to date from all request logs; returns where each remaining event stands.

    Accounts come first, then events, orders, registrations and payments, then counters and the sweep. The
    public listing and the organizers' dashboard are written from the final tables. An event is told by
    its stored id, or by the request that created it.
    """
    store = store or TableStore.new(spark)
    for stage in STAGES:
        stage(spark, base, store=store)
    store.commit("nightly_run", {name: store.put(name, page(spark, base, store), "nightly_run") for name, page in PAGES.items()})
    t = Tables(spark, base, store)
    made = t.api_requests.filter("kind = 'event_create'").select(
        stable_id("event", "id").alias("event_id"), F.concat(F.lit("request "), F.col("id")).alias("request"))
    shown = t.campus_events.select(
        F.col("id").alias("event_id"), "organizer_id", "status", "is_visible", "is_boosted", F.col("views").cast("bigint").alias("views"))
    return shown.join(event_standing(t.campus_events, t.registrations), "event_id").join(made, "event_id", "left").select(
        F.coalesce("request", "event_id").alias("origin"), "organizer_id", "status", "registration_status", "is_visible", "is_boosted",
        "views", "registrations", "confirmed")
