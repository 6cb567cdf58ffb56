"""Signup, event details and deletion as the older generation of the application decides them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.ranking import with_position
from campusflow.functions.text import present, strip
from campusflow.operators.analytics import registration_counts


def _first_missing(fields: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(~present(column), F.lit(name)) for name, column in fields.items()])


def intake_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate signups per role; the earliest complete one per role and free email creates the account.

    Students need a first and a last name, which are the parts of ``name`` around its
    first inner white space; organizers need a college name, given as ``organization``.
    An email is only taken by accounts of the same role. Besides the decision, rows carry
    what new accounts and profiles are made from.
    """
    b = F.col("body")
    whole = strip(b.getItem("name"))
    reqs = requests.filter(F.col("kind") == "signup").select(
        F.col("id").alias("request_id"), "ts",
        F.when(b.getItem("role") == "organizer", F.lit("organizer")).otherwise(F.lit("student")).alias("role"),
        F.regexp_extract(whole, r"^(?U)(\S+)", 1).alias("first_name"),
        strip(F.regexp_replace(whole, r"^(?U)\S+", "")).alias("last_name"),
        b.getItem("organization").alias("college_name"), whole.alias("full_name"),
        *[b.getItem(c).alias(c) for c in ("email", "college", "city", "phone")],
    )
    organizer = F.col("role") == "organizer"
    missing = F.when(organizer, _first_missing({c: c for c in ("college_name", "email", "city")})).otherwise(
        _first_missing({c: c for c in ("first_name", "last_name", "email", "college", "city")}))
    reqs = reqs.withColumn("missing", missing)
    by = ["role", "email"]
    first = reqs.filter("missing IS NULL").join(users.select(*by), by, "left_anti").groupBy(*by).agg(
        F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id")
    ).select("request_id", F.lit(True).alias("__first"))
    outcome = (
        F.when(F.col("missing").isNotNull(), F.lit("rejected"))
        .when(F.col("__first"), F.lit("created"))
        .otherwise(F.lit("email_taken"))
    )
    rows = reqs.join(first, "request_id", "left").withColumn("outcome", outcome)
    name = F.when(organizer, F.col("college_name")).otherwise(F.col("first_name"))
    return rows.select(
        "request_id", "role", "outcome", "missing", F.when(F.col("outcome") == "created", name).alias("name"),
        "ts", "email", F.when(organizer, F.col("college_name")).otherwise(F.col("full_name")).alias("account_name"),
        F.when(organizer, F.col("college_name")).otherwise(F.col("college")).alias("college"), "city", "phone",
        F.when(organizer, F.col("college_name")).alias("organization"),
    )


def event_details(events: DataFrame, users: DataFrame, profiles: DataFrame, regs: DataFrame) -> DataFrame:
    """Every event of a known organizer with the organizer's standing and live registration counts.

    ``position`` is the event's place in its organizer's own list, newest first.
    """
    known = events.select("id", "organizer_id", "name", "status", "created_at").join(
        users.select(F.col("id").alias("organizer_id"), F.col("name").alias("organizer_name")), "organizer_id"
    )
    payee = profiles.select(
        F.col("user_id").alias("organizer_id"), F.col("verified").alias("org_verified"), F.col("upi_id").alias("organizer_upi")
    )
    counts = ["reg_count", "confirmed_count", "pending_count"]
    live = registration_counts(regs).select(F.col("event_id").alias("id"), *counts)
    placed = with_position(known, [F.col("created_at").desc_nulls_last(), "id"], by=["organizer_id"])
    return placed.join(payee, "organizer_id", "left").join(live, "id", "left").select(
        "id", "organizer_id", "name", "status", "organizer_name",
        F.coalesce("org_verified", F.lit(False)).alias("org_verified"), "organizer_upi",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.col("position").cast("int").alias("position"),
    )


def delete_events(requests: DataFrame, events: DataFrame, regs: DataFrame) -> DataFrame:
    """Delete events by id and owner unless any registration names them; nothing else is removed."""
    reqs = requests.filter((F.col("kind") == "event_delete") & F.col("target_id").isNotNull()).select(
        F.col("id").alias("request_id"), "ts", "actor_id", F.col("target_id").alias("event_id")
    )
    owned = reqs.join(
        events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("actor_id")), ["event_id", "actor_id"]
    ).select("request_id", "event_id", "ts")
    first = owned.groupBy("event_id").agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("__first"))
    blocking = regs.select("event_id").join(first, "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("__regs")
    )
    judged = owned.select("request_id", "event_id").join(first, "event_id").join(blocking, "event_id", "left").select(
        "request_id", "__regs", (F.col("__first") == F.col("request_id")).alias("__is_first")
    )
    outcome = (
        F.when(F.col("__regs") > 0, F.lit("blocked"))
        .when(F.col("__is_first"), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
    )
    return reqs.join(judged, "request_id", "left").select(
        "request_id", "event_id", outcome.alias("outcome"),
        F.coalesce("__regs", F.lit(0)).cast("bigint").alias("registrations"),
    )
