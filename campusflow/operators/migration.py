"""Moving conformed rows of the older generation into the current tables, keeping what is there.

The rules are those of moving one row after another, organizers first, then students, events
and registrations, each by id. Whether an earlier row already took an email or a place at an
event is the smallest row of each email or place, so nothing is replayed in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.legacy import ACCOUNT_SOURCES

# Rows with these outcomes are not moved.
REFUSED = ("invalid", "orphan")


def settle_accounts(conformed: DataFrame, users: DataFrame) -> DataFrame:
    """The fate of each older organizer and student: source, id, outcome, target_id.

    ``invalid`` without an email or a name, ``existing`` when a user or an older row before it
    has exactly that email, else ``inserted``. A row that was moved before and has changed its
    email since still stands for itself.
    """
    rows = conformed.filter(F.col("source").isin(*ACCOUNT_SOURCES)).select("source", "id", "account.email", "account.name")
    valid = F.col("email").isNotNull() & F.col("name").isNotNull()
    place = F.array_position(F.array(*map(F.lit, ACCOUNT_SOURCES)), F.col("source"))
    first = rows.filter(valid).groupBy("email").agg(F.min_by("id", F.struct(place, "id")).alias("first"))
    held = users.join(first, "email", "left_semi").groupBy("email").agg(F.min("id").alias("held"))
    moved = users.filter(F.col("auth_provider") == "local").select("id", F.col("id").alias("moved"))
    current = F.coalesce("held", "moved")
    return rows.join(first, "email", "left").join(held, "email", "left").join(moved, "id", "left").select(
        "source", "id",
        F.when(~valid, "invalid").when(current.isNotNull() | (F.col("id") != F.col("first")), "existing").otherwise("inserted").alias("outcome"),
        F.when(valid, F.coalesce(current, "first")).alias("target_id"))


def standing(accounts: DataFrame, source: str, name: str) -> DataFrame:
    """The account that stands for each older row of a source: ``name`` (its older id) and ``name``_account."""
    return accounts.filter((F.col("source") == source) & F.col("target_id").isNotNull()).select(
        F.col("id").alias(name), F.col("target_id").alias(f"{name}_account"))


def settle_events(conformed: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """The fate of each older event: ``existing``, ``invalid``, ``orphan`` (no organizer) or ``inserted``."""
    rows = conformed.filter("source = 'event'").select(
        "source", "id", "event.organizer_id",
        F.expr("event.name IS NULL OR event.college IS NULL OR event.city IS NULL OR event.event_date IS NULL").alias("incomplete"))
    known = events.select("id", F.lit(True).alias("known"))
    outcome = (F.when(F.col("known"), "existing").when(F.col("incomplete"), "invalid")
               .when(F.col("organizer_id_account").isNull(), "orphan").otherwise("inserted"))
    return rows.join(known, "id", "left").join(standing(accounts, "organizer", "organizer_id"), "organizer_id", "left").select(
        "source", "id", outcome.alias("outcome"), F.when(~outcome.isin(*REFUSED), F.col("id")).alias("target_id"))


def settle_registrations(conformed: DataFrame, accounts: DataFrame, moved_events: DataFrame, events: DataFrame, regs: DataFrame) -> DataFrame:
    """The fate of each older registration: ``orphan``, ``existing`` or ``inserted``.

    It is an orphan without its event (in the current table or moved just now) or without an
    account for its student. One registration of an account for an event stands for all others.
    """
    reachable = events.select(F.col("id").alias("event_id")).union(moved_events.filter("outcome = 'inserted'").select("id")).withColumn("found", F.lit(True))
    rows = (
        conformed.filter("source = 'registration'").select("source", "id", "registration.event_id", "registration.student_id")
        .join(standing(accounts, "student", "student_id"), "student_id", "left").join(reachable, "event_id", "left"))
    placed = rows.filter("found AND student_id_account IS NOT NULL").select("id", "event_id", F.col("student_id_account").alias("account"))
    first = placed.groupBy("event_id", "account").agg(F.min("id").alias("first"))
    held = regs.select("id", "event_id", F.col("student_id").alias("account")).join(first, ["event_id", "account"], "left_semi").groupBy(
        "event_id", "account").agg(F.min("id").alias("held"))
    targets = placed.join(first.join(held, ["event_id", "account"], "left"), ["event_id", "account"]).select("id", "held", "first")
    return rows.join(targets, "id", "left").select(
        "source", "id",
        F.when(F.col("first").isNull(), "orphan").when(F.col("held").isNotNull() | (F.col("first") != F.col("id")), "existing")
        .otherwise("inserted").alias("outcome"),
        F.coalesce("held", "first").alias("target_id"))


def moved_rows(conformed: DataFrame, fates: DataFrame) -> dict[str, DataFrame]:
    """The new rows of each current table: ids stay, references name the accounts that stand for older ones."""
    new = conformed.join(fates.filter("outcome = 'inserted'"), ["source", "id"], "left_semi")

    def table(kind: str, references: dict[str, str]) -> DataFrame:
        rows = new.filter(F.col(kind).isNotNull()).select(f"{kind}.*")
        columns = rows.columns
        for column, source in references.items():
            rows = rows.join(standing(fates, source, column), column, "left").withColumn(column, F.col(f"{column}_account"))
        return rows.select(columns)

    return {
        "users": table("account", {}), "user_profiles": table("profile", {}),
        "campus_events": table("event", {"organizer_id": "organizer"}),
        "registrations": table("registration", {"student_id": "student", "approved_by": "organizer"}),
    }
