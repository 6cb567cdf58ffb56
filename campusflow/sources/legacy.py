"""Conform rows of the older generation onto the current schema.

The older generation kept students and organizers in separate tables, money in whole rupees
and dates as text (``''`` when missing). Its export holds the rows of all four tables in one:
``source`` names the table, and only the struct of that name is filled. ``conform`` maps each
row in place, so the export is read once and nothing is shuffled: rupees become paise, text
dates become UTC instants, and columns that the current schema added get their defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import empty_to_null, present
from campusflow.sources.schemas import CAMPUS_EVENTS, REGISTRATIONS, USER_PROFILES, USERS

# Older tables whose rows are accounts, in the order in which they are moved.
ACCOUNT_SOURCES = ("organizer", "student")
# What a conformed row holds, beside where it came from.
CONFORMED = ("account", "profile", "event", "registration")


def text_time(c: str | Column, zone: str = "UTC") -> Column:
    """A text date or time in ``zone`` as a UTC instant; ``''`` and unreadable text give NULL."""
    return F.to_utc_timestamp(F.try_to_timestamp(empty_to_null(c)), zone)


def paise(rupees: str) -> Column:
    return F.coalesce(F.col(rupees), F.lit(0)).cast("bigint") * 100


def _layout(schema, values: dict[str, Column], extra: dict[str, Column] | None = None) -> Column:
    """A struct in a table's layout; columns without a value are NULL, ``extra`` ones come last."""
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return F.struct(*columns, *[c.alias(name) for name, c in (extra or {}).items()])


def full_name(first: str, last: str) -> Column:
    """The filled ones of two names with a blank between them; NULL when both are NULL."""
    both = F.concat_ws(" ", *[F.when(present(c), F.col(c)) for c in (first, last)])
    return F.when(F.col(first).isNotNull() | F.col(last).isNotNull(), both)


def _of(source: str, *columns: str) -> dict[str, Column]:
    return {c: F.col(f"{source}.{c}") for c in columns}


def _account(created: Column) -> Column:
    student = F.col("source") == "student"
    return _layout(USERS, {
        "id": F.col("id"), "email": F.when(student, F.col("student.email")).otherwise(F.col("organizer.email")),
        "name": F.when(student, full_name("student.first_name", "student.last_name")).otherwise(F.col("organizer.college_name")),
        "auth_provider": F.lit("local"), "role": F.col("source"), "created_at": created, "updated_at": created,
    }, _of("student", "first_name", "last_name"))


def _profile(created: Column) -> Column:
    college = F.col("organizer.college_name")
    shared = {c: F.coalesce(f"student.{c}", f"organizer.{c}") for c in ("phone", "city")}
    return _layout(USER_PROFILES, shared | _of("student", "github", "linkedin", "skills") | _of("organizer", "state", "upi_id") | {
        "user_id": F.col("id"), "college": F.coalesce("student.college", college), "organization": college,
        "verified": F.coalesce(F.col("organizer.verified") != 0, F.lit(False)), "created_at": created, "updated_at": created,
    })


def _event(created: Column, zone: str) -> Column:
    same = ("organizer_id", "name", "description", "college", "city", "state", "venue", "duration_hrs", "prize_pool", "prize_1st",
            "prize_2nd", "prize_3rd", "tracks", "contact_email", "contact_phone", "website_url", "upi_id", "devfolio_url")
    defaults = {"mode": "Offline", "max_registrations": 200, "min_team_size": 1, "max_team_size": 4, "status": "draft", "views": 0}
    times = {"event_date": "start_date", "end_date": "end_date", "registration_deadline": "registration_deadline"}
    fee = paise("event.registration_fee")
    return _layout(
        CAMPUS_EVENTS,
        _of("event", *same)
        | {c: F.coalesce(F.col(f"event.{c}"), F.lit(value)) for c, value in defaults.items()}
        | {c: text_time(f"event.{text}", zone) for c, text in times.items()}
        | {"id": F.col("id"), "event_type": F.coalesce("event.type", F.lit("Other")), "registration_fee": fee, "is_paid": fee > 0,
           "registration_status": F.lit("open"), "participation_type": F.lit("individual"), "current_registrations": F.lit(0),
           "is_visible": F.lit(True), "is_boosted": F.lit(False), "listing_paid": F.lit(False),
           "created_at": created, "updated_at": created})


def _registration(created: Column, zone: str) -> Column:
    same = ("event_id", "student_id", "team_name", "team_members", "utr_number", "payment_screenshot", "approved_by", "rejection_reason",
            "notes", "reg_college", "reg_city", "reg_phone", "reg_year", "reg_skills", "reg_note")
    return _layout(REGISTRATIONS, _of("registration", *same) | {
        "id": F.col("id"), "payment_status": F.coalesce("registration.payment_status", F.lit("pending")),
        "payment_amount": paise("registration.payment_amount"), "payment_time": text_time("registration.payment_time", zone),
        "approved_at": text_time("registration.approved_at", zone), "created_at": created, "updated_at": created,
    })


def conform(old_rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each older row on the current schema: source, id, account, profile, event and registration.

    A student or organizer fills ``account`` (with the first and last name that only the older
    generation kept apart) and ``profile``; an event or registration fills its own struct. The
    others are NULL. References still hold older ids.
    """
    created = text_time("created_at", zone)
    person = F.col("source").isin(*ACCOUNT_SOURCES)
    return old_rows.select(
        "source", "id",
        F.when(person, _account(created)).alias("account"),
        F.when(person, _profile(created)).alias("profile"),
        F.when(F.col("source") == "event", _event(created, zone)).alias("event"),
        F.when(F.col("source") == "registration", _registration(created, zone)).alias("registration"),
    )
