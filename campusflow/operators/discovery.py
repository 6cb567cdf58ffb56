"""Event discovery: the public listing and search, the older listing, and top-k views.

There are three notions of a listed event, kept apart on purpose:

* ``listed`` (current): visible, and status neither ``draft`` nor ``cancelled``;
* ``legacy_listed``: status not ``draft`` and a known organizer, whatever else;
* ``open_events``: status exactly ``live`` or ``upcoming``, whatever the visibility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.ranking import with_position
from campusflow.functions.text import PRIORITY_COLLEGES, college_tier, like_contains, or_fallback, strip
from campusflow.operators.analytics import registration_counts

OPEN_STATUSES = ("live", "upcoming")


def listed(events: DataFrame) -> DataFrame:
    status_ok = ~F.coalesce(F.col("status").isin("draft", "cancelled"), F.lit(False))
    return events.filter(F.coalesce(F.col("is_visible"), F.lit(False)) & status_ok)


def open_events(events: DataFrame) -> DataFrame:
    return events.filter(F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False)))


def with_organizer(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``organizer_name``, ``'Organizer'`` when unknown or empty, and ``reg_count``."""
    names = users.select(F.col("id").alias("organizer_id"), F.col("name").alias("__org_name"))
    return (
        events.join(names, "organizer_id", "left")
        .withColumn("organizer_name", or_fallback("__org_name", F.lit("Organizer")))
        .withColumn("reg_count", F.col("current_registrations"))
        .drop("__org_name")
    )


def discover_events(
    events: DataFrame,
    college: str | None = None,
    city: str | None = None,
    types: Sequence[str] | None = None,
    fee: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Listed events with the optional search filters ANDed; empty filters are ignored."""
    out = listed(events)
    if college:
        out = out.filter(like_contains("college", college))
    if city:
        out = out.filter(like_contains("city", city))
    if types:
        out = out.filter(F.coalesce(F.col("event_type").isin(*types), F.lit(False)))
    if fee == "free":
        out = out.filter(~F.coalesce(F.col("is_paid"), F.lit(True)))
    elif fee == "paid":
        out = out.filter(F.coalesce(F.col("is_paid"), F.lit(False)))
    if search:
        out = out.filter(
            like_contains("name", search) | like_contains("college", search) | like_contains("city", search)
        )
    return out


def sort_order(sort: str | None) -> list[Column]:
    """Date part of the listing order: newest, oldest, modified, or by event date."""
    if sort == "newest":
        return [F.col("created_at").desc_nulls_last()]
    if sort == "oldest":
        return [F.col("created_at").asc_nulls_last()]
    if sort == "modified":
        return [F.col("updated_at").desc_nulls_last()]
    return [F.col("event_date").asc_nulls_last()]


def rank_events(
    events: DataFrame, sort: str | None = None, priority: Sequence[str] = PRIORITY_COLLEGES
) -> DataFrame:
    """Add ``tier`` and ``position``: college tier, then boosted first, then the date order.

    All columns are sorted along, so callers should bring only those that they show.
    """
    tiered = events.withColumn("tier", college_tier("college", priority))
    order = [
        F.col("tier").asc(),
        F.coalesce(F.col("is_boosted"), F.lit(False)).desc(),
        *sort_order(sort),
        F.col("id").asc(),
    ]
    return with_position(tiered, order)


def event_listing(events: DataFrame, users: DataFrame) -> DataFrame:
    shown = with_organizer(listed(events), users).select(
        "id", "name", "college", "city", "event_type", "is_boosted", "event_date", "organizer_name", "reg_count")
    return rank_events(shown).select(
        "id", "name", "college", "city", "event_type", "is_boosted", "event_date",
        "organizer_name", "reg_count", "tier", "position",
    )


def event_search(
    events: DataFrame,
    users: DataFrame,
    college: str | None = None,
    city: str | None = None,
    types: Sequence[str] | None = None,
    fee: str | None = None,
    search: str | None = None,
    sort: str | None = "newest",
) -> DataFrame:
    found = discover_events(events, college, city, types, fee, search)
    shown = with_organizer(found, users).select(
        "id", "name", "college", "city", "event_type", "is_paid", "organizer_name",
        "is_boosted", "event_date", "created_at", "updated_at")
    return rank_events(shown, sort=sort).select(
        "id", "name", "college", "city", "event_type", "is_paid", "created_at",
        "organizer_name", "tier", "position",
    )


def legacy_listed(events: DataFrame, users: DataFrame) -> DataFrame:
    """Older-generation listing rows: non-draft events of known organizers, with the name."""
    names = users.select(F.col("id").alias("organizer_id"), F.col("name").alias("organizer_name"))
    not_draft = ~F.coalesce(F.col("status") == "draft", F.lit(False))
    return events.filter(not_draft).join(names, "organizer_id", "inner")


def legacy_event_listing(events: DataFrame, users: DataFrame, regs: DataFrame) -> DataFrame:
    """Every non-draft event, newest first, with live registration counts."""
    counts = registration_counts(regs).withColumnRenamed("event_id", "id")
    rows = legacy_listed(events, users).join(counts, "id", "left").fillna(
        0, subset=["reg_count", "confirmed_count", "pending_count"]
    )
    rows = rows.select(
        "id", "name", "status", "created_at", "organizer_name", "reg_count",
        "confirmed_count", "pending_count",
    )
    return with_position(rows, [F.col("created_at").desc_nulls_last(), "id"])


def legacy_event_search(
    events: DataFrame,
    users: DataFrame,
    city: str | None = None,
    college: str | None = None,
    event_type: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Older-generation search: substring filters, ``All`` disables the type filter."""
    out = legacy_listed(events, users)
    if city:
        out = out.filter(like_contains("city", city, legacy=True))
    if college:
        out = out.filter(like_contains("college", college, legacy=True))
    if event_type and event_type != "All":
        out = out.filter(like_contains("event_type", event_type, legacy=True))
    if search:
        out = out.filter(
            like_contains("name", search, legacy=True)
            | like_contains("college", search, legacy=True)
            | like_contains("city", search, legacy=True)
        )
    rows = out.select("id", "name", "event_type", "city", "created_at")
    return with_position(rows, [F.col("created_at").desc_nulls_last(), "id"])


def _first_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    # The top k are taken per partition before one small final sort, then numbered.
    return with_position(df.orderBy(*order).limit(k), order, partitions=1)


def latest_open_events(events: DataFrame, regs: DataFrame, k: int = 50) -> DataFrame:
    """The k newest live or upcoming events with their registration count in any status."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    cols = [
        "id", "name", "event_type", "college", "city", "event_date", "end_date",
        "registration_fee", "prize_pool", "min_team_size", "max_team_size", "status", "upi_id",
        "created_at",
    ]
    top = _first_k(open_events(events).select(*cols), order, k)
    counts = regs.groupBy("event_id").agg(F.count(F.lit(1)).alias("reg_count"))
    return (
        top.join(counts.withColumnRenamed("event_id", "id"), "id", "left")
        .withColumn("reg_count", F.coalesce("reg_count", F.lit(0)).cast("bigint"))
        .select(*[c for c in cols if c != "created_at"], "reg_count", "position")
    )


def recommended_events(events: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """The first k rows of the unfiltered older-generation listing."""
    rows = legacy_listed(events, users).select("id", "name", "created_at")
    return _first_k(rows, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)


def open_events_by_city(events: DataFrame) -> DataFrame:
    """Live or upcoming events per exact city value, largest first."""
    counts = open_events(events).groupBy("city").agg(F.count(F.lit(1)).alias("event_count"))
    return with_position(counts, [F.col("event_count").desc(), F.col("city").asc_nulls_first()])


def distinct_colleges(events: DataFrame) -> DataFrame:
    """Distinct non-empty colleges of listed events, in code-point order."""
    colleges = listed(events).select("college").filter(
        F.col("college").isNotNull() & (F.col("college") != "")
    ).distinct()
    return with_position(colleges, [F.col("college").asc()])


def nearby_events(users: DataFrame, profiles: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Per student, the top k listed events in their profile city, boosted first.

    Cities match after trimming and lower-casing. The top k per city are chosen
    before the join, so the join emits at most k rows per student.
    """
    def norm(c: str) -> Column:
        return F.lower(strip(c))

    ev = listed(events).select(
        F.col("id").alias("event_id"), norm("city").alias("city_key"), "is_boosted", "event_date"
    )
    per_city = Window.partitionBy("city_key").orderBy(
        F.coalesce(F.col("is_boosted"), F.lit(False)).desc(),
        F.col("event_date").asc_nulls_last(),
        F.col("event_id").asc(),
    )
    top = ev.withColumn("rank", F.row_number().over(per_city)).filter(F.col("rank") <= k)
    students = (
        users.filter(F.col("role") == "student")
        .select(F.col("id").alias("student_id"))
        .join(profiles.select(F.col("user_id").alias("student_id"), "city"), "student_id", "inner")
        .filter(F.col("city").isNotNull() & (strip("city") != ""))
        .select("student_id", norm("city").alias("city_key"))
    )
    return students.join(top, "city_key", "inner").select(
        "student_id", "event_id", F.col("rank").cast("int").alias("rank")
    )
