"""Counts, dashboards and joined views over registrations, events and accounts.

Every per-organizer or per-student figure is computed for all of them at once. Facts
are aggregated per event before they meet the event table, so a popular event never
multiplies another table's rows, and each aggregate runs a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.ranking import with_position
from campusflow.functions.text import or_fallback, present, slug

CONFIRMED = ("confirmed", "free_confirmed")


def _is(c: str, *values: str) -> Column:
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def _zero(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0, subset=cols)


def registration_counts(regs: DataFrame, legacy_confirmed: bool = True) -> DataFrame:
    """Per event id: registrations in any status, confirmed and awaiting review.

    ``confirmed_count`` is status ``confirmed`` only when ``legacy_confirmed``, else
    ``confirmed`` or ``free_confirmed``.
    """
    confirmed = ("confirmed",) if legacy_confirmed else CONFIRMED
    return regs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("reg_count"),
        F.count_if(_is("payment_status", *confirmed)).alias("confirmed_count"),
        F.count_if(_is("payment_status", "payment_submitted")).alias("pending_count"),
    )


def event_counts(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Per event: all registrations, confirmed ones and ones awaiting payment review."""
    counts = registration_counts(regs)
    out = events.select(F.col("id").alias("event_id")).join(counts, "event_id", "left")
    return _zero(out, ["reg_count", "confirmed_count", "pending_count"])


def organizer_kpis(
    users: DataFrame, events: DataFrame, regs: DataFrame, legacy: bool = False
) -> DataFrame:
    """Per organizer account: events, registrations, summed views, confirmed registrations.

    The current rules count ``confirmed`` and ``free_confirmed``; ``legacy`` counts
    ``confirmed`` only and adds ``pending_registrations``. Drafts count, views are
    summed once per event, and organizers without events get zeros.
    """
    per_event = registration_counts(regs, legacy_confirmed=legacy)
    ev = events.select(F.col("id").alias("event_id"), "organizer_id", "views").join(
        per_event, "event_id", "left"
    )
    per_org = ev.groupBy("organizer_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(F.sum("reg_count"), F.lit(0)).alias("total_registrations"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum("confirmed_count"), F.lit(0)).alias("confirmed_registrations"),
        F.coalesce(F.sum("pending_count"), F.lit(0)).alias("pending_registrations"),
    )
    organizers = users.filter(_is("role", "organizer")).select(F.col("id").alias("organizer_id"))
    cols = ["total_events", "total_registrations", "total_views", "confirmed_registrations"]
    if legacy:
        cols.append("pending_registrations")
    out = organizers.join(per_org, "organizer_id", "left").select("organizer_id", *cols)
    return _zero(out, cols)


def student_summary(users: DataFrame, regs: DataFrame, events: DataFrame) -> DataFrame:
    """Per student account: joined, confirmed (paid or free), awaiting and unpaid."""
    known = regs.join(events.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    per_student = known.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(_is("payment_status", *CONFIRMED)).alias("confirmed"),
        F.count_if(_is("payment_status", "payment_submitted")).alias("awaiting"),
        F.count_if(_is("payment_status", "pending_payment")).alias("unpaid"),
    )
    students = users.filter(_is("role", "student")).select(F.col("id").alias("student_id"))
    cols = ["joined", "confirmed", "awaiting", "unpaid"]
    return _zero(students.join(per_student, "student_id", "left"), cols)


def member_lists(members: DataFrame, with_college: bool) -> DataFrame:
    """Per registration id: member count and members as display text in creation order.

    Each member is ``name (email)``, or ``name (email, college)`` when ``with_college``
    and the college is neither NULL nor ``''``; members are joined by ``'; '``.
    """
    if with_college:
        label = F.when(
            present("college"),
            F.format_string("%s (%s, %s)", "name", "email", "college"),
        ).otherwise(F.format_string("%s (%s)", "name", "email"))
    else:
        label = F.format_string("%s (%s)", "name", "email")
    ordered = F.sort_array(F.collect_list(F.struct("created_at", "id", label.alias("label"))))
    return members.groupBy("registration_id").agg(
        F.count(F.lit(1)).cast("int").alias("member_count"),
        F.array_join(F.transform(ordered, lambda m: m["label"]), "; ").alias("team_members"),
    )


def team_lists(regs: DataFrame, members: DataFrame) -> DataFrame:
    """Per registration: member count and ``'; '``-joined members with college ('' if none)."""
    lists = member_lists(members, with_college=True)
    out = regs.select(F.col("id").alias("registration_id")).join(lists, "registration_id", "left")
    return out.select(
        "registration_id",
        F.coalesce("member_count", F.lit(0)).cast("int").alias("member_count"),
        F.coalesce("team_members", F.lit("")).alias("team_members_list"),
    )


def event_roster(regs: DataFrame, users: DataFrame, members: DataFrame) -> DataFrame:
    """Every registration of a known student with form values as stored and its team."""
    students = users.select(
        F.col("id").alias("student_id"),
        F.col("name").alias("student_name"),
        F.col("email").alias("student_email"),
    )
    lists = member_lists(members, with_college=False).select(
        F.col("registration_id"), "team_members"
    )
    return (
        regs.join(students, "student_id", "inner")
        .select(
            "event_id", F.col("id").alias("registration_id"), "student_name", "student_email",
            "reg_phone", "reg_college", "reg_year", "payment_status", "created_at",
        )
        .join(lists, "registration_id", "left")
        .select(
            "event_id", "registration_id", "student_name", "student_email", "reg_phone",
            "reg_college", "reg_year", "team_members", "payment_status", "created_at",
        )
    )


def roster_rows(
    events: DataFrame, regs: DataFrame, users: DataFrame, members: DataFrame
) -> DataFrame:
    """The nine-column export roster of every event, with its slug and newest-first position."""
    students = users.select(
        F.col("id").alias("student_id"),
        F.col("name").alias("student_name"),
        F.col("email").alias("student_email"),
    )
    ev = events.select(F.col("id").alias("event_id"), slug("name").alias("slug"))
    lists = member_lists(members, with_college=True).select("registration_id", "team_members")
    rows = (
        regs.join(students, "student_id", "inner")
        .join(ev, "event_id", "inner")
        .select(
            "event_id", "slug", F.col("id").alias("registration_id"), "student_name",
            "student_email", F.col("reg_phone").alias("phone"),
            F.col("reg_college").alias("college"), F.col("reg_year").alias("year"),
            "payment_status", F.col("created_at").alias("registration_date"),
        )
        .join(lists, "registration_id", "left")
        .withColumn("team_members_list", F.coalesce("team_members", F.lit("")))
        .drop("team_members")
    )
    positioned = with_position(
        rows, [F.col("registration_date").desc_nulls_last(), "registration_id"], by=["event_id"]
    )
    return positioned.select(
        "event_id", "slug", "position", "registration_id", "student_name", "student_email",
        "phone", "college", "year", "team_members_list", "payment_status", "registration_date",
    )


def user_directory(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every account with its profile and payout fields; NULLs where it has no profile."""
    fields = [
        "phone", "college", "city", "year", "gender", "organization", "contact_email", "upi_id",
        "verified", "bank_account_holder", "bank_name", "bank_account_number", "bank_ifsc",
    ]
    prof = profiles.select(F.col("user_id").alias("id"), F.lit(True).alias("has_profile"), *fields)
    return users.select("id", "email", "name", "role").join(prof, "id", "left").select(
        "id", "email", "name", "role",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"), *fields,
    )


def event_details(events: DataFrame, users: DataFrame) -> DataFrame:
    """Every event of a known organizer with that organizer's name and email."""
    org = users.select(
        F.col("id").alias("organizer_id"),
        F.col("name").alias("organizer_name"),
        F.col("email").alias("organizer_email"),
    )
    return events.join(org, "organizer_id", "inner").select(
        "id", "name", "event_type", "college", "city", "event_date", "status",
        "registration_fee", "views", "organizer_id", "organizer_name", "organizer_email",
    )


def organizer_events(events: DataFrame) -> DataFrame:
    """Each organizer's events in any status, newest first, with the stored count of registrations."""
    ev = events.select(
        "organizer_id", F.col("id").alias("event_id"), "name", "status", "created_at",
        F.col("current_registrations").alias("reg_count"),
    )
    return with_position(ev, [F.col("created_at").desc_nulls_last(), "event_id"], by=["organizer_id"])


# Display label of each payment status on the student's history.
STATUS_LABELS = {
    "confirmed": "Confirmed",
    "free_confirmed": "Free Event",
    "pending_payment": "Payment Pending",
    "payment_submitted": "Awaiting Approval",
    "rejected": "Rejected",
}


def status_label(c: str) -> Column:
    label = F.col(c)
    for status, text in STATUS_LABELS.items():
        label = F.when(F.col(c) == status, F.lit(text)).otherwise(label)
    return label


def student_history(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Each student's registrations with event details, day, month and label, newest first."""
    ev = events.select(
        F.col("id").alias("event_id"), F.col("name").alias("event_name"), "event_type",
        "college", "city", "event_date", "end_date", "prize_pool", "mode", "registration_fee",
    )
    rows = regs.select(
        "student_id", F.col("id").alias("registration_id"), "event_id", "team_name",
        "payment_status", "created_at",
    ).join(ev, "event_id", "inner")
    rows = rows.select(
        "student_id", "registration_id", "event_id", "event_name", "event_type", "college",
        "city", "event_date", "end_date", "prize_pool", "mode", "registration_fee", "team_name",
        "payment_status", F.dayofmonth("event_date").alias("day"),
        F.date_format("event_date", "MMM").alias("month"),
        status_label("payment_status").alias("status_label"), "created_at",
    )
    out = with_position(
        rows, [F.col("created_at").desc_nulls_last(), "registration_id"], by=["student_id"]
    )
    return out.drop("created_at")


def certificates(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Confirmed or free-confirmed registrations with event name, college and date text."""
    ev = events.select(
        F.col("id").alias("event_id"), F.col("name").alias("event_name"), "college", "event_date"
    )
    return (
        regs.filter(_is("payment_status", *CONFIRMED))
        .join(ev, "event_id", "inner")
        .select(
            "student_id", F.col("id").alias("registration_id"), "event_name", "college",
            F.coalesce(F.date_format("event_date", "yyyy-MM-dd"), F.lit("TBD")).alias("date_text"),
        )
    )


def outstanding_payments(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Registrations that still owe: pay when pending, retry when rejected, at today's fee."""
    ev = events.select(F.col("id").alias("event_id"), F.col("registration_fee").alias("amount"))
    return (
        regs.filter(_is("payment_status", "pending_payment", "rejected"))
        .join(ev, "event_id", "inner")
        .select(
            "student_id", F.col("id").alias("registration_id"), "event_id",
            F.when(F.col("payment_status") == "pending_payment", F.lit("pay"))
            .otherwise(F.lit("retry")).alias("action"),
            "amount",
        )
    )


def organizer_registrations(
    regs: DataFrame, users: DataFrame, profiles: DataFrame, events: DataFrame,
    event_id: str | None = None, status: str | None = None, registration_id: str | None = None,
) -> DataFrame:
    """Registrations with student and event, form values falling back to the profile.

    The optional filters keep one event, one payment status or one registration.
    """
    if event_id:
        regs = regs.filter(F.col("event_id") == event_id)
    if status:
        regs = regs.filter(F.col("payment_status") == status)
    if registration_id:
        regs = regs.filter(F.col("id") == registration_id)
    students = users.select(
        F.col("id").alias("student_id"),
        F.col("name").alias("student_name"),
        F.col("email").alias("student_email"),
    )
    prof = profiles.select(
        F.col("user_id").alias("student_id"),
        F.col("college").alias("p_college"),
        F.col("city").alias("p_city"),
        F.col("phone").alias("p_phone"),
    )
    ev = events.select(F.col("id").alias("event_id"), "organizer_id", F.col("name").alias("event_name"))
    rows = (
        regs.join(students, "student_id", "inner")
        .join(ev, "event_id", "inner")
        .join(prof, "student_id", "left")
        .select(
            "organizer_id", F.col("id").alias("registration_id"), "event_id", "event_name",
            "student_id", "student_name", "student_email", "payment_status",
            or_fallback("reg_college", F.col("p_college")).alias("display_college"),
            or_fallback("reg_city", F.col("p_city")).alias("display_city"),
            or_fallback("reg_phone", F.col("p_phone")).alias("display_phone"),
            "created_at",
        )
    )
    return with_position(
        rows, [F.col("created_at").desc_nulls_last(), "registration_id"], by=["organizer_id"]
    )


def top_registrant_cities(
    regs: DataFrame, events: DataFrame, profiles: DataFrame, k: int = 8
) -> DataFrame:
    """Per organizer, the k profile cities with most registrations of their events."""
    ev = events.select(F.col("id").alias("event_id"), "organizer_id")
    city = profiles.filter(F.col("city").isNotNull()).select(
        F.col("user_id").alias("student_id"), "city"
    )
    counts = (
        regs.select("event_id", "student_id")
        .join(ev, "event_id", "inner")
        .join(city, "student_id", "inner")
        .groupBy("organizer_id", "city")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    w = Window.partitionBy("organizer_id").orderBy(F.desc("registrations"), F.asc("city"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def apply_views(events: DataFrame, view_log: DataFrame) -> DataFrame:
    """Stored views plus the distinct logged view ids naming each event."""
    logged = view_log.select("event_id", "id").distinct().groupBy("event_id").agg(
        F.count(F.lit(1)).alias("logged")
    )
    return (
        events.select(F.col("id").alias("event_id"), "views")
        .join(logged, "event_id", "left")
        .select("event_id", (F.col("views") + F.coalesce("logged", F.lit(0))).cast("bigint").alias("views"))
    )


def overbooked_events(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Events with a capacity whose registrations exceed it, and by how much."""
    counts = regs.groupBy("event_id").agg(F.count(F.lit(1)).alias("registrations"))
    return (
        events.filter(F.col("max_registrations") > 0)
        .select(F.col("id").alias("event_id"), F.col("max_registrations").alias("capacity"))
        .join(counts, "event_id", "inner")
        .filter(F.col("registrations") > F.col("capacity"))
        .withColumn("excess", (F.col("registrations") - F.col("capacity")).cast("bigint"))
    )


def _distinct_count(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    # Distinct pairs first: the shuffle is keyed on the pair, so a hot key spreads out.
    return df.select(key, value).filter(F.col(value).isNotNull()).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias(name)
    )


def registration_funnel(
    events: DataFrame, view_log: DataFrame, attempts: DataFrame, regs: DataFrame
) -> DataFrame:
    """Per event: views, attempts, attempting students, registrations, confirmed."""
    views = _distinct_count(view_log, "event_id", "id", "views")
    per_student = (
        attempts.select("id", "event_id", "student_id").dropDuplicates(["id"])
        .groupBy("event_id", "student_id").agg(F.count(F.lit(1)).alias("n"))
    )
    tries = per_student.groupBy("event_id").agg(
        F.sum("n").cast("bigint").alias("attempts"), F.count("student_id").alias("attempting_students")
    )
    counts = regs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(_is("payment_status", *CONFIRMED)).alias("confirmed"),
    )
    out = events.select(F.col("id").alias("event_id"))
    for part in (views, tries, counts):
        out = out.join(part, "event_id", "left")
    cols = ["views", "attempts", "attempting_students", "registrations", "confirmed"]
    return _zero(out, cols).select("event_id", *cols)


def revenue_by_organizer(users: DataFrame, events: DataFrame, payments: DataFrame) -> DataFrame:
    """Per organizer: completed registration revenue and completed listing and boost spend."""
    ev = events.select(F.col("id").alias("event_id"), "organizer_id")
    done = payments.filter(F.col("status") == "completed").select("event_id", "type", "amount")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0))

    per_org = done.join(ev, "event_id", "inner").groupBy("organizer_id").agg(
        total("registration").cast("bigint").alias("registration_revenue"),
        total("listing").cast("bigint").alias("listing_spend"),
        total("boost").cast("bigint").alias("boost_spend"),
        F.count(F.lit(1)).alias("completed_payments"),
    )
    organizers = users.filter(_is("role", "organizer")).select(F.col("id").alias("organizer_id"))
    cols = ["registration_revenue", "listing_spend", "boost_spend", "completed_payments"]
    return _zero(organizers.join(per_org, "organizer_id", "left"), cols)


def payment_review_backlog(events: DataFrame, regs: DataFrame, as_of: str) -> DataFrame:
    """Per organizer: submissions awaiting review and how long the oldest has waited."""
    ev = events.select(F.col("id").alias("event_id"), "organizer_id")
    per_org = (
        regs.filter(F.col("payment_status") == "payment_submitted")
        .select("event_id", "payment_time")
        .join(ev, "event_id", "inner")
        .groupBy("organizer_id")
        .agg(F.count(F.lit(1)).alias("awaiting"), F.min("payment_time").alias("oldest_payment_time"))
    )
    waited = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("oldest_payment_time")
    hours = F.floor(waited.cast("decimal(20,0)") / F.lit(3_600_000_000)).cast("bigint")
    return per_org.withColumn("oldest_wait_hours", hours)


def daily_views_by_event(events: DataFrame, view_log: DataFrame) -> DataFrame:
    """Per known event and UTC day: distinct views, signed-in viewers and anonymous views.

    Views are deduplicated by id, counted per (event, day, viewer) and then rolled up
    per (event, day): one chain of shuffles, each keyed finely enough that one popular
    event is spread over many tasks.
    """
    views = (
        view_log.join(events.select(F.col("id").alias("event_id")), "event_id", "left_semi")
        .select("id", "event_id", "viewer_id", F.to_date("ts").alias("day"))
        .dropDuplicates(["id"])
    )
    per_viewer = views.groupBy("event_id", "day", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_viewer.groupBy("event_id", "day").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count("viewer_id").alias("viewers"),
        F.coalesce(F.sum(F.when(F.col("viewer_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("anonymous"),
    )


def approx_distinct_viewers(view_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event id in the log: a HyperLogLog++ estimate of distinct signed-in viewers."""
    return view_log.groupBy("event_id").agg(
        F.approx_count_distinct("viewer_id", rsd=rsd).cast("double").alias("viewers")
    )


def organizer_payouts(users: DataFrame, profiles: DataFrame, events: DataFrame, payments: DataFrame) -> DataFrame:
    """Per organizer: completed registration revenue owed, and how it can be paid out.

    ``payout_method`` is ``upi`` when the profile has a UPI id, else ``bank`` when the
    holder, bank name, account number and IFSC are all filled, else NULL (the money
    cannot be settled yet).
    """
    revenue = revenue_by_organizer(users, events, payments).select("organizer_id", "registration_revenue")
    prof = profiles.select(
        F.col("user_id").alias("organizer_id"), "upi_id", "bank_account_holder", "bank_name",
        "bank_account_number", "bank_ifsc",
    )
    bank_ok = present("bank_account_holder") & present("bank_name") & present("bank_account_number") & present("bank_ifsc")
    method = F.when(present("upi_id"), F.lit("upi")).when(bank_ok, F.lit("bank"))
    return revenue.join(prof, "organizer_id", "left").select(
        "organizer_id", "registration_revenue", method.alias("payout_method"), "upi_id", "bank_account_number",
    )
