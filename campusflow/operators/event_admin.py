"""Event administration in bulk: creation, partial updates, deletion, approval, reassignment.

Each function takes the logged requests and the current tables and returns one
decision row per request (or per change), plus helpers that build the next
version of the affected table from those decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import blank, number, or_fallback, present, strip
from campusflow.functions.tables import stable_id
from campusflow.sources.schemas import CAMPUS_EVENTS


def _b(key: str) -> Column:
    return F.col("body").getItem(key)


def _zero_or_empty(c: Column) -> Column:
    """NULL, '' or a numeric zero: the values the current rules replace by a default."""
    return c.isNull() | (c == "") | F.coalesce(number(c) == 0, F.lit(False))


def intake_events(requests: DataFrame, approval: str) -> DataFrame:
    """Validate event creation under current rules, reporting every missing field.

    Required: name, event_type, college, city, event_date (not blank) and a capacity
    that reads as a number above 0. Mode, participation type and team sizes default
    when NULL, '' or zero. Values that cannot be read as their column type turn a
    would-be creation into ``error``.
    """
    reqs = requests.filter(F.col("kind") == "event_create")
    text_required = ["name", "event_type", "college", "city", "event_date"]
    cap_ok = F.coalesce(number(_b("max_registrations")) > 0, F.lit(False))
    missing = F.array_compact(F.array(
        *[F.when(blank(_b(f)), F.lit(f)) for f in text_required],
        F.when(~cap_ok, F.lit("max_registrations")),
    ))
    is_paid = F.coalesce(_b("is_paid") == "true", F.lit(False))
    fee_text = F.when(is_paid, F.coalesce(F.when(present(_b("registration_fee")), _b("registration_fee")), F.lit("0")))
    rows = reqs.select(
        F.col("id").alias("request_id"), "ts", "actor_id", "body",
        F.array_join(missing, ", ").alias("missing"), F.size(missing).alias("__n_missing"),
        is_paid.alias("is_paid"),
        strip(_b("max_registrations")).try_cast("int").alias("max_registrations"),
        F.when(is_paid, strip(fee_text).try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("registration_fee"),
        F.when(_zero_or_empty(_b("min_team_size")), F.lit(1)).otherwise(strip(_b("min_team_size")).try_cast("int")).alias("min_team_size"),
        F.when(_zero_or_empty(_b("max_team_size")), F.lit(4)).otherwise(strip(_b("max_team_size")).try_cast("int")).alias("max_team_size"),
        F.when(_zero_or_empty(_b("mode")), F.lit("Offline")).otherwise(_b("mode")).alias("mode"),
        F.when(_zero_or_empty(_b("participation_type")), F.lit("individual")).otherwise(_b("participation_type")).alias("participation_type"),
        F.try_to_timestamp(_b("event_date")).alias("__event_date"),
    )
    unreadable = (
        F.col("max_registrations").isNull() | F.col("registration_fee").isNull()
        | F.col("min_team_size").isNull() | F.col("max_team_size").isNull()
        | F.col("__event_date").isNull()
    )
    outcome = (
        F.when(F.col("__n_missing") > 0, F.lit("rejected"))
        .when(unreadable, F.lit("error"))
        .otherwise(F.lit("created"))
    )
    rows = rows.withColumn("outcome", outcome)
    created = F.col("outcome") == "created"

    def keep(c: str | Column, name: str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return F.when(created, col).alias(name)

    return rows.select(
        "request_id", "outcome", F.when(F.col("outcome") == "rejected", F.col("missing")).alias("missing"),
        keep("actor_id", "organizer_id"), keep(_b("name"), "name"), keep(_b("event_type"), "event_type"),
        keep("max_registrations", "max_registrations"), keep("is_paid", "is_paid"),
        keep("registration_fee", "registration_fee"), keep("mode", "mode"),
        keep("participation_type", "participation_type"), keep("min_team_size", "min_team_size"),
        keep("max_team_size", "max_team_size"), keep(F.lit(approval), "status"),
        keep(_b("college"), "college"), keep(_b("city"), "city"), keep("__event_date", "event_date"),
        keep(_b("tracks"), "tracks"), "ts",
    )


LEGACY_REQUIRED = ("name", "event_type", "event_date", "college", "city")


def intake_events_legacy(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Validate event creation under older rules: the first missing field, defaults for absent keys."""
    reqs = requests.filter(F.col("kind") == "event_create")
    first_missing = F.lit(None).cast("string")
    for f in reversed(LEGACY_REQUIRED):
        first_missing = F.when(~present(_b(f)), F.lit(f)).otherwise(first_missing)
    upi = profiles.select(F.col("user_id").alias("actor_id"), F.col("upi_id").alias("__profile_upi"))
    rows = reqs.join(upi, "actor_id", "left").select(
        F.col("id").alias("request_id"), "ts", "actor_id", "body", first_missing.alias("missing"), "__profile_upi"
    )

    def number(key: str, default: int, kind: str) -> Column:
        v = _b(key)
        return F.when(v.isNull(), F.lit(default).cast(kind)).otherwise(strip(v).try_cast(kind))

    created = F.col("missing").isNull()

    def keep(c: Column, name: str) -> Column:
        return F.when(created, c).alias(name)

    return rows.select(
        "request_id",
        F.when(created, F.lit("created")).otherwise(F.lit("rejected")).alias("outcome"),
        "missing",
        keep(F.coalesce(_b("status"), F.lit("draft")), "status"),
        keep(number("max_registrations", 200, "int"), "max_registrations"),
        keep(number("registration_fee", 0, "bigint"), "registration_fee"),
        keep(number("min_team_size", 1, "int"), "min_team_size"),
        keep(number("max_team_size", 4, "int"), "max_team_size"),
        keep(F.coalesce(_b("mode"), F.lit("Offline")), "mode"),
        keep(or_fallback(_b("upi_id"), or_fallback("__profile_upi", F.lit(""))), "upi_id"),
        keep(F.col("actor_id"), "organizer_id"), keep(_b("name"), "name"), keep(_b("event_type"), "event_type"),
        keep(_b("college"), "college"), keep(_b("city"), "city"),
        keep(F.try_to_timestamp(_b("event_date")), "event_date"), keep(_b("tracks"), "tracks"), "ts",
    )


def new_event_rows(created: DataFrame) -> DataFrame:
    """Campus event rows for created requests; absent columns take their defaults."""
    rows = created.filter(F.col("outcome") == "created")
    given = set(rows.columns)
    defaults = {
        "registration_status": F.lit("open"), "is_visible": F.lit(True), "current_registrations": F.lit(0),
        "is_boosted": F.lit(False), "listing_paid": F.lit(False), "views": F.lit(0),
        "is_paid": F.coalesce(F.col("registration_fee") > 0, F.lit(False)) if "is_paid" not in given else F.col("is_paid"),
    }
    cols = []
    for field in CAMPUS_EVENTS.fields:
        name = field.name
        if name == "id":
            cols.append(stable_id("event", F.col("request_id")).alias("id"))
        elif name in ("created_at", "updated_at"):
            cols.append(F.col("ts").alias(name))
        elif name in given and name not in ("is_paid",):
            cols.append(F.col(name).cast(field.dataType).alias(name))
        elif name in defaults:
            cols.append(defaults[name].cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return rows.select(*cols)


PATCHABLE = (
    "name", "event_type", "description", "venue", "mode", "event_date", "end_date", "duration_hrs",
    "registration_deadline", "min_team_size", "max_team_size", "max_registrations", "registration_fee",
    "prize_pool", "prize_1st", "prize_2nd", "prize_3rd", "tracks", "contact_email", "contact_phone",
    "website_url", "devfolio_url", "upi_id", "status",
)


def patch_events(requests: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owner-only partial updates: the latest applying request per field wins, even NULL.

    Returns the winning (event_id, field, value, request_id) rows and a verdict per
    request: ``applied``, ``rejected`` (no allowed key) or ``not_found`` (not owned).
    """
    reqs = requests.filter(F.col("kind") == "event_patch")
    owners = events.select(F.col("id").alias("target_id"), F.col("organizer_id").alias("__owner"))
    allowed = F.array(*[F.lit(k) for k in PATCHABLE])
    has_allowed = F.size(F.array_intersect(F.map_keys("body"), allowed)) > 0
    judged = reqs.join(owners, "target_id", "left").select(
        F.col("id").alias("request_id"), "ts", F.col("target_id").alias("event_id"), "body",
        F.when(~F.coalesce(has_allowed, F.lit(False)), F.lit("rejected"))
        .when(~F.coalesce(F.col("__owner") == F.col("actor_id"), F.lit(False)), F.lit("not_found"))
        .otherwise(F.lit("applied")).alias("verdict"),
    )
    fields = judged.filter(F.col("verdict") == "applied").select(
        "request_id", "ts", "event_id", F.explode("body").alias("field", "value")
    ).filter(F.col("field").isin(*PATCHABLE))
    winners = fields.groupBy("event_id", "field").agg(
        F.max_by(F.struct("value", "request_id"), F.struct("ts", "request_id")).alias("__w")
    ).select("event_id", "field", F.col("__w.value").alias("value"), F.col("__w.request_id").alias("request_id"))
    return winners, judged.select("request_id", "event_id", "verdict")


def events_after_patches(events: DataFrame, winners: DataFrame) -> DataFrame:
    """Next events version: each won field set to its value cast to the column type."""
    wide = winners.groupBy("event_id").pivot("field", list(PATCHABLE)).agg(
        F.first(F.struct(F.lit(True).alias("set"), F.col("value").alias("v")))
    )
    wide = wide.select(F.col("event_id").alias("__eid"), *[F.col(f"`{c}`").alias(f"__p_{c}") for c in PATCHABLE])
    joined = events.join(wide, events["id"] == F.col("__eid"), "left")
    types = {f.name: f.dataType for f in CAMPUS_EVENTS.fields}
    out = []
    for c in events.columns:
        if c in PATCHABLE:
            if types[c].simpleString() == "timestamp":
                value = F.try_to_timestamp(F.col(f"__p_{c}.v"))
            else:
                value = F.col(f"__p_{c}.v").try_cast(types[c])
            out.append(F.when(F.col(f"__p_{c}.set").isNotNull(), value).otherwise(events[c]).alias(c))
        else:
            out.append(events[c])
    return joined.select(*out)


def delete_events(
    requests: DataFrame, events: DataFrame, regs: DataFrame, members: DataFrame, payments: DataFrame,
) -> DataFrame:
    """Delete events by id and owner, cascading to registrations and members.

    A payment naming the event or one of its registrations blocks the deletion. The
    first owned, unblocked request for an event deletes it; later ones find nothing.
    """
    reqs = requests.filter((F.col("kind") == "event_delete") & F.col("target_id").isNotNull()).select(
        F.col("id").alias("request_id"), "ts", "actor_id", F.col("target_id").alias("event_id")
    )
    owners = events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("__owner"))
    # Registrations, members and payments are only looked at for the events that requests name.
    asked = reqs.select("event_id").distinct()
    regs = regs.select("id", "event_id").join(asked, "event_id", "left_semi")
    reg_counts = regs.groupBy("event_id").agg(F.count(F.lit(1)).alias("__regs"))
    member_counts = members.select("registration_id").join(
        regs.select(F.col("id").alias("registration_id"), "event_id"), "registration_id", "inner"
    ).groupBy("event_id").agg(F.count(F.lit(1)).alias("__members"))
    by_event = payments.select("event_id").join(asked, "event_id", "left_semi")
    by_reg = payments.filter(F.col("registration_id").isNotNull()).select("registration_id").join(
        regs.select(F.col("id").alias("registration_id"), "event_id"), "registration_id", "inner"
    ).select("event_id")
    blockers = by_event.unionByName(by_reg)
    blocked = blockers.distinct().withColumn("__blocked", F.lit(True))
    rows = reqs.join(owners, "event_id", "left").join(blocked, "event_id", "left")
    owned = F.coalesce(F.col("__owner") == F.col("actor_id"), F.lit(False))
    first_owned = rows.filter(owned).groupBy("event_id").agg(
        F.min_by("request_id", F.struct("ts", "request_id")).alias("__first")
    )
    rows = rows.join(first_owned, "event_id", "left").join(reg_counts, "event_id", "left").join(
        member_counts, "event_id", "left"
    )
    is_blocked = F.coalesce(F.col("__blocked"), F.lit(False))
    outcome = (
        F.when(~owned, F.lit("not_found"))
        .when(is_blocked, F.lit("blocked"))
        .when(F.col("request_id") == F.col("__first"), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
    )
    rows = rows.withColumn("outcome", outcome)
    deleted = F.col("outcome") == "deleted"
    return rows.select(
        "request_id", "event_id", "outcome",
        F.when(deleted, F.coalesce("__regs", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("registrations_removed"),
        F.when(deleted, F.coalesce("__members", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("members_removed"),
    )


def approve_events(requests: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Admin approvals: the event becomes active, stamped with its latest approval."""
    reqs = requests.filter(F.col("kind") == "event_approve").select(
        F.col("id").alias("request_id"), "ts", "actor_id", F.col("target_id").alias("event_id")
    )
    admins = users.filter(F.col("role") == "admin").select(F.col("id").alias("actor_id"), F.lit(True).alias("__admin"))
    known = events.select(F.col("id").alias("event_id"), F.lit(True).alias("__known"))
    rows = reqs.join(admins, "actor_id", "left").join(known, "event_id", "left")
    outcome = (
        F.when(F.col("__admin").isNull(), F.lit("forbidden"))
        .when(F.col("__known").isNull(), F.lit("not_found"))
        .otherwise(F.lit("approved"))
    )
    rows = rows.withColumn("outcome", outcome)
    latest = rows.filter(F.col("outcome") == "approved").groupBy("event_id").agg(F.max("ts").alias("__latest"))
    rows = rows.join(latest, "event_id", "left")
    return rows.select(
        "request_id", "event_id", "outcome",
        F.when(F.col("outcome") == "approved", F.col("__latest")).alias("updated_at"),
    )


def reassign_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Move events to another organizer by exact name, or all events for ``'*'``.

    The latest ``'*'`` request is a single row, fetched once and applied as a
    literal; name matches are an equi-join. Per event the later of the two wins.
    """
    reqs = requests.filter(F.col("kind") == "event_reassign").select(
        F.col("id").alias("request_id"), "ts", _b("event_name").alias("event_name"),
        _b("organizer_id").alias("organizer_id"),
    )
    star = reqs.filter(F.col("event_name") == "*").orderBy(F.desc("ts"), F.desc("request_id")).limit(1).collect()
    # Every request naming the same event name matches the same events, so only the
    # latest request per name can win; reducing first keeps the join one row per event.
    latest_per_name = reqs.filter(F.col("event_name") != "*").groupBy("event_name").agg(
        F.max_by(F.struct("organizer_id", "request_id", "ts"), F.struct("ts", "request_id")).alias("__n")
    )
    named = events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name")).join(
        latest_per_name, "event_name", "inner"
    ).select("event_id", "__n")
    if not star:
        return named.select("event_id", F.col("__n.organizer_id").alias("organizer_id"), F.col("__n.request_id").alias("request_id"))
    s = star[0]
    all_events = events.select(F.col("id").alias("event_id")).join(named, "event_id", "left")
    star_wins = F.col("__n").isNull() | (
        F.struct(F.lit(s["ts"]).alias("ts"), F.lit(s["request_id"]).alias("request_id"))
        > F.struct(F.col("__n.ts").alias("ts"), F.col("__n.request_id").alias("request_id"))
    )
    return all_events.select(
        "event_id",
        F.when(star_wins, F.lit(s["organizer_id"]).cast("string")).otherwise(F.col("__n.organizer_id")).alias("organizer_id"),
        F.when(star_wins, F.lit(s["request_id"]).cast("bigint")).otherwise(F.col("__n.request_id")).alias("request_id"),
    )
