"""Gateway payments: notification parsing, order reconciliation and what completion triggers.

A notification log is classified (``parse_captures``), each capture is matched to its
order (``reconcile_payments``), and the payments completed for the first time drive
registration confirmation, listing activation, boosts and receipts. A capture id is
applied at most once: redeliveries collapse to their earliest copy, and a capture
already recorded on a completed payment changes nothing, so a rerun over the same
notifications completes nothing new.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import number, present

CONFIRMED = ("confirmed", "free_confirmed")


def settings_map(settings: DataFrame) -> dict[str, object]:
    """The settings table (a handful of fixed keys) as parsed JSON values."""
    out: dict[str, object] = {}
    for row in settings.select("key", "value").collect():
        try:
            out[row["key"]] = json.loads(row["value"]) if row["value"] is not None else None
        except ValueError:
            out[row["key"]] = None
    return out


def approval_status(settings: DataFrame) -> str:
    """Status of a newly listed event: ``active`` when approval mode is ``active``."""
    mode = settings_map(settings).get("event_approval_mode")
    return "active" if isinstance(mode, dict) and mode.get("mode") == "active" else "pending_review"


def _text_at(variant: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL when missing, JSON null, or not a string."""
    node = F.variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.variant_get(variant, path, "string"))


def _strict_json(text: str) -> Column:
    """The JSON value that a text holds and nothing else, as the first item of a list; else NULL.

    The parser stops after the first value. Only a text with nothing behind that value can be
    both the one item of a list and the one field of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    wrapped = F.try_parse_json(F.concat(F.lit('{"value":'), F.col(text), F.lit("}")))
    one = F.variant_get(listed, "$[0]", "variant").isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(wrapped.isNotNull() & one, listed)


def _classified(webhooks: DataFrame) -> DataFrame:
    """Notifications with their outcome, ids, and the captured amount where it is a number."""
    # Of a repeated key, the last value counts.
    webhooks.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = webhooks.dropDuplicates(["id", "received_at", "body"]).dropDuplicates(["id", "received_at"])
    parsed = rows.select(F.col("id").alias("delivery_id"), "received_at", _strict_json("body").alias("__v"))
    event, entity = _text_at(F.col("__v"), "$[0].event"), "$[0].payload.payment.entity"
    order_id, capture_id = _text_at(F.col("__v"), f"{entity}.order_id"), _text_at(F.col("__v"), f"{entity}.id")
    outcome = (
        F.when(F.col("__v").isNull(), F.lit("malformed"))
        .when(~F.coalesce(event == "payment.captured", F.lit(False)), F.lit("ignored"))
        .when(~present(order_id) | ~present(capture_id), F.lit("invalid"))
        .otherwise(F.lit("capture"))
    )
    amount = F.variant_get(F.col("__v"), f"{entity}.amount", "variant")
    numeric = F.schema_of_variant(amount).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return parsed.select(
        "delivery_id", "received_at", outcome.alias("outcome"), order_id.alias("o"), capture_id.alias("c"),
        F.when(numeric, F.try_variant_get(F.col("__v"), f"{entity}.amount", "double")).alias("amount"),
    )


def parse_captures(webhooks: DataFrame) -> DataFrame:
    """Classify each distinct (delivery id, receipt time) as capture, ignored, invalid or malformed."""
    is_capture = F.col("outcome") == "capture"
    return _classified(webhooks).select(
        "delivery_id", "received_at", "outcome",
        F.when(is_capture, F.col("o")).alias("order_id"),
        F.when(is_capture, F.col("c")).alias("capture_id"),
    )


def capture_amounts(webhooks: DataFrame) -> DataFrame:
    """Order id and amount of each delivered capture that states its amount as a number."""
    return _classified(webhooks).filter("outcome = 'capture' AND amount IS NOT NULL").select(
        F.col("o").alias("order_id"), "amount"
    )


def reconcile_payments(payments: DataFrame, captures: DataFrame) -> DataFrame:
    """Decide each capture: already recorded, unmatched, applied or superseded.

    One capture per capture id, its earliest delivery. A capture already held by a
    completed payment is ``already_recorded``; one whose order id matches no payment
    is ``unmatched``; of an order's remaining captures the latest is ``applied`` and
    the others ``superseded``. ``newly_completed`` marks applied captures whose
    payment was not completed before, and ``first_received_at`` is when the first of the
    order's remaining captures came.
    """
    caps = captures.filter(F.col("outcome") == "capture").groupBy("capture_id").agg(
        F.min_by(F.struct("order_id", "received_at"), F.struct("received_at", "delivery_id")).alias("__c")
    ).select("capture_id", "__c.order_id", "__c.received_at")
    # Only payments that the captures name (by capture id or order id) are looked at.
    recorded = payments.filter((F.col("status") == "completed") & F.col("gateway_payment_id").isNotNull()).join(
        caps.select(F.col("capture_id").alias("gateway_payment_id")), "gateway_payment_id", "left_semi"
    ).select(F.col("gateway_payment_id").alias("capture_id")).distinct().withColumn("__recorded", F.lit(True))
    named_orders = caps.select(F.col("order_id").alias("gateway_order_id")).distinct()
    orders = payments.join(named_orders, "gateway_order_id", "left_semi").groupBy("gateway_order_id").agg(
        F.min_by(F.struct("id", "status"), F.col("id")).alias("__p")
    ).select(
        F.col("gateway_order_id").alias("order_id"),
        F.col("__p.id").alias("payment_id"),
        F.col("__p.status").alias("__stored_status"),
    )
    rows = caps.join(recorded, "capture_id", "left").join(orders, "order_id", "left")
    recorded_col = F.coalesce(F.col("__recorded"), F.lit(False))
    contenders = rows.filter(~recorded_col & F.col("payment_id").isNotNull())
    latest = contenders.groupBy("order_id").agg(
        F.max_by("capture_id", F.struct("received_at", "capture_id")).alias("__winner"),
        F.min("received_at").alias("first_received_at"),
    )
    rows = rows.join(latest, "order_id", "left")
    outcome = (
        F.when(recorded_col, F.lit("already_recorded"))
        .when(F.col("payment_id").isNull(), F.lit("unmatched"))
        .when(F.col("capture_id") == F.col("__winner"), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    rows = rows.withColumn("outcome", outcome)
    newly = F.when(
        F.col("outcome") == "applied",
        ~F.coalesce(F.col("__stored_status") == "completed", F.lit(False)),
    )
    return rows.select(
        "capture_id", "order_id",
        F.when(F.col("outcome") == "unmatched", F.lit(None).cast("string")).otherwise(F.col("payment_id")).alias("payment_id"),
        "outcome", "received_at", newly.alias("newly_completed"), "first_received_at",
    )


def completed_payments(payments: DataFrame, decisions: DataFrame, on_arrival: bool = False) -> DataFrame:
    """Payments completed for the first time by the applied captures, with ``completed_at``.

    That is the time of the applied capture, or with ``on_arrival`` of the order's first one.
    """
    fresh = decisions.filter(F.coalesce(F.col("newly_completed"), F.lit(False))).select(
        "payment_id", "capture_id", F.col("first_received_at" if on_arrival else "received_at").alias("completed_at")
    )
    return payments.drop("completed_at").withColumnRenamed("id", "payment_id").join(fresh, "payment_id", "inner").select(
        "payment_id", "user_id", "event_id", "registration_id", "type", "amount", "metadata",
        F.lit("completed").alias("status"),
        F.col("capture_id").alias("transaction_id"),
        F.col("capture_id").alias("gateway_payment_id"),
        "completed_at",
    )


def payments_after_reconcile(payments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Next payments version: applied captures complete their payment."""
    applied = decisions.filter(F.col("outcome") == "applied").select(
        F.col("payment_id").alias("__pid"), F.col("capture_id").alias("__cap"),
        F.col("received_at").alias("__at"),
    )
    joined = payments.join(applied, payments["id"] == applied["__pid"], "left")
    hit = F.col("__pid").isNotNull()
    cols = []
    before = [F.col("completed_at")] if "completed_at" in payments.columns else []
    for c in payments.columns:
        if c == "completed_at":
            continue
        if c == "status":
            cols.append(F.when(hit, F.lit("completed")).otherwise(F.col(c)).alias(c))
        elif c in ("gateway_payment_id", "transaction_id"):
            cols.append(F.when(hit, F.col("__cap")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.coalesce(F.col("__at"), *before).alias("completed_at"))
    return joined.select(*cols)


def _known_event_of_organizer(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose organizer is an account, with that organizer's name and email."""
    return events.select(
        F.col("id").alias("event_id"), "organizer_id", F.col("name").alias("event_name")
    ).join(users.select(F.col("id").alias("organizer_id"), F.col("name").alias("organizer_name"),
                        F.col("email").alias("organizer_email")), "organizer_id", "inner")


def confirm_registrations(
    completed: DataFrame, regs: DataFrame, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Registrations confirmed by their earliest newly completed payment, at most once.

    Registrations already confirmed (paid or free), or whose student or event is
    unknown, are left alone. Returns the payment that won per registration.
    """
    named = completed.filter(F.col("type") == "registration").select(F.col("registration_id").alias("id")).distinct()
    eligible = (
        regs.join(named, "id", "left_semi")
        .filter(~F.coalesce(F.col("payment_status").isin(*CONFIRMED), F.lit(False)))
        .select(F.col("id").alias("registration_id"), "student_id", F.col("event_id").alias("reg_event_id"))
        .join(users.select(F.col("id").alias("student_id")), "student_id", "left_semi")
        .join(events.select(F.col("id").alias("reg_event_id")), "reg_event_id", "left_semi")
    )
    pays = completed.filter(F.col("type") == "registration").join(eligible, "registration_id", "inner")
    return pays.groupBy("registration_id").agg(
        F.min_by(F.struct("payment_id", "transaction_id", "amount", "completed_at"),
                 F.struct("completed_at", "payment_id")).alias("__w")
    ).select(
        "registration_id", F.lit("confirmed").alias("payment_status"),
        F.col("__w.transaction_id").alias("transaction_id"),
        F.col("__w.amount").alias("payment_amount"),
        F.col("__w.payment_id").alias("payment_id"),
        F.col("__w.completed_at").alias("completed_at"),
    )


def registration_receipts(
    confirmed: DataFrame, completed: DataFrame, regs: DataFrame, users: DataFrame,
    events: DataFrame, members: DataFrame,
) -> DataFrame:
    """A receipt per confirming payment, from the registration as it was before."""
    # Only the confirmed registrations' members are gathered, not every team.
    wanted = confirmed.select("registration_id")
    team = members.join(wanted, "registration_id", "left_semi").groupBy("registration_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "id", "name", "email", "college"))).alias("__m")
    ).select(
        "registration_id",
        F.transform("__m", lambda m: F.struct(m["name"].alias("name"), m["email"].alias("email"), m["college"].alias("college"))).alias("team"),
    )
    reg = regs.select(F.col("id").alias("registration_id"), "student_id", "event_id", "reg_college")
    ev = events.select(
        F.col("id").alias("event_id"), F.col("name").alias("event_name"), "event_date", "venue",
        "contact_email", "contact_phone", "special_instructions",
    )
    st = users.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"), F.col("email").alias("student_email"))
    pay = completed.select("payment_id", "amount")
    empty_team = F.array().cast("array<struct<name:string,email:string,college:string>>")
    return (
        confirmed.select("registration_id", "payment_id", "transaction_id")
        .join(pay, "payment_id", "inner")
        .join(reg, "registration_id", "inner")
        .join(st, "student_id", "inner")
        .join(ev, "event_id", "inner")
        .join(team, "registration_id", "left")
        .select(
            "payment_id", "registration_id", "student_name", "student_email", "event_id", "event_name",
            "event_date", "venue", "contact_email", "contact_phone", "special_instructions", "amount",
            "transaction_id", F.coalesce(F.when(present("reg_college"), F.col("reg_college")), F.lit("")).alias("college"),
            F.coalesce("team", empty_team).alias("team"),
        )
    )


def activate_listings(
    completed: DataFrame, events: DataFrame, users: DataFrame, approval: str
) -> DataFrame:
    """Events whose listing fee was paid: listed, paying transaction, approval-mode status."""
    known = _known_event_of_organizer(events, users).select("event_id")
    pays = completed.filter(F.col("type") == "listing").join(known, "event_id", "left_semi")
    return pays.groupBy("event_id").agg(
        F.max_by(F.struct("transaction_id", "completed_at"), F.struct("completed_at", "payment_id")).alias("__w")
    ).select(
        "event_id", F.lit(True).alias("listing_paid"),
        F.col("__w.transaction_id").alias("listing_payment_id"),
        F.lit(approval).alias("status"),
        F.col("__w.completed_at").alias("updated_at"),
    )


def boost_days(metadata: str | Column) -> Column:
    """Days of a boost from its metadata: a JSON number or numeric text, else 0."""
    m = F.col(metadata) if isinstance(metadata, str) else metadata
    raw = F.get_json_object(m, "$.days")
    return F.coalesce(number(raw), F.lit(0.0))


def apply_boosts(completed: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """Boosted events: expiry the paid number of days after the latest qualifying payment."""
    known = _known_event_of_organizer(events, users).select("event_id")
    pays = (
        completed.filter(F.col("type") == "boost")
        .join(known, "event_id", "left_semi")
        .withColumn("days", boost_days("metadata"))
        .filter(F.col("days") > 0)
    )
    latest = pays.groupBy("event_id").agg(
        F.max_by(F.struct("days", "completed_at"), F.struct("completed_at", "payment_id")).alias("__w")
    )
    micros = F.round(F.col("__w.days") * F.lit(86_400_000_000.0)).cast("bigint")
    return latest.select(
        "event_id", F.lit(True).alias("is_boosted"),
        F.timestamp_micros(F.unix_micros("__w.completed_at") + micros).alias("boost_expiry"),
        F.col("__w.completed_at").alias("updated_at"),
    )


def receipt_key(kind: str | Column, payment_id: str | Column) -> Column:
    k = F.col(kind) if isinstance(kind, str) else kind
    p = F.col(payment_id) if isinstance(payment_id, str) else payment_id
    return F.concat(F.lit("receipts/"), k, F.lit("-"), p, F.lit(".pdf"))


def organizer_receipts(completed: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """A receipt row per newly completed listing or boost payment of a known event."""
    known = _known_event_of_organizer(events, users)
    return (
        completed.filter(F.col("type").isin("listing", "boost"))
        .join(known, "event_id", "inner")
        .select(
            "payment_id", "event_id", "organizer_name", "organizer_email", "event_name",
            F.when(F.col("type") == "boost", F.lit("Event Boost")).otherwise(F.lit("Event Listing")).alias("payment_label"),
            "amount", "transaction_id", receipt_key("type", "payment_id").alias("receipt_key"),
        )
    )


def attach_receipts(completed: DataFrame, events: DataFrame, users: DataFrame, receipt_base: str) -> DataFrame:
    """Stored receipt location of each newly completed listing or boost payment."""
    receipts = organizer_receipts(completed, events, users)
    return receipts.select("payment_id", F.concat(F.lit(receipt_base), F.col("receipt_key")).alias("receipt_url"))


def finalize_effects(
    completed: DataFrame, confirmed: DataFrame, events: DataFrame, users: DataFrame
) -> DataFrame:
    """What each newly completed payment did: one effect per payment."""
    known = _known_event_of_organizer(events, users).select("event_id").withColumn("__known", F.lit(True))
    won = confirmed.select("payment_id", F.lit(True).alias("__won"))
    rows = completed.join(known, "event_id", "left").join(won, "payment_id", "left")
    known_col = F.coalesce(F.col("__known"), F.lit(False))
    effect = (
        F.when(F.col("type") == "registration",
               F.when(F.coalesce(F.col("__won"), F.lit(False)), F.lit("registration_confirmed")).otherwise(F.lit("registration_skipped")))
        .when(F.col("type") == "listing",
              F.when(known_col, F.lit("listing_activated")).otherwise(F.lit("event_missing")))
        .when(F.col("type") == "boost",
              F.when(~known_col, F.lit("event_missing"))
              .when(boost_days("metadata") > 0, F.lit("boost_applied"))
              .otherwise(F.lit("boost_no_days")))
        .otherwise(F.lit("no_effect"))
    )
    return rows.select("payment_id", "type", effect.alias("effect"))


def price_boost_orders(requests: DataFrame, events: DataFrame, tiers: list[dict]) -> DataFrame:
    """Price boost requests against the tiers, check ownership, and shape boost orders.

    ``tiers`` is the configured list of ``{days, amount}``; the first tier with the
    requested days sets the amount.
    """
    first_tier: dict[int, int] = {}
    for tier in tiers or []:
        try:
            d, a = int(tier.get("days")), int(tier.get("amount"))
        except (TypeError, ValueError, AttributeError):
            continue
        first_tier.setdefault(d, a)
    reqs = requests.filter(F.col("kind") == "boost_request")
    raw = F.col("body").getItem("days")
    days = F.when(F.coalesce(raw.rlike("^[0-9]+$"), F.lit(False)), raw.try_cast("int"))
    price = F.lit(None).cast("bigint")
    for d, a in reversed(list(first_tier.items())):
        price = F.when(F.col("days") == d, F.lit(a).cast("bigint")).otherwise(price)
    owners = events.select(F.col("id").alias("target_id"), F.col("organizer_id").alias("__owner"))
    rows = reqs.select(
        F.col("id").alias("request_id"), "target_id", "actor_id", "ts", days.alias("days")
    ).join(owners, "target_id", "left")
    rows = rows.withColumn("__price", price)
    owned = F.coalesce(F.col("__owner") == F.col("actor_id"), F.lit(False))
    outcome = (
        F.when(F.col("__price").isNull(), F.lit("invalid_duration"))
        .when(~owned, F.lit("not_found"))
        .otherwise(F.lit("ordered"))
    )
    rows = rows.withColumn("outcome", outcome)
    ordered = F.col("outcome") == "ordered"
    return rows.select(
        "request_id", F.col("target_id").alias("event_id"), "days", "outcome",
        F.when(ordered, F.col("__price")).alias("amount"),
        F.when(ordered, F.to_json(F.struct(F.col("days").alias("days")))).alias("metadata"),
        F.col("actor_id").alias("user_id"), "ts",
    )
