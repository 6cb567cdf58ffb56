"""What an office follows up on: mails still owed, money that does not add up, events that go together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.ranking import last_before
from campusflow.functions.text import blank, empty_to_null, strip
from campusflow.operators.discovery import listed
from campusflow.operators.payments import CONFIRMED, capture_amounts

# Students of more events than this have their events compared in blocks.
MOST_PAIRED = 1000
BLOCK_EVENTS = 1000


def confirmation_mails(
    regs: DataFrame, users: DataFrame, events: DataFrame, members: DataFrame, mails: DataFrame,
) -> DataFrame:
    """Mails still owed to students and team members of confirmed registrations.

    One row per registration and address without a sent mail; ``tries`` counts the
    logged mails that were never sent. An address that is both the student's and a
    member's is the student's.
    """
    confirmed = regs.filter(F.col("payment_status").isin(*CONFIRMED)).select(
        F.col("id").alias("registration_id"), "student_id", "event_id"
    ).join(
        users.select(F.col("id").alias("student_id"), F.col("email").alias("to_email")), "student_id"
    ).join(
        events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"), "event_date"), "event_id"
    )
    about = ["event_id", "event_name", "event_date"]
    students = confirmed.select("registration_id", "to_email", F.lit("student").alias("recipient"), *about)
    team = members.select("registration_id", F.col("email").alias("to_email")).join(
        confirmed.drop("to_email"), "registration_id"
    ).select("registration_id", "to_email", F.lit("member").alias("recipient"), *about)
    # 'student' sorts after 'member', so it wins where an address is both.
    owed = students.unionByName(team).filter(~blank("to_email")).groupBy("registration_id", "to_email", *about).agg(
        F.max("recipient").alias("recipient")
    )
    logged = mails.groupBy("registration_id", "to_email").agg(
        F.count(F.lit(1)).alias("tries"), F.count("sent_at").alias("__sent")
    )
    return owed.join(logged, ["registration_id", "to_email"], "left").filter(
        F.coalesce("__sent", F.lit(0)) == 0
    ).select(
        "registration_id", "to_email", "recipient", *about, F.coalesce("tries", F.lit(0)).cast("bigint").alias("tries")
    )


def audit_payments(regs: DataFrame, payments: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Registrations and payments whose money does not add up, one row per finding and record.

    A registration is settled by completed registration payments that name it.
    Findings: confirmed without payment or approval, paid but not confirmed, paid twice,
    a transfer reference that another registration has too, and a payment whose gateway
    capture has another amount.
    """
    settled = payments.filter(
        (F.col("type") == "registration") & (F.col("status") == "completed") & F.col("registration_id").isNotNull()
    ).groupBy(F.col("registration_id").alias("id")).agg(F.count(F.lit(1)).alias("__paid"))
    status, paid = F.col("payment_status"), F.coalesce("__paid", F.lit(0))
    checks = {
        "confirmed_unpaid": (status == "confirmed") & (F.col("payment_amount") > 0) & F.col("approved_by").isNull() & (paid == 0),
        "paid_unconfirmed": (paid > 0) & ~F.coalesce(status.isin(*CONFIRMED), F.lit(False)),
        "paid_twice": paid > 1,
    }
    found = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    by_status = regs.join(settled, "id", "left").select(
        F.explode(found).alias("finding"), F.col("id").alias("record_id"), "event_id"
    )
    referenced = regs.select("id", "event_id", strip("utr_number").alias("reference")).filter("reference != ''")
    shared = referenced.groupBy("reference").agg(F.min("id").alias("__a"), F.max("id").alias("__b")).filter("__a != __b")
    reused = referenced.join(shared, "reference", "left_semi").select(
        F.lit("reference_reused").alias("finding"), F.col("id").alias("record_id"), "event_id"
    )
    # Redeliveries repeat an order's amount; the smallest and largest tell whether any differs.
    captured = capture_amounts(webhooks).groupBy(F.col("order_id").alias("gateway_order_id")).agg(
        F.min("amount").alias("__low"), F.max("amount").alias("__high")
    )
    differs = payments.join(captured, "gateway_order_id").filter(
        (F.col("__low") != F.col("amount")) | (F.col("__high") != F.col("amount"))
    ).select(F.lit("amount_differs").alias("finding"), F.col("id").alias("record_id"), "event_id")
    return by_status.unionByName(reused).unionByName(differs)


def _best_of_blocks(top: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Counts the students that the events of two blocks share and keeps the ``top`` related events of each."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        counted = rows["shared"].notna()
        busy, pairs = rows[~counted], rows[counted]
        sides = [busy[~busy["related"]], busy[busy["related"]]]
        events, others = (np.sort(side["event_id"].unique()) for side in sides)
        shared = np.zeros((len(events), len(others)), np.int64)
        students = pd.Index(busy["student_id"].unique())
        for low in range(0, len(students), BLOCK_EVENTS):
            held = []
            for side, names in zip(sides, (events, others), strict=True):
                place = students.get_indexer(side["student_id"]) - low
                here = (place >= 0) & (place < BLOCK_EVENTS)
                held.append(np.zeros((len(names), BLOCK_EVENTS), np.float32))
                held[-1][np.searchsorted(names, side["event_id"][here]), place[here]] = 1
            shared += (held[0] @ held[1].T).astype(np.int64)
        shared[np.searchsorted(events, pairs["event_id"]), np.searchsorted(others, pairs["related_event_id"])] += pairs["shared"].to_numpy(np.int64)
        shared[events[:, None] == others[None]] = 0
        best = np.argsort(-shared, axis=1, kind="stable")[:, :top]
        row = np.repeat(np.arange(len(events)), best.shape[1])
        made = pd.DataFrame({"event_id": events[row], "related_event_id": others[best.ravel()], "shared": shared[row, best.ravel()]})
        return made[made["shared"] > 0]

    return count


def related_events(regs: DataFrame, events: DataFrame, top: int = 5, most_paired: int = MOST_PAIRED) -> DataFrame:
    """Per event, the listed events that most of its students also joined.

    Pairs are made per student and counted before they are shuffled. Students of more than
    ``most_paired`` events would make too many; their events are compared in blocks, which
    hand on only each event's best.
    """
    joined = regs.select("student_id", "event_id").filter("student_id IS NOT NULL").distinct().join(
        events.select(F.col("id").alias("event_id")), "event_id", "left_semi"
    )
    shown = listed(events).select(F.col("id").alias("event_id"))
    many = joined.groupBy("student_id").count().filter(F.col("count") > most_paired).select("student_id")
    usual = joined.join(many, "student_id", "left_anti")
    others = usual.join(shown, "event_id", "left_semi").select("student_id", F.col("event_id").alias("related_event_id"))
    pairs = usual.join(others, "student_id").filter("event_id != related_event_id").groupBy(
        "event_id", "related_event_id"
    ).agg(F.count(F.lit(1)).alias("shared"))
    busy = joined.join(many, "student_id", "left_semi")
    met = busy.select("event_id").distinct()
    blocks = -(-met.count() // BLOCK_EVENTS)
    if blocks:
        block = lambda event: F.pmod(F.xxhash64(event), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        sides = busy.select("student_id", "event_id", F.lit(False).alias("related"), block("event_id").alias("one"), every.alias("two")).unionByName(
            busy.join(shown, "event_id", "left_semi").select(
                "student_id", "event_id", F.lit(True).alias("related"), every.alias("one"), block("event_id").alias("two")))
        marked = pairs.join(met.withColumn("__a", F.lit(True)), "event_id", "left").join(
            met.select(F.col("event_id").alias("related_event_id"), F.lit(True).alias("__b")), "related_event_id", "left")
        inside = F.coalesce(F.col("__a") & F.col("__b"), F.lit(False))
        columns = ["event_id", "related_event_id", "shared"]
        within = marked.filter(inside).select(*columns, block("event_id").alias("one"), block("related_event_id").alias("two"))
        # Pairs counted before go along with the students' events; only they have a count.
        best = sides.unionByName(within.withColumn("related", F.lit(False)), allowMissingColumns=True).groupBy("one", "two").applyInPandas(
            _best_of_blocks(top), "event_id string, related_event_id string, shared bigint")
        pairs = marked.filter(~inside).select(*columns).unionByName(best)
    order = Window.partitionBy("event_id").orderBy(F.desc("shared"), "related_event_id")
    return pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= top).select(
        "event_id", "position", "related_event_id", "shared"
    )


def registration_sources(regs: DataFrame, views: DataFrame) -> DataFrame:
    """Registrations per event and the channel of the student's last view before registering.

    A view counts however long before, up to the moment of registering; of views at one time, the one
    with the highest id. ``unknown`` stands for a view without a channel, ``none`` for no view at all.
    Views and registrations of a student and event are put in one order, in which each registration takes
    the last view before it, so nobody's views are multiplied by their registrations.
    """
    pair = ["event_id", "student_id"]
    seen = views.select("event_id", F.col("viewer_id").alias("student_id"), "ts", "id", F.col("source")).join(
        regs.select(*pair), pair, "left_semi")
    channel = F.coalesce(empty_to_null(F.lower(strip("source"))), F.lit("unknown"))
    steps = seen.select(*pair, "ts", F.lit(0).alias("kind"), F.col("id").cast("string").alias("id"), F.col("id").alias("view_id"),
                        channel.alias("source"), F.lit(None).cast("boolean").alias("confirmed")).unionByName(
        regs.select(*pair, F.col("created_at").alias("ts"), F.lit(1).alias("kind"), "id", F.lit(None).cast("bigint").alias("view_id"),
                    F.lit(None).cast("string").alias("source"), F.coalesce(F.col("payment_status").isin(*CONFIRMED), F.lit(False)).alias("confirmed")))
    credited = last_before(steps, F.col("source"), ["ts", "kind", "view_id", "id"], pair, "credited").filter("kind = 1")
    return credited.groupBy("event_id", F.coalesce("credited", F.lit("none")).alias("source")).agg(
        F.count("*").alias("registrations"), F.count_if("confirmed").alias("confirmed"))
