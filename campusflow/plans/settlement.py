"""All request logs applied to the registrations in turn, each stage on the tables the last one left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.registrations import CONFIRMED
from campusflow.plans.admin import refresh_capacity
from campusflow.plans.payments import RECONCILE_CTES, settle_captures
from campusflow.plans.registrations import ADMIT_REGISTRATIONS_SQL, REVIEW_PAYMENTS_SQL, admit_registrations, review_payments
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


class LostRows(RuntimeError):
    """A stage published a table without rows that it should have kept."""


def row_digest(df: DataFrame) -> tuple[int, int]:
    """How many rows there are, and the sum of their ids' hashes: equal for tables of the same ids."""
    hashed = F.xxhash64("id").cast("decimal(38,0)")
    count, total = df.agg(F.count("id"), F.coalesce(F.sum(hashed), F.lit(0))).first()
    return count, int(total)


def event_standing(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Per event: registrations, how many are confirmed, awaiting review or unpaid, and the confirmed amount."""
    status = F.col("payment_status")
    confirmed = status.isin(*CONFIRMED)
    counts = regs.groupBy("event_id").agg(
        F.count("*").alias("registrations"), F.count_if(confirmed).alias("confirmed"),
        F.count_if(status == "payment_submitted").alias("awaiting"), F.count_if(status == "pending_payment").alias("unpaid"),
        F.sum(F.when(confirmed, F.coalesce("payment_amount", F.lit(0)))).alias("confirmed_amount"))
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]]
    return events.select(F.col("id").alias("event_id"), "registration_status").join(counts, "event_id", "left").select(
        "event_id", *figures, "registration_status")


def settle_registrations(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Where each event stands after attempts, manual payments and captures; publishes every table they change.

    Attempts are admitted, manual payments reviewed, captures applied to payments and registrations,
    and events recounted. Each stage publishes its tables before the next one reads them, so a run that
    is stopped goes on from the last stage on the same store. Raises ``LostRows`` when the final
    registrations are not the stored ones plus the admitted ones.
    """
    store = store or TableStore.new(spark)
    admit_registrations(spark, base, store)
    admitted = row_digest(Tables(spark, base, store).registrations)
    review_payments(spark, base, store)
    settle_captures(spark, base, store)
    refresh_capacity(spark, base, store)
    final = Tables(spark, base, store)
    left = row_digest(final.registrations)
    if left != admitted:
        raise LostRows(f"{admitted[0]} registrations were admitted or stored, {left[0]} are left")
    return event_standing(final.campus_events, final.registrations)


def _over(sql: str, table: str, stage: str) -> str:
    """A statement that reads a table as an earlier stage left it."""
    return sql.replace(f"FROM {table} ", f"FROM {stage} ").replace(f"JOIN {table} ", f"JOIN {stage} ")


SETTLE_REGISTRATIONS_SQL = f"""
WITH admitted AS ({ADMIT_REGISTRATIONS_SQL}),
regs1 AS (
  SELECT id, event_id, student_id, payment_status, payment_amount, utr_number, payment_time, approved_by, approved_at, rejection_reason
  FROM registrations
  UNION ALL
  SELECT 'attempt ' || attempt_id, event_id, student_id, payment_status, payment_amount, NULL, NULL, NULL, NULL, NULL
  FROM admitted WHERE outcome = 'accepted'),
reviewed AS ({_over(REVIEW_PAYMENTS_SQL, "registrations", "regs1")}),
regs2 AS (
  SELECT id, event_id, student_id, CASE WHEN v.registration_id IS NULL THEN g.payment_status ELSE v.payment_status END AS payment_status,
         payment_amount
  FROM regs1 g LEFT JOIN reviewed v ON v.registration_id = g.id),
{_over(RECONCILE_CTES, "registrations", "regs2")},
regs3 AS (
  SELECT g.event_id, CASE WHEN won.registration_id IS NULL THEN g.payment_status ELSE 'confirmed' END AS payment_status,
         CASE WHEN won.registration_id IS NULL THEN g.payment_amount ELSE won.amount END AS payment_amount
  FROM regs2 g LEFT JOIN won ON won.registration_id = g.id)
SELECT e.id AS event_id, count(g.event_id) AS registrations,
  count(*) FILTER (WHERE g.payment_status IN ('confirmed', 'free_confirmed')) AS confirmed,
  count(*) FILTER (WHERE g.payment_status = 'payment_submitted') AS awaiting,
  count(*) FILTER (WHERE g.payment_status = 'pending_payment') AS unpaid,
  coalesce(sum(g.payment_amount) FILTER (WHERE g.payment_status IN ('confirmed', 'free_confirmed')), 0)::BIGINT AS confirmed_amount,
  CASE WHEN e.registration_status = 'open' AND e.max_registrations > 0 AND count(g.event_id) >= e.max_registrations THEN 'full'
       ELSE e.registration_status END AS registration_status
FROM campus_events e LEFT JOIN regs3 g ON g.event_id = e.id
GROUP BY e.id, e.registration_status, e.max_registrations
"""
