"""Jobs that decide signups, event details and deletions under the older generation's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.tables import stable_id
from campusflow.operators import older_rules as O
from campusflow.sources.schemas import USER_PROFILES
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


def intake_accounts_legacy(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Signups validated per role under older rules; created accounts and profiles are published."""
    t = Tables(spark, base, store)
    store = store or TableStore.new(spark)
    label = "intake_accounts_legacy"
    decided = store.stage("signup_decisions_legacy", O.intake_accounts(t.api_requests, t.users), label)
    created = decided.filter(F.col("outcome") == "created").withColumn("id", stable_id("older_account", "request_id"))
    users = created.select(
        "id", "email", F.col("account_name").alias("name"), F.lit(None).cast("string").alias("avatar_url"),
        F.lit("local").alias("auth_provider"), F.lit(None).cast("string").alias("external_id"), "role",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    given = {c: F.col(c) for c in ("phone", "college", "city", "organization")} | {
        "user_id": F.col("id"), "verified": F.lit(False), "created_at": F.col("ts"), "updated_at": F.col("ts"),
        "contact_email": F.when(F.col("role") == "organizer", F.col("email")),
    }
    profiles = created.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_PROFILES.fields])
    store.commit(label, {
        "users": store.put_append("users", users, label, t.parts("users")),
        "user_profiles": store.put_append("user_profiles", profiles, label, t.parts("user_profiles")),
    })
    return decided.select("request_id", "role", "outcome", "missing", "name")


INTAKE_ACCOUNTS_LEGACY_SQL = r"""
WITH q AS (
  SELECT id, ts, CASE WHEN body['role'] = 'organizer' THEN 'organizer' ELSE 'student' END AS role, body['email'] AS email,
    body['college'] AS college, body['city'] AS city, body['organization'] AS college_name,
    regexp_replace(body['name'], '^\s+|\s+$', '', 'g') AS whole
  FROM api_requests WHERE kind = 'signup'),
n AS (SELECT *, regexp_extract(whole, '^(\S+)', 1) AS first_name, regexp_replace(whole, '^\S+\s*', '') AS last_name FROM q),
m AS (
  SELECT *, CASE WHEN role = 'organizer' THEN
      CASE WHEN coalesce(college_name, '') = '' THEN 'college_name' WHEN coalesce(email, '') = '' THEN 'email'
           WHEN coalesce(city, '') = '' THEN 'city' END
    ELSE CASE WHEN coalesce(first_name, '') = '' THEN 'first_name' WHEN coalesce(last_name, '') = '' THEN 'last_name'
              WHEN coalesce(email, '') = '' THEN 'email' WHEN coalesce(college, '') = '' THEN 'college'
              WHEN coalesce(city, '') = '' THEN 'city' END END AS missing
  FROM n),
w AS (SELECT DISTINCT ON (role, email) id FROM m
      WHERE missing IS NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.email = m.email AND u.role = m.role)
      ORDER BY role, email, ts, id)
SELECT id AS request_id, role, missing,
  CASE WHEN missing IS NOT NULL THEN 'rejected' WHEN id IN (SELECT id FROM w) THEN 'created' ELSE 'email_taken' END AS outcome,
  CASE WHEN id IN (SELECT id FROM w) THEN CASE WHEN role = 'organizer' THEN college_name ELSE first_name END END AS name
FROM m
"""


def event_details_legacy(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every event under older rules: organizer's standing and payee, live counts, place in the organizer's list."""
    t = Tables(spark, base, store)
    return O.event_details(t.campus_events, t.users, t.user_profiles, t.registrations)


EVENT_DETAILS_LEGACY_SQL = """
WITH c AS (
  SELECT event_id, count(*) AS n, count(*) FILTER (payment_status = 'confirmed') AS confirmed,
         count(*) FILTER (payment_status = 'payment_submitted') AS pending
  FROM registrations GROUP BY event_id)
SELECT e.id, e.organizer_id, e.name, e.status, u.name AS organizer_name, coalesce(p.verified, false) AS org_verified,
  p.upi_id AS organizer_upi, coalesce(c.n, 0) AS reg_count, coalesce(c.confirmed, 0) AS confirmed_count,
  coalesce(c.pending, 0) AS pending_count,
  (row_number() OVER (PARTITION BY e.organizer_id ORDER BY e.created_at DESC NULLS LAST, e.id))::INTEGER AS position
FROM campus_events e JOIN users u ON u.id = e.organizer_id LEFT JOIN user_profiles p ON p.user_id = u.id
LEFT JOIN c ON c.event_id = e.id
"""


def delete_events_legacy(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Event deletions by owner, refused when any registration exists; publishes campus_events."""
    t = Tables(spark, base, store)
    store = store or TableStore.new(spark)
    label = "delete_events_legacy"
    decided = store.stage("event_deletions_legacy", O.delete_events(t.api_requests, t.campus_events, t.registrations), label)
    gone = decided.filter(F.col("outcome") == "deleted").select(F.col("event_id").alias("id"))
    store.write("campus_events", t.campus_events.join(gone, "id", "left_anti"), label)
    return decided


DELETE_EVENTS_LEGACY_SQL = """
WITH j AS (
  SELECT q.id, q.ts, q.target_id, coalesce(e.organizer_id = q.actor_id, false) AS owned,
    (SELECT count(*) FROM registrations r WHERE r.event_id = q.target_id) AS n
  FROM api_requests q LEFT JOIN campus_events e ON e.id = q.target_id
  WHERE q.kind = 'event_delete' AND q.target_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY target_id, owned ORDER BY ts, id) AS rn FROM j)
SELECT id AS request_id, target_id AS event_id,
  CASE WHEN NOT owned THEN 'not_found' WHEN n > 0 THEN 'blocked' WHEN rn = 1 THEN 'deleted' ELSE 'not_found' END AS outcome,
  CASE WHEN owned THEN n ELSE 0 END AS registrations
FROM k
"""
