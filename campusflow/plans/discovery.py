"""Listing and search jobs over the raw tables in one folder, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import discovery as D
from campusflow.operators.registrations import payment_requests as _payment_requests
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables

# Tier expression shared by the listing statements: first priority college found, else 10.
_TIER_SQL = """CASE
  WHEN lower(e.college) LIKE '%iit madras%' THEN 0 WHEN lower(e.college) LIKE '%iit bombay%' THEN 1
  WHEN lower(e.college) LIKE '%iit delhi%' THEN 2 WHEN lower(e.college) LIKE '%coep%' THEN 3
  WHEN lower(e.college) LIKE '%vit pune%' THEN 4 WHEN lower(e.college) LIKE '%walchand%' THEN 5
  ELSE 10 END"""


def event_listing(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """The public listing ranked by college tier, boost and event date."""
    t = Tables(spark, base, store)
    return D.event_listing(t.campus_events, t.users)


EVENT_LISTING_SQL = f"""
WITH k AS (
  SELECT e.id, e.name, e.college, e.city, e.event_type, e.is_boosted, e.event_date,
         CASE WHEN u.name IS NULL OR u.name = '' THEN 'Organizer' ELSE u.name END AS organizer_name,
         e.current_registrations AS reg_count, ({_TIER_SQL})::INTEGER AS tier
  FROM campus_events e LEFT JOIN users u ON u.id = e.organizer_id
  WHERE e.is_visible AND e.status NOT IN ('draft', 'cancelled'))
SELECT *, row_number() OVER (ORDER BY tier, is_boosted DESC, event_date, id)::INTEGER AS position
FROM k
"""


def event_search(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Listed events in cities containing 'pur', of two types, paid, matching 'fest'."""
    t = Tables(spark, base, store)
    return D.event_search(
        t.campus_events, t.users, college="", city="pur", types=["Hackathon", "Workshop"],
        fee="paid", search="fest", sort="newest",
    )


EVENT_SEARCH_SQL = f"""
WITH k AS (
  SELECT e.id, e.name, e.college, e.city, e.event_type, e.is_paid, e.created_at,
         CASE WHEN u.name IS NULL OR u.name = '' THEN 'Organizer' ELSE u.name END AS organizer_name,
         ({_TIER_SQL})::INTEGER AS tier, e.is_boosted
  FROM campus_events e LEFT JOIN users u ON u.id = e.organizer_id
  WHERE e.is_visible AND e.status NOT IN ('draft', 'cancelled')
    AND lower(e.city) LIKE '%pur%' AND e.event_type IN ('Hackathon', 'Workshop') AND e.is_paid
    AND (lower(e.name) LIKE '%fest%' OR lower(e.college) LIKE '%fest%' OR lower(e.city) LIKE '%fest%'))
SELECT id, name, college, city, event_type, is_paid, created_at, organizer_name, tier,
       row_number() OVER (ORDER BY tier, is_boosted DESC, created_at DESC, id)::INTEGER AS position
FROM k
"""


def legacy_event_listing(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every non-draft event of a known organizer, newest first, with live counts."""
    t = Tables(spark, base, store)
    return D.legacy_event_listing(t.campus_events, t.users, t.registrations)


LEGACY_EVENT_LISTING_SQL = """
SELECT e.id, e.name, e.status, e.created_at, u.name AS organizer_name,
  (SELECT count(*) FROM registrations r WHERE r.event_id = e.id)::BIGINT AS reg_count,
  (SELECT count(*) FROM registrations r WHERE r.event_id = e.id AND r.payment_status = 'confirmed')::BIGINT AS confirmed_count,
  (SELECT count(*) FROM registrations r WHERE r.event_id = e.id AND r.payment_status = 'payment_submitted')::BIGINT AS pending_count,
  row_number() OVER (ORDER BY e.created_at DESC, e.id)::INTEGER AS position
FROM campus_events e JOIN users u ON u.id = e.organizer_id
WHERE e.status <> 'draft'
"""


def legacy_event_search(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Older search: city containing 'pur', type containing 'tech', text 'o', newest first."""
    t = Tables(spark, base, store)
    return D.legacy_event_search(
        t.campus_events, t.users, city="pur", college="", event_type="tech", search="o"
    )


LEGACY_EVENT_SEARCH_SQL = """
SELECT e.id, e.name, e.event_type, e.city, e.created_at,
       row_number() OVER (ORDER BY e.created_at DESC, e.id)::INTEGER AS position
FROM campus_events e JOIN users u ON u.id = e.organizer_id
WHERE e.status <> 'draft' AND lower(e.city) LIKE '%pur%' AND lower(e.event_type) LIKE '%tech%'
  AND (lower(e.name) LIKE '%o%' OR lower(e.college) LIKE '%o%' OR lower(e.city) LIKE '%o%')
"""


def latest_open_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Home page: the 50 newest live or upcoming events with live registration counts."""
    t = Tables(spark, base, store)
    return D.latest_open_events(t.campus_events, t.registrations, k=50)


LATEST_OPEN_EVENTS_SQL = """
WITH top AS (
  SELECT e.*, row_number() OVER (ORDER BY e.created_at DESC, e.id)::INTEGER AS position
  FROM campus_events e WHERE e.status IN ('live', 'upcoming'))
SELECT id, name, event_type, college, city, event_date, end_date, registration_fee, prize_pool,
       min_team_size, max_team_size, status, upi_id,
       (SELECT count(*) FROM registrations r WHERE r.event_id = top.id)::BIGINT AS reg_count, position
FROM top WHERE position <= 50
"""


def open_events_by_city(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Live or upcoming events per exact city value, largest first."""
    t = Tables(spark, base, store)
    return D.open_events_by_city(t.campus_events)


OPEN_EVENTS_BY_CITY_SQL = """
SELECT city, count(*)::BIGINT AS event_count,
       row_number() OVER (ORDER BY count(*) DESC, city)::INTEGER AS position
FROM campus_events WHERE status IN ('live', 'upcoming') GROUP BY city
"""


def distinct_colleges(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Distinct colleges of listed events, for a filter menu."""
    t = Tables(spark, base, store)
    return D.distinct_colleges(t.campus_events)


DISTINCT_COLLEGES_SQL = """
SELECT college, row_number() OVER (ORDER BY college COLLATE "C")::INTEGER AS position
FROM (SELECT DISTINCT college FROM campus_events
      WHERE is_visible AND status NOT IN ('draft', 'cancelled') AND college IS NOT NULL AND college <> '')
"""


def recommended_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """The first three rows of the unfiltered older listing."""
    t = Tables(spark, base, store)
    return D.recommended_events(t.campus_events, t.users, k=3)


RECOMMENDED_EVENTS_SQL = """
SELECT * FROM (
  SELECT e.id, e.name, e.created_at,
         row_number() OVER (ORDER BY e.created_at DESC, e.id)::INTEGER AS position
  FROM campus_events e JOIN users u ON u.id = e.organizer_id WHERE e.status <> 'draft')
WHERE position <= 3
"""


def nearby_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per student, the five top listed events in the student's profile city."""
    t = Tables(spark, base, store)
    return D.nearby_events(t.users, t.user_profiles, t.campus_events, k=5)


NEARBY_EVENTS_SQL = """
WITH s AS (
  SELECT u.id AS student_id, lower(trim(p.city, E' \\t\\n\\r')) AS ck
  FROM users u JOIN user_profiles p ON p.user_id = u.id
  WHERE u.role = 'student' AND p.city IS NOT NULL AND trim(p.city, E' \\t\\n\\r') <> ''),
ev AS (
  SELECT id, lower(trim(city, E' \\t\\n\\r')) AS ck, is_boosted, event_date FROM campus_events
  WHERE is_visible AND status NOT IN ('draft', 'cancelled')),
m AS (
  SELECT s.student_id, ev.id AS event_id,
         row_number() OVER (PARTITION BY s.student_id ORDER BY ev.is_boosted DESC, ev.event_date, ev.id)::INTEGER AS rank
  FROM s JOIN ev ON s.ck = ev.ck)
SELECT * FROM m WHERE rank <= 5
"""


def payment_requests(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per event: payee, fee in rupees and a UPI payment link, with a fallback payee."""
    t = Tables(spark, base, store)
    return _payment_requests(t.campus_events, note_prefix="Event-", fallback_upi="payments@upi")


PAYMENT_REQUESTS_SQL = """
WITH p AS (
  SELECT id, CASE WHEN upi_id IS NULL OR upi_id = '' THEN 'payments@upi' ELSE upi_id END AS payee,
         CASE WHEN coalesce(registration_fee, 0) % 100 = 0
              THEN CAST(coalesce(registration_fee, 0) // 100 AS VARCHAR)
              ELSE printf('%.2f', coalesce(registration_fee, 0) / 100.0) END AS amount_rupees,
         college, name
  FROM campus_events)
SELECT id AS event_id, payee, amount_rupees,
       'upi://pay?pa=' || payee || '&pn=' || coalesce(college, '') || '&am=' || amount_rupees
         || '&cu=INR&tn=Event-' || coalesce(substr(name, 1, 20), '') AS upi_url
FROM p
"""
