"""Dashboard and reporting jobs over the raw tables in one folder.

Each job takes a Spark session and the folder holding the tables, and returns its
result as a DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import analytics as A
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables

# Report time used by the backlog report.
AS_OF = "2026-06-01T00:00:00Z"


def organizer_dashboard(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per organizer: events, registrations, views, confirmed (paid or free)."""
    t = Tables(spark, base, store)
    return A.organizer_kpis(t.users, t.campus_events, t.registrations)


ORGANIZER_DASHBOARD_SQL = """
WITH per_event AS (
  SELECT e.id, e.organizer_id, e.views,
         (SELECT count(*) FROM registrations r WHERE r.event_id = e.id) AS regs,
         (SELECT count(*) FROM registrations r WHERE r.event_id = e.id
            AND r.payment_status IN ('confirmed', 'free_confirmed')) AS conf
  FROM campus_events e
)
SELECT u.id AS organizer_id,
       count(p.id)::BIGINT AS total_events,
       coalesce(sum(p.regs), 0)::BIGINT AS total_registrations,
       coalesce(sum(p.views), 0)::BIGINT AS total_views,
       coalesce(sum(p.conf), 0)::BIGINT AS confirmed_registrations
FROM users u LEFT JOIN per_event p ON p.organizer_id = u.id
WHERE u.role = 'organizer'
GROUP BY u.id
"""


def organizer_dashboard_legacy(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per organizer under older rules: confirmed means paid only; adds awaiting review."""
    t = Tables(spark, base, store)
    return A.organizer_kpis(t.users, t.campus_events, t.registrations, legacy=True)


ORGANIZER_DASHBOARD_LEGACY_SQL = """
WITH per_event AS (
  SELECT e.id, e.organizer_id, e.views,
         (SELECT count(*) FROM registrations r WHERE r.event_id = e.id) AS regs,
         (SELECT count(*) FROM registrations r WHERE r.event_id = e.id
            AND r.payment_status = 'confirmed') AS conf,
         (SELECT count(*) FROM registrations r WHERE r.event_id = e.id
            AND r.payment_status = 'payment_submitted') AS pend
  FROM campus_events e
)
SELECT u.id AS organizer_id,
       count(p.id)::BIGINT AS total_events,
       coalesce(sum(p.regs), 0)::BIGINT AS total_registrations,
       coalesce(sum(p.views), 0)::BIGINT AS total_views,
       coalesce(sum(p.conf), 0)::BIGINT AS confirmed_registrations,
       coalesce(sum(p.pend), 0)::BIGINT AS pending_registrations
FROM users u LEFT JOIN per_event p ON p.organizer_id = u.id
WHERE u.role = 'organizer'
GROUP BY u.id
"""


def event_counts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per event: registrations, confirmed ones and ones awaiting payment review."""
    t = Tables(spark, base, store)
    return A.event_counts(t.campus_events, t.registrations)


EVENT_COUNTS_SQL = """
SELECT e.id AS event_id,
       count(r.id)::BIGINT AS reg_count,
       count(r.id) FILTER (WHERE r.payment_status = 'confirmed')::BIGINT AS confirmed_count,
       count(r.id) FILTER (WHERE r.payment_status = 'payment_submitted')::BIGINT AS pending_count
FROM campus_events e LEFT JOIN registrations r ON r.event_id = e.id
GROUP BY e.id
"""


def student_dashboard(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per student: joined, confirmed (paid or free), awaiting approval and unpaid."""
    t = Tables(spark, base, store)
    return A.student_summary(t.users, t.registrations, t.campus_events)


STUDENT_DASHBOARD_SQL = """
SELECT u.id AS student_id,
       count(r.id)::BIGINT AS joined,
       count(r.id) FILTER (WHERE r.payment_status IN ('confirmed', 'free_confirmed'))::BIGINT AS confirmed,
       count(r.id) FILTER (WHERE r.payment_status = 'payment_submitted')::BIGINT AS awaiting,
       count(r.id) FILTER (WHERE r.payment_status = 'pending_payment')::BIGINT AS unpaid
FROM users u
LEFT JOIN (SELECT r.* FROM registrations r JOIN campus_events e ON e.id = r.event_id) r
  ON r.student_id = u.id
WHERE u.role = 'student'
GROUP BY u.id
"""


def team_lists(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per registration: its team members as one display string with college."""
    t = Tables(spark, base, store)
    return A.team_lists(t.registrations, t.team_members)


TEAM_LISTS_SQL = """
SELECT r.id AS registration_id,
       count(m.id)::INTEGER AS member_count,
       coalesce(string_agg(
         CASE WHEN m.college IS NULL OR m.college = '' THEN m.name || ' (' || m.email || ')'
              ELSE m.name || ' (' || m.email || ', ' || m.college || ')' END,
         '; ' ORDER BY m.created_at, m.id), '') AS team_members_list
FROM registrations r LEFT JOIN team_members m ON m.registration_id = r.id
GROUP BY r.id
"""


def event_roster(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per event, every registration of a known student with form values and team."""
    t = Tables(spark, base, store)
    return A.event_roster(t.registrations, t.users, t.team_members)


EVENT_ROSTER_SQL = """
SELECT r.event_id, r.id AS registration_id, u.name AS student_name, u.email AS student_email,
       r.reg_phone, r.reg_college, r.reg_year,
       (SELECT string_agg(m.name || ' (' || m.email || ')', '; ' ORDER BY m.created_at, m.id)
          FROM team_members m WHERE m.registration_id = r.id) AS team_members,
       r.payment_status, r.created_at
FROM registrations r JOIN users u ON u.id = r.student_id
"""


def user_directory(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every account with its profile and payout fields."""
    t = Tables(spark, base, store)
    return A.user_directory(t.users, t.user_profiles)


USER_DIRECTORY_SQL = """
SELECT u.id, u.email, u.name, u.role, (p.user_id IS NOT NULL) AS has_profile,
       p.phone, p.college, p.city, p.year, p.gender, p.organization, p.contact_email, p.upi_id,
       p.verified, p.bank_account_holder, p.bank_name, p.bank_account_number, p.bank_ifsc
FROM users u LEFT JOIN user_profiles p ON p.user_id = u.id
"""


def event_details(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every event of a known organizer with the organizer's name and email."""
    t = Tables(spark, base, store)
    return A.event_details(t.campus_events, t.users)


EVENT_DETAILS_SQL = """
SELECT e.id, e.name, e.event_type, e.college, e.city, e.event_date, e.status,
       e.registration_fee, e.views, e.organizer_id, u.name AS organizer_name,
       u.email AS organizer_email
FROM campus_events e JOIN users u ON u.id = e.organizer_id
"""


def organizer_event_list(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Each organizer's events, newest first, with the stored registration counter."""
    t = Tables(spark, base, store)
    return A.organizer_events(t.campus_events)


ORGANIZER_EVENT_LIST_SQL = """
SELECT organizer_id, id AS event_id, name, status, created_at,
       current_registrations AS reg_count,
       row_number() OVER (PARTITION BY organizer_id ORDER BY created_at DESC, id)::INTEGER AS position
FROM campus_events
"""


def student_history(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Each student's registrations with event details and a status label, newest first."""
    t = Tables(spark, base, store)
    return A.student_history(t.registrations, t.campus_events)


STUDENT_HISTORY_SQL = """
SELECT r.student_id, r.id AS registration_id, r.event_id, e.name AS event_name, e.event_type,
       e.college, e.city, e.event_date, e.end_date, e.prize_pool, e.mode, e.registration_fee,
       r.team_name, r.payment_status,
       extract(day FROM e.event_date AT TIME ZONE 'UTC')::INTEGER AS day,
       strftime(e.event_date AT TIME ZONE 'UTC', '%b') AS month,
       CASE r.payment_status WHEN 'confirmed' THEN 'Confirmed'
            WHEN 'free_confirmed' THEN 'Free Event'
            WHEN 'pending_payment' THEN 'Payment Pending'
            WHEN 'payment_submitted' THEN 'Awaiting Approval'
            WHEN 'rejected' THEN 'Rejected'
            ELSE r.payment_status END AS status_label,
       row_number() OVER (PARTITION BY r.student_id ORDER BY r.created_at DESC, r.id)::INTEGER AS position
FROM registrations r JOIN campus_events e ON e.id = r.event_id
"""


def certificates(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Certificates a student can download for confirmed registrations."""
    t = Tables(spark, base, store)
    return A.certificates(t.registrations, t.campus_events)


CERTIFICATES_SQL = """
SELECT r.student_id, r.id AS registration_id, e.name AS event_name, e.college,
       coalesce(strftime(e.event_date AT TIME ZONE 'UTC', '%Y-%m-%d'), 'TBD') AS date_text
FROM registrations r JOIN campus_events e ON e.id = r.event_id
WHERE r.payment_status IN ('confirmed', 'free_confirmed')
"""


def outstanding_payments(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Registrations that still owe money, with the action offered and the current fee."""
    t = Tables(spark, base, store)
    return A.outstanding_payments(t.registrations, t.campus_events)


OUTSTANDING_PAYMENTS_SQL = """
SELECT r.student_id, r.id AS registration_id, r.event_id,
       CASE WHEN r.payment_status = 'pending_payment' THEN 'pay' ELSE 'retry' END AS action,
       e.registration_fee AS amount
FROM registrations r JOIN campus_events e ON e.id = r.event_id
WHERE r.payment_status IN ('pending_payment', 'rejected')
"""


def organizer_registrations(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Registrations with student and event, form values falling back to the profile."""
    t = Tables(spark, base, store)
    return A.organizer_registrations(t.registrations, t.users, t.user_profiles, t.campus_events)


ORGANIZER_REGISTRATIONS_SQL = """
SELECT e.organizer_id, r.id AS registration_id, r.event_id, e.name AS event_name, r.student_id,
       u.name AS student_name, u.email AS student_email, r.payment_status,
       CASE WHEN r.reg_college IS NULL OR r.reg_college = '' THEN p.college ELSE r.reg_college END AS display_college,
       CASE WHEN r.reg_city IS NULL OR r.reg_city = '' THEN p.city ELSE r.reg_city END AS display_city,
       CASE WHEN r.reg_phone IS NULL OR r.reg_phone = '' THEN p.phone ELSE r.reg_phone END AS display_phone,
       r.created_at,
       row_number() OVER (PARTITION BY e.organizer_id ORDER BY r.created_at DESC, r.id)::INTEGER AS position
FROM registrations r
JOIN users u ON u.id = r.student_id
JOIN campus_events e ON e.id = r.event_id
LEFT JOIN user_profiles p ON p.user_id = r.student_id
"""


def top_registrant_cities(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per organizer, the eight profile cities most of their registrants come from."""
    t = Tables(spark, base, store)
    return A.top_registrant_cities(t.registrations, t.campus_events, t.user_profiles, k=8)


TOP_REGISTRANT_CITIES_SQL = """
WITH c AS (
  SELECT e.organizer_id, p.city, count(*)::BIGINT AS registrations
  FROM registrations r
  JOIN campus_events e ON e.id = r.event_id
  JOIN user_profiles p ON p.user_id = r.student_id
  WHERE p.city IS NOT NULL
  GROUP BY e.organizer_id, p.city
)
SELECT * FROM (
  SELECT organizer_id, city, registrations,
         row_number() OVER (PARTITION BY organizer_id ORDER BY registrations DESC, city)::INTEGER AS rank
  FROM c) WHERE rank <= 8
"""


def overbooked_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Events whose registrations exceed their capacity, with the excess."""
    t = Tables(spark, base, store)
    return A.overbooked_events(t.campus_events, t.registrations)


OVERBOOKED_EVENTS_SQL = """
SELECT e.id AS event_id, e.max_registrations AS capacity, count(*)::BIGINT AS registrations,
       (count(*) - e.max_registrations)::BIGINT AS excess
FROM campus_events e JOIN registrations r ON r.event_id = e.id
WHERE e.max_registrations > 0
GROUP BY e.id, e.max_registrations
HAVING count(*) > e.max_registrations
"""


def registration_funnel(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per event: views, attempts, attempting students, registrations, confirmed."""
    t = Tables(spark, base, store)
    return A.registration_funnel(t.campus_events, t.view_log, t.attempts, t.registrations)


REGISTRATION_FUNNEL_SQL = """
SELECT e.id AS event_id,
  (SELECT count(DISTINCT v.id) FROM view_log v WHERE v.event_id = e.id)::BIGINT AS views,
  (SELECT count(DISTINCT a.id) FROM attempts a WHERE a.event_id = e.id)::BIGINT AS attempts,
  (SELECT count(DISTINCT a.student_id) FROM attempts a WHERE a.event_id = e.id)::BIGINT AS attempting_students,
  (SELECT count(*) FROM registrations r WHERE r.event_id = e.id)::BIGINT AS registrations,
  (SELECT count(*) FROM registrations r WHERE r.event_id = e.id
     AND r.payment_status IN ('confirmed', 'free_confirmed'))::BIGINT AS confirmed
FROM campus_events e
"""


def revenue_by_organizer(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per organizer: completed registration revenue, listing spend and boost spend."""
    t = Tables(spark, base, store)
    return A.revenue_by_organizer(t.users, t.campus_events, t.payments)


REVENUE_BY_ORGANIZER_SQL = """
SELECT u.id AS organizer_id,
  coalesce(sum(p.amount) FILTER (WHERE p.type = 'registration'), 0)::BIGINT AS registration_revenue,
  coalesce(sum(p.amount) FILTER (WHERE p.type = 'listing'), 0)::BIGINT AS listing_spend,
  coalesce(sum(p.amount) FILTER (WHERE p.type = 'boost'), 0)::BIGINT AS boost_spend,
  count(p.id)::BIGINT AS completed_payments
FROM users u
LEFT JOIN campus_events e ON e.organizer_id = u.id
LEFT JOIN payments p ON p.event_id = e.id AND p.status = 'completed'
WHERE u.role = 'organizer'
GROUP BY u.id
"""


def payment_review_backlog(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per organizer: payments awaiting review and how long the oldest has waited."""
    t = Tables(spark, base, store)
    return A.payment_review_backlog(t.campus_events, t.registrations, AS_OF)


PAYMENT_REVIEW_BACKLOG_SQL = """
SELECT e.organizer_id, count(*)::BIGINT AS awaiting, min(r.payment_time) AS oldest_payment_time,
       floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(min(r.payment_time)))
             / 3600000000.0)::BIGINT AS oldest_wait_hours
FROM registrations r JOIN campus_events e ON e.id = r.event_id
WHERE r.payment_status = 'payment_submitted'
GROUP BY e.organizer_id
"""


def daily_views_by_event(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Views per known event per UTC day: views, signed-in viewers, anonymous views."""
    t = Tables(spark, base, store)
    return A.daily_views_by_event(t.campus_events, t.view_log)


DAILY_VIEWS_BY_EVENT_SQL = """
WITH v AS (SELECT DISTINCT id, event_id, viewer_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
           FROM view_log WHERE event_id IN (SELECT id FROM campus_events))
SELECT event_id, day, count(DISTINCT id)::BIGINT AS views,
       count(DISTINCT viewer_id)::BIGINT AS viewers,
       count(DISTINCT id) FILTER (WHERE viewer_id IS NULL)::BIGINT AS anonymous
FROM v GROUP BY event_id, day
"""


def approx_distinct_viewers(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct signed-in viewers per event over the whole view log."""
    t = Tables(spark, base, store)
    return A.approx_distinct_viewers(t.view_log)


def apply_views_counts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Stored view counter plus distinct logged views, per event (no table written)."""
    t = Tables(spark, base, store)
    return A.apply_views(t.campus_events, t.view_log)


def organizer_payouts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per organizer: completed registration revenue and the payout method on file."""
    t = Tables(spark, base, store)
    return A.organizer_payouts(t.users, t.user_profiles, t.campus_events, t.payments)


ORGANIZER_PAYOUTS_SQL = """
WITH rev AS (
  SELECT u.id AS organizer_id,
         coalesce(sum(p.amount) FILTER (WHERE p.type = 'registration'), 0)::BIGINT AS registration_revenue
  FROM users u
  LEFT JOIN campus_events e ON e.organizer_id = u.id
  LEFT JOIN payments p ON p.event_id = e.id AND p.status = 'completed'
  WHERE u.role = 'organizer' GROUP BY u.id)
SELECT r.organizer_id, r.registration_revenue,
  CASE WHEN coalesce(pr.upi_id, '') <> '' THEN 'upi'
       WHEN coalesce(pr.bank_account_holder, '') <> '' AND coalesce(pr.bank_name, '') <> ''
        AND coalesce(pr.bank_account_number, '') <> '' AND coalesce(pr.bank_ifsc, '') <> '' THEN 'bank' END AS payout_method,
  pr.upi_id, pr.bank_account_number
FROM rev r LEFT JOIN user_profiles pr ON pr.user_id = r.organizer_id
"""
