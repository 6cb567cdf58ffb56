"""Follow-up lists over a folder of tables: owed mails, payment audit and related events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import follow_up as U
from campusflow.plans.payments import PARSE_CAPTURES_SQL
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


def confirmation_mails(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Confirmation mails still owed to students and their team members."""
    t = Tables(spark, base, store)
    return U.confirmation_mails(t.registrations, t.users, t.campus_events, t.team_members, t.email_logs)


CONFIRMATION_MAILS_SQL = r"""
WITH c AS (
  SELECT r.id AS registration_id, u.email, e.id AS event_id, e.name AS event_name, e.event_date
  FROM registrations r JOIN users u ON u.id = r.student_id JOIN campus_events e ON e.id = r.event_id
  WHERE r.payment_status IN ('confirmed', 'free_confirmed')),
a AS (SELECT registration_id, email AS to_email, 'student' AS recipient FROM c
      UNION ALL SELECT m.registration_id, m.email, 'member' FROM team_members m JOIN c USING (registration_id)),
o AS (SELECT registration_id, to_email, max(recipient) AS recipient FROM a
      WHERE to_email IS NOT NULL AND NOT regexp_full_match(to_email, '\s*') GROUP BY ALL)
SELECT o.*, c.event_id, c.event_name, c.event_date,
       (SELECT count(*) FROM email_logs l WHERE l.registration_id = o.registration_id AND l.to_email = o.to_email) AS tries
FROM o JOIN c USING (registration_id)
WHERE NOT EXISTS (SELECT 1 FROM email_logs l WHERE l.registration_id = o.registration_id AND l.to_email = o.to_email
                  AND l.sent_at IS NOT NULL)
"""


def audit_payments(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Money that does not add up across registrations, payment orders and gateway captures."""
    t = Tables(spark, base, store)
    return U.audit_payments(t.registrations, t.payments, t.webhooks)


AUDIT_PAYMENTS_SQL = "WITH parsed AS (" + PARSE_CAPTURES_SQL + r"""),
amounts AS (
  SELECT p.order_id, TRY_CAST(json_extract(w.body, '$.payload.payment.entity.amount') AS DOUBLE) AS amount
  FROM parsed p
  JOIN (SELECT id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM webhooks) w
    ON w.id = p.delivery_id AND w.received_at = p.received_at
  WHERE p.outcome = 'capture'
    AND json_type(w.body, '$.payload.payment.entity.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')),
s AS (SELECT r.*, (SELECT count(*) FROM payments p WHERE p.type = 'registration' AND p.status = 'completed'
                   AND p.registration_id = r.id) AS paid, regexp_replace(utr_number, '^\s+|\s+$', '', 'g') AS utr
      FROM registrations r)
SELECT 'confirmed_unpaid' AS finding, id AS record_id, event_id FROM s
WHERE payment_status = 'confirmed' AND payment_amount > 0 AND approved_by IS NULL AND paid = 0
UNION ALL SELECT 'paid_unconfirmed', id, event_id FROM s
WHERE paid > 0 AND coalesce(payment_status NOT IN ('confirmed', 'free_confirmed'), true)
UNION ALL SELECT 'paid_twice', id, event_id FROM s WHERE paid > 1
UNION ALL SELECT 'reference_reused', id, event_id FROM s
WHERE utr <> '' AND utr IN (SELECT utr FROM s GROUP BY utr HAVING count(DISTINCT id) > 1)
UNION ALL SELECT 'amount_differs', p.id, p.event_id FROM payments p
WHERE EXISTS (SELECT 1 FROM amounts a WHERE a.order_id = p.gateway_order_id AND a.amount <> p.amount)
"""


def related_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """For each event, the five listed events that most of its students also joined."""
    t = Tables(spark, base, store)
    return U.related_events(t.registrations, t.campus_events)


RELATED_EVENTS_SQL = """
WITH j AS (SELECT DISTINCT student_id, event_id FROM registrations WHERE event_id IN (SELECT id FROM campus_events)),
p AS (
  SELECT a.event_id, b.event_id AS related_event_id, count(*) AS shared
  FROM j a JOIN j b ON a.student_id = b.student_id AND a.event_id <> b.event_id
  JOIN campus_events e ON e.id = b.event_id AND e.is_visible AND coalesce(e.status NOT IN ('draft', 'cancelled'), true)
  GROUP BY ALL)
SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY shared DESC, related_event_id))::INTEGER AS position,
       related_event_id, shared
FROM p QUALIFY position <= 5
"""


def registration_sources(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Per event and channel: the registrations whose student last saw the event through it."""
    t = Tables(spark, base, store)
    return U.registration_sources(t.registrations, t.view_log)


REGISTRATION_SOURCES_SQL = r"""
WITH v AS (SELECT DISTINCT ON (id) id, ts, event_id, viewer_id, source FROM view_log ORDER BY id),
r AS (
  SELECT g.event_id, g.payment_status, (
    SELECT {'s': coalesce(nullif(regexp_replace(lower(v.source), '^\s+|\s+$', '', 'g'), ''), 'unknown')} FROM v
    WHERE v.event_id = g.event_id AND v.viewer_id = g.student_id AND v.ts <= g.created_at ORDER BY v.ts DESC, v.id DESC LIMIT 1) AS seen
  FROM registrations g)
SELECT event_id, coalesce(seen.s, 'none') AS source, count(*) AS registrations,
  count(*) FILTER (WHERE payment_status IN ('confirmed', 'free_confirmed')) AS confirmed
FROM r GROUP BY ALL
"""
