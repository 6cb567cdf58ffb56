"""Registration jobs: admission, form autofill, notes recovery, payment review and ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.functions.tables import rows_with_changes
from campusflow.operators import registrations as R
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


def admit_registrations(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Decide every registration attempt and publish registrations with the accepted ones.

    The decisions are written first; the next registrations version (existing rows
    plus accepted attempts, ids derived from attempt ids) is built from them.
    """
    t = Tables(spark, base, store)
    store = store or TableStore.new(spark)
    # Several steps read the attempts, so copies are dropped once and not in each of them.
    tries = store.stage("distinct_attempts", t.attempts.dropDuplicates(["id"]), "admit_registrations")
    decisions = R.admit_registrations(tries, t.campus_events, t.registrations, distinct=True)
    decided = store.stage("admission_decisions", decisions, "admit_registrations")
    new_rows = R.accepted_registrations(decided)
    # Appended: the published version is the stored registrations plus the new rows.
    store.commit("admit_registrations", {
        "registrations": store.put_append(
            "registrations", new_rows, "admit_registrations", t.parts("registrations")
        ),
    })
    return decided.select(
        "attempt_id", "event_id", "student_id", "outcome", "payment_status", "payment_amount", "notes"
    )


ADMIT_REGISTRATIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM attempts ORDER BY id),
ev AS (SELECT id, status, max_registrations AS cap, registration_fee AS fee FROM campus_events),
ex AS (SELECT event_id, count(*) AS n FROM registrations GROUP BY event_id),
j AS (
  SELECT a.*, ev.id IS NOT NULL AS known, ev.status IN ('live', 'upcoming') AS is_open, ev.cap, ev.fee,
         coalesce(ex.n, 0) AS existing,
         (row_number() OVER (PARTITION BY a.event_id, a.student_id ORDER BY a.ts, a.id) = 1
          AND NOT EXISTS (SELECT 1 FROM registrations r WHERE r.event_id = a.event_id AND r.student_id = a.student_id)) AS cand
  FROM a LEFT JOIN ev ON ev.id = a.event_id LEFT JOIN ex ON ex.event_id = a.event_id),
k AS (
  SELECT *, coalesce(sum(CASE WHEN cand THEN 1 ELSE 0 END) OVER (
      PARTITION BY event_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM j WHERE known AND is_open),
o AS (
  SELECT id, event_id, student_id, 'not_found' AS outcome, NULL::BIGINT AS fee,
         NULL AS college, NULL AS city, NULL AS phone, NULL AS year, NULL AS skills, NULL AS note
  FROM j WHERE NOT known
  UNION ALL
  SELECT id, event_id, student_id, 'not_open', NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM j WHERE known AND NOT coalesce(is_open, false)
  UNION ALL
  SELECT id, event_id, student_id,
         CASE WHEN cap IS NOT NULL AND cap > 0 AND existing + before >= cap THEN 'full'
              WHEN NOT cand THEN 'duplicate' ELSE 'accepted' END,
         coalesce(fee, 0), college, city, phone, year, skills, note
  FROM k)
SELECT id AS attempt_id, event_id, student_id, outcome,
       CASE WHEN outcome = 'accepted' THEN CASE WHEN fee = 0 THEN 'free_confirmed' ELSE 'pending_payment' END END AS payment_status,
       CASE WHEN outcome = 'accepted' THEN fee END AS payment_amount,
       CASE WHEN outcome = 'accepted' THEN concat_ws(' | ',
         CASE WHEN college <> '' THEN 'College: ' || college END,
         CASE WHEN city <> '' THEN 'City: ' || city END,
         CASE WHEN phone <> '' THEN 'Phone: ' || phone END,
         CASE WHEN year <> '' THEN 'Year: ' || year END,
         CASE WHEN skills <> '' THEN 'Skills: ' || skills END,
         CASE WHEN note <> '' THEN 'Note: ' || note END) END AS notes
FROM o
"""


def autofill_attempts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Registration form fields filled from the student's profile where left empty."""
    t = Tables(spark, base, store)
    return R.autofill_attempts(t.attempts, t.user_profiles).select(
        "attempt_id", "college", "city", "phone", "year", "gender", "from_profile"
    )


AUTOFILL_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM attempts ORDER BY id)
SELECT a.id AS attempt_id,
  CASE WHEN a.college IS NULL OR a.college = '' THEN p.college ELSE a.college END AS college,
  CASE WHEN a.city IS NULL OR a.city = '' THEN p.city ELSE a.city END AS city,
  CASE WHEN a.phone IS NULL OR a.phone = '' THEN p.phone ELSE a.phone END AS phone,
  CASE WHEN a.year IS NULL OR a.year = '' THEN p.year ELSE a.year END AS year,
  CASE WHEN a.gender IS NULL OR a.gender = '' THEN p.gender ELSE a.gender END AS gender,
  ((CASE WHEN (a.college IS NULL OR a.college = '') AND p.college IS NOT NULL THEN 1 ELSE 0 END)
   + (CASE WHEN (a.city IS NULL OR a.city = '') AND p.city IS NOT NULL THEN 1 ELSE 0 END)
   + (CASE WHEN (a.phone IS NULL OR a.phone = '') AND p.phone IS NOT NULL THEN 1 ELSE 0 END)
   + (CASE WHEN (a.year IS NULL OR a.year = '') AND p.year IS NOT NULL THEN 1 ELSE 0 END)
   + (CASE WHEN (a.gender IS NULL OR a.gender = '') AND p.gender IS NOT NULL THEN 1 ELSE 0 END))::INTEGER AS from_profile
FROM a LEFT JOIN user_profiles p ON p.user_id = a.student_id
"""


def backfill_notes(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Form fields recovered from the labelled notes of older registrations."""
    t = Tables(spark, base, store)
    return R.backfill_notes(t.registrations)


BACKFILL_NOTES_SQL = """
WITH r AS (
  SELECT *, (reg_phone IS NULL OR reg_phone = '') AND notes IS NOT NULL AND notes <> '' AS q,
         string_split(notes, ' | ') AS parts FROM registrations),
f AS (
  SELECT id, reg_college, reg_city, reg_phone, reg_year, reg_skills, reg_note,
    CASE WHEN q THEN substr(list_filter(parts, lambda x: starts_with(x, 'College: '))[1], 10) END AS c1,
    CASE WHEN q THEN substr(list_filter(parts, lambda x: starts_with(x, 'City: '))[1], 7) END AS c2,
    CASE WHEN q THEN substr(list_filter(parts, lambda x: starts_with(x, 'Phone: '))[1], 8) END AS c3,
    CASE WHEN q THEN substr(list_filter(parts, lambda x: starts_with(x, 'Year: '))[1], 7) END AS c4,
    CASE WHEN q THEN substr(list_filter(parts, lambda x: starts_with(x, 'Skills: '))[1], 9) END AS c5,
    CASE WHEN q THEN substr(list_filter(parts, lambda x: starts_with(x, 'Note: '))[1], 7) END AS c6
  FROM r)
SELECT id AS registration_id, coalesce(reg_college, c1) AS reg_college, coalesce(reg_city, c2) AS reg_city,
  coalesce(reg_phone, c3) AS reg_phone, coalesce(reg_year, c4) AS reg_year,
  coalesce(reg_skills, c5) AS reg_skills, coalesce(reg_note, c6) AS reg_note,
  ((reg_college IS NULL AND c1 IS NOT NULL)::INTEGER + (reg_city IS NULL AND c2 IS NOT NULL)::INTEGER
   + (reg_phone IS NULL AND c3 IS NOT NULL)::INTEGER + (reg_year IS NULL AND c4 IS NOT NULL)::INTEGER
   + (reg_skills IS NULL AND c5 IS NOT NULL)::INTEGER + (reg_note IS NULL AND c6 IS NOT NULL)::INTEGER)::INTEGER AS filled
FROM f
"""


def extract_payment_proofs(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Decoded image proofs attached to payment submissions."""
    t = Tables(spark, base, store)
    return R.extract_payment_proofs(t.payment_actions)


def review_payments(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Payment state of each registration after the logged submissions and decisions.

    Publishes the next registrations version with the folded state and the key of
    the proof of the last counted submission ('' when it had none).
    """
    t = Tables(spark, base, store)
    store = store or TableStore.new(spark)
    proofs = R.extract_payment_proofs(t.payment_actions)
    folded = R.review_payments(t.registrations, t.payment_actions, t.campus_events, proofs)
    reviewed = store.stage("payment_reviews", folded, "review_payments")
    changed = ["payment_status", "utr_number", "payment_time", "approved_by", "approved_at",
               "rejection_reason", "payment_screenshot"]
    nxt = rows_with_changes(t.registrations, reviewed.withColumnRenamed("registration_id", "id"), "id", changed)
    store.write("registrations", nxt, "review_payments")
    return reviewed.select(
        "registration_id", "payment_status", "utr_number", "payment_time", "approved_by",
        "approved_at", "rejection_reason", "applied",
    )


def owned_changes(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Event and payment changes split into owned ones and ones to report as not found."""
    t = Tables(spark, base, store)
    return R.owned_changes(t.api_requests, t.payment_actions, t.campus_events, t.registrations)


OWNED_CHANGES_SQL = """
SELECT 'api_requests' AS source, q.id AS change_id,
       CASE WHEN q.actor_id IS NOT NULL AND q.actor_id = e.organizer_id THEN 'owned' ELSE 'not_found' END AS verdict
FROM api_requests q LEFT JOIN campus_events e ON e.id = q.target_id
WHERE q.kind IN ('event_patch', 'event_delete', 'boost_request') AND q.target_id IS NOT NULL
UNION ALL
SELECT 'payment_actions', a.id,
       CASE WHEN a.actor_id IS NOT NULL AND a.actor_id = e.organizer_id THEN 'owned' ELSE 'not_found' END
FROM (SELECT DISTINCT ON (id) * FROM payment_actions WHERE action IN ('approve', 'reject') ORDER BY id) a
LEFT JOIN registrations r ON r.id = a.registration_id
LEFT JOIN campus_events e ON e.id = r.event_id
"""


REVIEW_PAYMENTS_SQL = r"""
WITH a AS (SELECT DISTINCT ON (id) * FROM payment_actions WHERE action IN ('submit', 'approve', 'reject') ORDER BY id),
r AS (
  SELECT g.id AS rid, g.student_id, g.payment_status AS s0, g.utr_number AS utr0, g.payment_time AS pt0,
         g.approved_by AS by0, g.approved_at AS at0, g.rejection_reason AS reason0, e.organizer_id AS owner
  FROM registrations g LEFT JOIN campus_events e ON e.id = g.event_id),
el AS (
  SELECT a.id, a.ts, a.registration_id, a.actor_id, a.action, a.reason,
         regexp_replace(coalesce(a.utr_number, ''), '^\s+|\s+$', '', 'g') AS utr, r.*
  FROM a JOIN r ON r.rid = a.registration_id
  WHERE (a.action = 'submit' AND a.actor_id = r.student_id) OR (a.action <> 'submit' AND a.actor_id = r.owner)),
p AS (
  SELECT *, last_value(CASE WHEN action <> 'submit' THEN action END IGNORE NULLS) OVER (
      PARTITION BY registration_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM el),
c AS (
  SELECT *, CASE WHEN action <> 'submit' THEN true
                 ELSE utr <> '' AND CASE WHEN prior IS NOT NULL THEN prior = 'reject'
                                         ELSE coalesce(s0 NOT IN ('confirmed', 'free_confirmed'), true) END END AS counted
  FROM p),
last_any AS (SELECT DISTINCT ON (registration_id) registration_id, action FROM c WHERE counted
             ORDER BY registration_id, ts DESC, id DESC),
last_submit AS (SELECT DISTINCT ON (registration_id) registration_id, utr, ts FROM c WHERE counted AND action = 'submit'
                ORDER BY registration_id, ts DESC, id DESC),
last_decision AS (SELECT DISTINCT ON (registration_id) registration_id, action, actor_id, ts, reason FROM c
                  WHERE counted AND action <> 'submit' ORDER BY registration_id, ts DESC, id DESC),
g AS (SELECT registration_id, any_value(s0) AS s0, any_value(utr0) AS utr0, any_value(pt0) AS pt0,
             any_value(by0) AS by0, any_value(at0) AS at0, any_value(reason0) AS reason0,
             count(*) FILTER (WHERE counted)::INTEGER AS applied
      FROM c GROUP BY registration_id)
SELECT g.registration_id,
  CASE WHEN la.action IS NULL THEN g.s0 WHEN la.action = 'submit' THEN 'payment_submitted'
       WHEN la.action = 'approve' THEN 'confirmed' ELSE 'rejected' END AS payment_status,
  CASE WHEN ls.registration_id IS NULL THEN g.utr0 ELSE ls.utr END AS utr_number,
  CASE WHEN ls.registration_id IS NULL THEN g.pt0 ELSE ls.ts END AS payment_time,
  CASE WHEN ld.registration_id IS NULL THEN g.by0 WHEN ld.action = 'approve' THEN ld.actor_id END AS approved_by,
  CASE WHEN ld.registration_id IS NULL THEN g.at0 ELSE ld.ts END AS approved_at,
  CASE WHEN ld.registration_id IS NULL THEN g.reason0 WHEN ld.action = 'reject' THEN coalesce(ld.reason, 'Payment not verified') END AS rejection_reason,
  g.applied
FROM g LEFT JOIN last_any la USING (registration_id) LEFT JOIN last_submit ls USING (registration_id)
LEFT JOIN last_decision ld USING (registration_id)
"""


EXTRACT_PAYMENT_PROOFS_SQL = r"""
WITH a AS (SELECT DISTINCT ON (id) * FROM payment_actions ORDER BY id),
s AS (SELECT id, registration_id, screenshot_base64 AS s FROM a
      WHERE action = 'submit' AND starts_with(screenshot_base64, 'data:image') AND strpos(screenshot_base64, ',') > 0),
d AS (SELECT id, registration_id,
        CASE WHEN contains(split_part(s, ',', 1), 'jpeg') THEN 'jpg' ELSE 'png' END AS extension,
        TRY(from_base64(regexp_replace(substr(s, strpos(s, ',') + 1), '[^A-Za-z0-9+/=]', '', 'g'))) AS bytes
      FROM s)
SELECT id AS action_id, registration_id, extension, bytes, octet_length(bytes)::INTEGER AS byte_count
FROM d WHERE bytes IS NOT NULL
"""
