"""Jobs that bring rows of the older generation into the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import migration as M
from campusflow.sources.legacy import conform
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


def conform_legacy_tables(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every older row on the current schema, as the account and profile, event or registration it is."""
    return conform(Tables(spark, base, store).old_rows)


def migrate_legacy_tables(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Older accounts, events and registrations added where absent; publishes the four tables.

    Current rows stay as they are. Rows that cannot be moved are kept whole in ``old_rows_refused``
    with the outcome that stopped them, so they can be mended and moved later. Running the
    job again on the same store inserts nothing. Returns one row per older row: its outcome and the
    current row that stands for it.
    """
    t = Tables(spark, base, store)
    store = store or TableStore.new(spark)
    label = "migrate_legacy_tables"
    conformed = conform(t.old_rows)
    accounts = store.stage("moved_accounts", M.settle_accounts(conformed, t.users), label)
    events = store.stage("moved_events", M.settle_events(conformed, accounts, t.campus_events), label)
    regs = M.settle_registrations(conformed, accounts, events, t.campus_events, t.registrations)
    fates = store.stage("moved_rows", accounts.unionByName(events).unionByName(regs), label)
    refused = t.old_rows.join(fates.filter(F.col("outcome").isin(*M.REFUSED)).select("source", "id", "outcome"), ["source", "id"])
    store.commit(label, {
        table: store.put_append(table, rows, label, t.parts(table)) for table, rows in M.moved_rows(conformed, fates).items()
    } | {"old_rows_refused": store.put("old_rows_refused", refused, label)})
    return fates


MIGRATE_LEGACY_TABLES_SQL = """
WITH a AS (
  SELECT source, id, source = 'student' AS later, CASE source WHEN 'student' THEN student.email ELSE organizer.email END AS email,
    CASE source WHEN 'student' THEN coalesce(student.first_name, student.last_name) ELSE organizer.college_name END IS NOT NULL AS named
  FROM old_rows WHERE source IN ('organizer', 'student')),
f AS (SELECT DISTINCT ON (email) email, id AS first FROM a WHERE named AND email IS NOT NULL ORDER BY email, later, id),
u AS (SELECT email, min(id) AS held FROM users GROUP BY email),
accounts AS (
  SELECT source, a.id, CASE WHEN NOT named OR a.email IS NULL THEN 'invalid' WHEN held IS NOT NULL OR first <> a.id THEN 'existing'
                            ELSE 'inserted' END AS outcome,
    CASE WHEN named THEN coalesce(held, first) END AS target_id
  FROM a LEFT JOIN f ON f.email = a.email LEFT JOIN u ON u.email = a.email),
events AS (
  SELECT source, id, CASE
      WHEN id IN (SELECT id FROM campus_events) THEN 'existing'
      WHEN event.name IS NULL OR event.college IS NULL OR event.city IS NULL OR try_cast(event.start_date AS TIMESTAMP) IS NULL THEN 'invalid'
      WHEN coalesce(event.organizer_id NOT IN (SELECT id FROM accounts WHERE source = 'organizer' AND target_id IS NOT NULL), true) THEN 'orphan'
      ELSE 'inserted' END AS outcome
  FROM old_rows WHERE source = 'event'),
r AS (
  SELECT o.id, e.id AS event_id, s.target_id AS account
  FROM old_rows o
  LEFT JOIN (SELECT id FROM campus_events UNION SELECT id FROM events WHERE outcome = 'inserted') e ON e.id = o.registration.event_id
  LEFT JOIN accounts s ON s.source = 'student' AND s.id = o.registration.student_id
  WHERE o.source = 'registration'),
p AS (
  SELECT r.id, event_id IS NULL OR account IS NULL AS orphan,
    coalesce((SELECT min(g.id) FROM registrations g WHERE g.event_id = r.event_id AND g.student_id = r.account),
             min(r.id) OVER (PARTITION BY event_id, account)) AS target_id FROM r)
SELECT source, id, outcome, target_id FROM accounts
UNION ALL SELECT source, id, outcome, CASE WHEN outcome IN ('existing', 'inserted') THEN id END FROM events
UNION ALL SELECT 'registration', id, CASE WHEN orphan THEN 'orphan' WHEN target_id = id THEN 'inserted' ELSE 'existing' END,
  CASE WHEN NOT orphan THEN target_id END FROM p
"""
