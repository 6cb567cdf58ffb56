"""Table loading report, snapshots and roster exports."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.analytics import roster_rows
from campusflow.session import work_dir
from campusflow.sources.rosters import read_rosters, write_rosters
from campusflow.sources.schemas import SCHEMAS, SIDE_SCHEMAS
from campusflow.sources.snapshot import absent_rows, export_tables, read_snapshot
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables, table_profile

# Save time of the snapshot job.
AS_OF = "2026-06-01T00:00:00Z"


def load_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every raw table read with its declared schema: rows, columns and NULL cells each.

    The typed tables are also registered as temporary views under their own names
    for the SQL and jobs that follow in the same session.
    """
    t = Tables(spark, base)
    t.register()
    return reduce(lambda a, b: a.unionByName(b), [table_profile(name, t[name]) for name in SCHEMAS])


def _null_sum(table: str) -> str:
    cols = " + ".join(f'count(*) FILTER (WHERE "{f.name}" IS NULL)' for f in SCHEMAS[table].fields)
    return (
        f"SELECT '{table}' AS table_name, count(*)::BIGINT AS row_count, "
        f"{len(SCHEMAS[table].fields)}::INTEGER AS column_count, ({cols})::BIGINT AS null_cells FROM {table}"
    )


LOAD_TABLES_SQL = "\nUNION ALL\n".join(_null_sum(t) for t in SCHEMAS)


def export_snapshot(spark: SparkSession, base: str, root: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Dump every table into one snapshot folder stamped with the save time, then read it back."""
    t = Tables(spark, base, store)
    root = root or f"{work_dir(spark)}/snapshots"
    path = export_tables(spark, {name: t[name] for name in SCHEMAS}, root, AS_OF)
    back = read_snapshot(spark, path, SCHEMAS)
    saved = F.to_timestamp(F.lit(AS_OF))
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), saved.alias("saved_at"))
         for name, df in back.items()],
    )


EXPORT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS saved_at FROM {t}"
    for t in SCHEMAS
)


def restore_snapshot(spark: SparkSession, base: str, path: str, store: TableStore | None = None) -> DataFrame:
    """Rows that a snapshot has and the live tables lost are added; publishes the tables they belong to.

    Live rows stay as they are. The whole snapshot is read before any table changes, so a value that
    doesn't fit its column stops the job and leaves all tables alone. Returns one row per table of the
    snapshot: rows saved, live rows before, and rows restored.
    """
    store = store or TableStore.new(spark)
    t, label = Tables(spark, base, store), "restore_snapshot"
    saved = {name: store.stage(f"saved_{name}", df, label) for name, df in read_snapshot(spark, path, SCHEMAS | SIDE_SCHEMAS).items()}
    parts = {name: store.put_append(name, absent_rows(t[name], df), label, t.parts(name)) for name, df in saved.items()}
    figures = ("snapshot_rows", "kept", "restored")
    counts = [
        df.agg(F.lit(name).alias("table_name"), *[(F.count("*") if c == figure else F.lit(0)).cast("bigint").alias(c) for c in figures])
        for name, df in saved.items() for figure, df in zip(figures, (df, t[name], spark.read.parquet(parts[name][-1])), strict=True)]
    report = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in figures])
    told = store.stage("restored_rows", report, label)
    store.commit(label, parts)
    return told


def export_rosters(spark: SparkSession, base: str, path: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Write one registration roster per event as CSV and return the rows read back."""
    t = Tables(spark, base, store)
    path = path or f"{work_dir(spark)}/rosters/run={uuid.uuid4().hex[:12]}"
    rows = roster_rows(t.campus_events, t.registrations, t.users, t.team_members)
    write_rosters(rows, path)
    back = read_rosters(spark, path)
    return back.select(
        "event_id", "slug", "position", "registration_id", "student_name", "student_email", "phone", "college",
        "year", "team_members_list", "payment_status", "registration_date",
    )


EXPORT_ROSTERS_SQL = """
WITH r AS (
  SELECT r.event_id,
    coalesce(nullif(lower(trim(regexp_replace(e.name, '[^A-Za-z0-9]+', '-', 'g'), '-')), ''), 'event') AS slug,
    r.id AS registration_id, u.name AS student_name, u.email AS student_email, r.reg_phone AS phone,
    r.reg_college AS college, r.reg_year AS year,
    coalesce((SELECT string_agg(CASE WHEN m.college IS NULL OR m.college = '' THEN m.name || ' (' || m.email || ')'
                                     ELSE m.name || ' (' || m.email || ', ' || m.college || ')' END,
                                '; ' ORDER BY m.created_at, m.id)
              FROM team_members m WHERE m.registration_id = r.id), '') AS team_members_list,
    r.payment_status, r.created_at AS registration_date
  FROM registrations r JOIN users u ON u.id = r.student_id JOIN campus_events e ON e.id = r.event_id)
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY registration_date DESC, registration_id)::INTEGER AS position
FROM r
"""
