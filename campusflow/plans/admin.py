"""Account, event-administration and maintenance jobs, each publishing the tables it changes.

Each job writes its decisions first and builds the next table versions from the
written decisions, so the decisions are computed once. Versions are labelled by
the job, so rerunning a job replaces its own versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import accounts as AC
from campusflow.operators import event_admin as EA
from campusflow.operators import lifecycle as L
from campusflow.operators.audit import DOMAINS, PRIMARY_KEYS, REFERENCES, UNIQUE, check_constraints
from campusflow.operators.payments import approval_status
from campusflow.functions.tables import rows_with_changes, stable_id
from campusflow.sources.schemas import REQUIRED, SCHEMAS, USER_PROFILES
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables

# The time the maintenance sweep runs as.
AS_OF = "2026-06-01T00:00:00Z"


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore.new(spark)


def seed_users_by_email(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Next users version from signup requests: existing accounts win, then the earliest request."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    seeded = AC.seed_users_by_email(t.users, t.api_requests)
    seeded = store.stage("seeded_users", seeded, "seed_users_by_email")
    new_users = seeded.filter(F.col("source") == "incoming").join(
        t.api_requests.select(F.col("id").alias("request_id"), "ts"), "request_id", "inner"
    ).select(
        "id", "email", "name", F.lit(None).cast("string").alias("avatar_url"), F.lit("local").alias("auth_provider"),
        F.lit(None).cast("string").alias("external_id"), "role", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    store.commit("seed_users_by_email", {
        "users": store.put_append("users", new_users, "seed_users_by_email", t.parts("users")),
    })
    return seeded


SEED_USERS_BY_EMAIL_SQL = """
WITH s AS (SELECT id, ts, body['email'] AS email, body['name'] AS name, body['role'] AS role
           FROM api_requests WHERE kind = 'signup'),
f AS (SELECT * FROM s WHERE email IS NOT NULL AND email <> '' AND email NOT IN (SELECT email FROM users)),
w AS (SELECT DISTINCT ON (email) * FROM f ORDER BY email, ts, id)
SELECT email, id, name, role, 'existing' AS source, NULL::BIGINT AS request_id FROM users
UNION ALL
SELECT email, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
         || '-' || substr(h, 21, 12), name, role, 'incoming', id
FROM (SELECT *, sha256('account:' || CAST(id AS VARCHAR)) AS h FROM w)
"""


def intake_accounts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Signups validated; created accounts and their profiles are published."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    decided = AC.intake_accounts(t.api_requests, t.users)
    decided = store.stage("signup_decisions", decided, "intake_accounts")
    created = decided.filter(F.col("outcome") == "created").withColumn("id", stable_id("account", "request_id"))
    users = created.select(
        "id", "email", "name", F.lit(None).cast("string").alias("avatar_url"), F.lit("local").alias("auth_provider"),
        F.lit(None).cast("string").alias("external_id"), "role", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    given = {"user_id": F.col("id"), "phone": F.col("phone"), "college": F.col("college"), "city": F.col("city"),
             "organization": F.col("organization"), "contact_email": F.col("contact_email"),
             "verified": F.lit(False), "created_at": F.col("ts"), "updated_at": F.col("ts")}
    profiles = created.select(*[
        given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_PROFILES.fields
    ])
    store.commit("intake_accounts", {
        "users": store.put_append("users", users, "intake_accounts", t.parts("users")),
        "user_profiles": store.put_append(
            "user_profiles", profiles, "intake_accounts", t.parts("user_profiles")
        ),
    })
    return decided.drop("ts")


INTAKE_ACCOUNTS_SQL = """
WITH s AS (
  SELECT id, ts, CASE WHEN body['role'] = 'organizer' THEN 'organizer' ELSE 'student' END AS role,
         body['email'] AS email, body['name'] AS name, body['college'] AS college, body['city'] AS city,
         body['phone'] AS phone, body['organization'] AS organization,
         coalesce(body['name'], '') <> '' AND coalesce(body['email'], '') <> ''
           AND coalesce(body['college'], '') <> '' AND coalesce(body['city'], '') <> '' AS complete
  FROM api_requests WHERE kind = 'signup'),
w AS (SELECT DISTINCT ON (email) id FROM s WHERE complete AND email NOT IN (SELECT email FROM users)
      ORDER BY email, ts, id),
o AS (SELECT s.*, CASE WHEN NOT complete THEN 'missing_fields' WHEN s.id IN (SELECT id FROM w) THEN 'created'
                       ELSE 'email_taken' END AS outcome FROM s)
SELECT id AS request_id, outcome, role,
  CASE WHEN outcome = 'created' THEN email END AS email,
  CASE WHEN outcome = 'created' THEN name END AS name,
  CASE WHEN outcome = 'created' THEN college END AS college,
  CASE WHEN outcome = 'created' THEN city END AS city,
  CASE WHEN outcome = 'created' AND phone <> '' THEN phone END AS phone,
  CASE WHEN outcome = 'created' AND role = 'organizer' THEN
    CASE WHEN organization IS NULL OR organization = '' THEN name ELSE organization END END AS organization,
  CASE WHEN outcome = 'created' AND role = 'organizer' THEN email END AS contact_email
FROM o
"""


def upsert_profiles(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Profile edits merged field by field; publishes user_profiles and users."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    merged = AC.upsert_profiles(t.api_requests, t.users, t.user_profiles)
    merged = store.stage("profile_merges", merged, "upsert_profiles")
    changed = merged.withColumnRenamed("user_id", "__uid")
    old = t.user_profiles
    kept = old.join(changed.select("__uid"), old["user_id"] == F.col("__uid"), "left_anti")
    updated = old.join(changed, old["user_id"] == F.col("__uid"), "inner").select(*[
        changed[c].alias(c) if c in AC.PROFILE_FIELDS else F.col("edited_at").alias(c) if c == "updated_at" else old[c]
        for c in old.columns
    ])
    inserted = changed.filter("created").select(*[
        (F.col("__uid") if f.name == "user_id" else F.col(f.name) if f.name in AC.PROFILE_FIELDS
         else F.lit(False) if f.name == "verified" else F.col("edited_at") if f.name in ("created_at", "updated_at")
         else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in USER_PROFILES.fields
    ])
    renamed = rows_with_changes(t.users, merged.select(F.col("user_id").alias("id"), "name"), "id", ["name"])
    store.commit("upsert_profiles", {
        "user_profiles": store.put("user_profiles", kept.unionByName(updated, True).unionByName(inserted, True), "upsert_profiles"),
        "users": store.put("users", renamed, "upsert_profiles"),
    })
    return merged.drop("edited_at")


def _profile_sql() -> str:
    fields = AC.PROFILE_FIELDS
    latest = ",\n".join(
        f"  (SELECT p.v FROM pairs p WHERE p.user_id = a.user_id AND p.k = '{f}' ORDER BY p.ts DESC, p.id DESC LIMIT 1) AS n_{f}"
        for f in ("name", *fields)
    )
    cols = ",\n".join(f"  coalesce(n.n_{f}, pr.{f}) AS {f}" for f in fields)
    return f"""
WITH e AS (SELECT q.* FROM api_requests q JOIN users u ON u.id = q.actor_id WHERE q.kind = 'profile_update'),
pairs AS (SELECT actor_id AS user_id, ts, id, unnest(map_keys(body)) AS k, unnest(map_values(body)) AS v FROM e),
pairs2 AS (SELECT * FROM pairs WHERE v IS NOT NULL AND (k <> 'name' OR v <> '')),
a AS (SELECT DISTINCT actor_id AS user_id FROM e),
n AS (SELECT a.user_id,
{latest.replace('FROM pairs p', 'FROM pairs2 p')}
  FROM a)
SELECT n.user_id, coalesce(n.n_name, u.name) AS name,
{cols},
  pr.user_id IS NULL AS created
FROM n JOIN users u ON u.id = n.user_id LEFT JOIN user_profiles pr ON pr.user_id = n.user_id
"""


UPSERT_PROFILES_SQL = _profile_sql()


def merge_accounts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Seed accounts merged into accounts by email, with a policy per column; publishes users and profiles."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    merged = store.stage("merged_accounts", AC.merge_accounts(t.users, t.user_profiles, t.account_seeds), "merge_accounts")
    now = F.current_timestamp()
    new_users = merged.filter("created").select(
        F.col("user_id").alias("id"), "email", "name", F.lit(None).cast("string").alias("avatar_url"),
        F.lit("local").alias("auth_provider"), F.lit(None).cast("string").alias("external_id"), "role",
        now.alias("created_at"), now.alias("updated_at"),
    )
    roles = merged.filter("NOT created").select(F.col("user_id").alias("id"), "role")
    overwritten = ["contact_email", *AC.SEED_FILL_ONLY]
    set_here = ["user_id", "phone", "college", "city", "verified", *overwritten]
    new_profiles = merged.filter("NOT has_profile").select(*[
        (F.col(f.name) if f.name in set_here else now if f.name in ("created_at", "updated_at") else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in USER_PROFILES.fields
    ])
    kept = rows_with_changes(t.user_profiles, merged.filter("has_profile"), "user_id", overwritten)
    store.commit("merge_accounts", {
        "users": store.put("users", rows_with_changes(t.users, roles, "id", ["role"]).unionByName(new_users, True), "merge_accounts"),
        "user_profiles": store.put("user_profiles", kept.unionByName(new_profiles, True), "merge_accounts"),
    })
    return merged.drop("has_profile")


def resolve_identities(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Provider logins matched, linked or turned into accounts; publishes users and profiles."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    resolved = AC.resolve_identities(t.api_requests, t.users)
    resolved = store.stage("identity_logins", resolved, "resolve_identities")
    users_path = store.put("users", AC.users_after_logins(t.users, resolved), "resolve_identities")
    new_profiles = resolved.filter(F.col("outcome") == "created").select(*[
        (F.col("user_id") if f.name == "user_id" else F.lit(False) if f.name == "verified"
         else F.col("ts") if f.name in ("created_at", "updated_at") else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in USER_PROFILES.fields
    ])
    store.commit("resolve_identities", {
        "users": users_path,
        "user_profiles": store.put("user_profiles", t.user_profiles.unionByName(new_profiles, True), "resolve_identities"),
    })
    return resolved.select("request_id", "outcome", "user_id", "external_id", "avatar_url", "role")


def link_identities(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Provider ids attached to signed-in accounts; publishes users."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    links = AC.link_identities(t.api_requests, t.users)
    links = store.stage("identity_links", links, "link_identities")
    store.write("users", AC.users_after_links(t.users, links), "link_identities")
    return links.select("request_id", "user_id", "outcome")


def intake_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Event creation requests validated under current rules; created events published."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    decided = EA.intake_events(t.api_requests, approval_status(t.settings))
    decided = store.stage("event_intake", decided, "intake_events")
    store.commit("intake_events", {
        "campus_events": store.put_append(
            "campus_events", EA.new_event_rows(decided), "intake_events", t.parts("campus_events")
        ),
    })
    return decided.select(
        "request_id", "outcome", "missing", "organizer_id", "name", "event_type", "max_registrations", "is_paid",
        "registration_fee", "mode", "participation_type", "min_team_size", "max_team_size", "status",
    )


def intake_events_legacy(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Event creation requests validated under older rules; created events published."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    decided = EA.intake_events_legacy(t.api_requests, t.user_profiles)
    decided = store.stage("event_intake_legacy", decided, "intake_events_legacy")
    store.commit("intake_events_legacy", {
        "campus_events": store.put_append(
            "campus_events", EA.new_event_rows(decided), "intake_events_legacy", t.parts("campus_events")
        ),
    })
    return decided.select(
        "request_id", "outcome", "missing", "status", "max_registrations", "registration_fee",
        "min_team_size", "max_team_size", "mode", "upi_id",
    )


INTAKE_EVENTS_LEGACY_SQL = """
WITH q AS (SELECT r.*, p.upi_id AS pupi FROM api_requests r LEFT JOIN user_profiles p ON p.user_id = r.actor_id
           WHERE r.kind = 'event_create'),
m AS (SELECT *, CASE WHEN coalesce(body['name'], '') = '' THEN 'name'
                     WHEN coalesce(body['event_type'], '') = '' THEN 'event_type'
                     WHEN coalesce(body['event_date'], '') = '' THEN 'event_date'
                     WHEN coalesce(body['college'], '') = '' THEN 'college'
                     WHEN coalesce(body['city'], '') = '' THEN 'city' END AS missing FROM q)
SELECT id AS request_id, CASE WHEN missing IS NULL THEN 'created' ELSE 'rejected' END AS outcome, missing,
  CASE WHEN missing IS NULL THEN coalesce(body['status'], 'draft') END AS status,
  CASE WHEN missing IS NULL THEN CASE WHEN body['max_registrations'] IS NULL THEN 200 ELSE TRY_CAST(trim(body['max_registrations']) AS INTEGER) END END AS max_registrations,
  CASE WHEN missing IS NULL THEN CASE WHEN body['registration_fee'] IS NULL THEN 0 ELSE TRY_CAST(trim(body['registration_fee']) AS BIGINT) END END AS registration_fee,
  CASE WHEN missing IS NULL THEN CASE WHEN body['min_team_size'] IS NULL THEN 1 ELSE TRY_CAST(trim(body['min_team_size']) AS INTEGER) END END AS min_team_size,
  CASE WHEN missing IS NULL THEN CASE WHEN body['max_team_size'] IS NULL THEN 4 ELSE TRY_CAST(trim(body['max_team_size']) AS INTEGER) END END AS max_team_size,
  CASE WHEN missing IS NULL THEN coalesce(body['mode'], 'Offline') END AS mode,
  CASE WHEN missing IS NULL THEN CASE WHEN coalesce(body['upi_id'], '') <> '' THEN body['upi_id']
                                      WHEN coalesce(pupi, '') <> '' THEN pupi ELSE '' END END AS upi_id
FROM m
"""


def patch_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Owner-only partial updates; publishes campus_events and the per-request verdicts."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    winners, verdicts = EA.patch_events(t.api_requests, t.campus_events)
    winners = store.stage("event_patches", winners, "patch_events")
    store.commit("patch_events", {
        "event_patch_verdicts": store.put("event_patch_verdicts", verdicts, "patch_events"),
        "campus_events": store.put("campus_events", EA.events_after_patches(t.campus_events, winners), "patch_events"),
    })
    return winners


PATCH_EVENTS_SQL = """
WITH q AS (
  SELECT r.id, r.ts, r.target_id, r.body FROM api_requests r JOIN campus_events e ON e.id = r.target_id
  WHERE r.kind = 'event_patch' AND e.organizer_id = r.actor_id),
kv AS (SELECT id, ts, target_id, unnest(map_keys(body)) AS k, unnest(map_values(body)) AS v FROM q),
ok AS (SELECT * FROM kv WHERE k IN ('name', 'event_type', 'description', 'venue', 'mode', 'event_date', 'end_date',
  'duration_hrs', 'registration_deadline', 'min_team_size', 'max_team_size', 'max_registrations', 'registration_fee',
  'prize_pool', 'prize_1st', 'prize_2nd', 'prize_3rd', 'tracks', 'contact_email', 'contact_phone', 'website_url',
  'devfolio_url', 'upi_id', 'status'))
SELECT DISTINCT ON (target_id, k) target_id AS event_id, k AS field, v AS value, id AS request_id
FROM ok ORDER BY target_id, k, ts DESC, id DESC
"""


def delete_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Event deletions by owner with cascade; publishes events, registrations and members."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    decided = EA.delete_events(t.api_requests, t.campus_events, t.registrations, t.team_members, t.payments)
    decided = store.stage("event_deletions", decided, "delete_events")
    gone = decided.filter(F.col("outcome") == "deleted").select(F.col("event_id").alias("id"))
    events = t.campus_events.join(gone, "id", "left_anti")
    regs = t.registrations.join(gone.withColumnRenamed("id", "event_id"), "event_id", "left_anti")
    removed = t.registrations.join(gone.withColumnRenamed("id", "event_id"), "event_id", "left_semi")
    members = t.team_members.join(removed.select(F.col("id").alias("registration_id")), "registration_id", "left_anti")
    store.commit("delete_events", {
        "campus_events": store.put("campus_events", events, "delete_events"),
        "registrations": store.put("registrations", regs, "delete_events"),
        "team_members": store.put("team_members", members, "delete_events"),
    })
    return decided


DELETE_EVENTS_SQL = """
WITH q AS (SELECT r.id, r.ts, r.actor_id, r.target_id FROM api_requests r
           WHERE r.kind = 'event_delete' AND r.target_id IS NOT NULL),
j AS (SELECT q.*, coalesce(e.organizer_id = q.actor_id, false) AS owned,
        EXISTS (SELECT 1 FROM payments p WHERE p.event_id = q.target_id)
        OR EXISTS (SELECT 1 FROM payments p JOIN registrations r ON r.id = p.registration_id
                   WHERE r.event_id = q.target_id) AS blocked
      FROM q LEFT JOIN campus_events e ON e.id = q.target_id),
k AS (SELECT *, row_number() OVER (PARTITION BY target_id, owned ORDER BY ts, id) AS rn FROM j)
SELECT id AS request_id, target_id AS event_id,
  CASE WHEN NOT owned THEN 'not_found' WHEN blocked THEN 'blocked' WHEN rn = 1 THEN 'deleted' ELSE 'not_found' END AS outcome,
  CASE WHEN owned AND NOT blocked AND rn = 1 THEN (SELECT count(*) FROM registrations r WHERE r.event_id = target_id) ELSE 0 END::BIGINT AS registrations_removed,
  CASE WHEN owned AND NOT blocked AND rn = 1 THEN (SELECT count(*) FROM team_members m JOIN registrations r ON r.id = m.registration_id
                                                   WHERE r.event_id = target_id) ELSE 0 END::BIGINT AS members_removed
FROM k
"""


def approve_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Admin approvals; approved events become active and campus_events is published."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    decided = EA.approve_events(t.api_requests, t.users, t.campus_events)
    decided = store.stage("event_approvals", decided, "approve_events")
    changes = decided.filter(F.col("outcome") == "approved").select(
        F.col("event_id").alias("id"), F.lit("active").alias("status"), "updated_at"
    ).distinct()
    store.write("campus_events", rows_with_changes(t.campus_events, changes, "id", ["status", "updated_at"]), "approve_events")
    return decided


APPROVE_EVENTS_SQL = """
WITH q AS (SELECT r.id, r.ts, r.target_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.actor_id AND u.role = 'admin') THEN 'forbidden'
                  WHEN NOT EXISTS (SELECT 1 FROM campus_events e WHERE e.id = r.target_id) THEN 'not_found'
                  ELSE 'approved' END AS outcome
           FROM api_requests r WHERE r.kind = 'event_approve')
SELECT id AS request_id, target_id AS event_id, outcome,
  CASE WHEN outcome = 'approved' THEN max(ts) FILTER (WHERE outcome = 'approved') OVER (PARTITION BY target_id) END AS updated_at
FROM q
"""


def reassign_events(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Events moved to another organizer; publishes campus_events."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    moved = EA.reassign_events(t.api_requests, t.campus_events)
    moved = store.stage("event_reassignments", moved, "reassign_events")
    store.write("campus_events", rows_with_changes(t.campus_events, moved.withColumnRenamed("event_id", "id"), "id", ["organizer_id"]), "reassign_events")
    return moved


REASSIGN_EVENTS_SQL = """
WITH q AS (SELECT id, ts, body['event_name'] AS n, body['organizer_id'] AS o FROM api_requests WHERE kind = 'event_reassign'),
m AS (SELECT e.id AS event_id, q.o, q.id AS rid, q.ts FROM campus_events e JOIN q ON q.n = '*' OR q.n = e.name)
SELECT DISTINCT ON (event_id) event_id, o AS organizer_id, rid AS request_id FROM m ORDER BY event_id, ts DESC, rid DESC
"""


def hourly_maintenance(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """The hourly sweep at a fixed time; publishes campus_events."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    swept = L.hourly_maintenance(t.campus_events, AS_OF)
    store.write("campus_events", swept, "hourly_maintenance")
    return store.read("campus_events", "hourly_maintenance").select(
        F.col("id").alias("event_id"), "registration_status", "is_visible", "is_boosted"
    )


HOURLY_MAINTENANCE_SQL = """
SELECT id AS event_id,
  CASE WHEN registration_deadline < TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 'closed' ELSE registration_status END AS registration_status,
  CASE WHEN event_date < TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN false ELSE is_visible END AS is_visible,
  CASE WHEN boost_expiry < TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN false ELSE is_boosted END AS is_boosted
FROM campus_events
"""


def refresh_capacity(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Registration counters recounted and full events marked; publishes campus_events."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    store.write("campus_events", L.refresh_capacity(t.campus_events, t.registrations), "refresh_capacity")
    return store.read("campus_events", "refresh_capacity").select(
        F.col("id").alias("event_id"), "current_registrations", "registration_status"
    )


REFRESH_CAPACITY_SQL = """
SELECT e.id AS event_id, count(r.id)::INTEGER AS current_registrations,
  CASE WHEN e.registration_status = 'open' AND e.max_registrations > 0 AND count(r.id) >= e.max_registrations
       THEN 'full' ELSE e.registration_status END AS registration_status
FROM campus_events e LEFT JOIN registrations r ON r.event_id = e.id
GROUP BY e.id, e.registration_status, e.max_registrations
"""


def apply_views(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Logged views added to each event's counter; publishes campus_events."""
    t = Tables(spark, base, store)
    store = _store(spark, store)
    store.write("campus_events", L.events_after_views(t.campus_events, t.view_log), "apply_views")
    return store.read("campus_events", "apply_views").select(
        F.col("id").alias("event_id"), F.col("views").cast("bigint").alias("views")
    )


APPLY_VIEWS_SQL = """
SELECT e.id AS event_id, (e.views + (SELECT count(DISTINCT v.id) FROM view_log v WHERE v.event_id = e.id))::BIGINT AS views
FROM campus_events e
"""


def audit_constraints(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Every key, uniqueness, not-null, domain and reference violation of the core tables."""
    t = Tables(spark, base, store)
    names = ["users", "user_profiles", "campus_events", "registrations", "team_members", "payments"]
    return check_constraints({n: t[n] for n in names})


def _audit_sql() -> str:
    parts = []

    def first(table: str) -> str:
        return SCHEMAS[table].fields[0].name

    for table, key in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, 'pk' AS rule, '{key}' AS column_name, min(CAST({first(table)} AS VARCHAR)) AS row_id, "
            f"CAST({key} AS VARCHAR) AS value FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
        )
    for table, groups in UNIQUE.items():
        for cols in groups:
            filled = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            value = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
            parts.append(
                f"SELECT '{table}', 'unique', '{','.join(cols)}', min(CAST({first(table)} AS VARCHAR)), {value} "
                f"FROM {table} WHERE {filled} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
            )
    for table, cols in REQUIRED.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}', 'not_null', '{c}', CAST({first(table)} AS VARCHAR), NULL FROM {table} WHERE {c} IS NULL"
            )
    for (table, c), allowed in DOMAINS.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(
            f"SELECT '{table}', 'enum', '{c}', CAST({first(table)} AS VARCHAR), CAST({c} AS VARCHAR) FROM {table} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})"
        )
    for table, c, target in REFERENCES:
        parts.append(
            f"SELECT '{table}', 'fk', '{c}', CAST({first(table)} AS VARCHAR), CAST({c} AS VARCHAR) FROM {table} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


AUDIT_CONSTRAINTS_SQL = _audit_sql()

INTAKE_EVENTS_SQL = """
WITH q AS (
  SELECT id, actor_id, body,
    list_filter([
      CASE WHEN trim(coalesce(body['name'], '')) = '' THEN 'name' END,
      CASE WHEN trim(coalesce(body['event_type'], '')) = '' THEN 'event_type' END,
      CASE WHEN trim(coalesce(body['college'], '')) = '' THEN 'college' END,
      CASE WHEN trim(coalesce(body['city'], '')) = '' THEN 'city' END,
      CASE WHEN trim(coalesce(body['event_date'], '')) = '' THEN 'event_date' END,
      CASE WHEN NOT coalesce(TRY_CAST(trim(body['max_registrations']) AS DOUBLE) > 0, false) THEN 'max_registrations' END
    ], lambda x: x IS NOT NULL) AS missing_list,
    coalesce(body['is_paid'] = 'true', false) AS paid
  FROM api_requests WHERE kind = 'event_create'),
v AS (
  SELECT *,
    TRY_CAST(trim(body['max_registrations']) AS INTEGER) AS cap,
    CASE WHEN paid THEN TRY_CAST(trim(CASE WHEN coalesce(body['registration_fee'], '') = '' THEN '0' ELSE body['registration_fee'] END) AS BIGINT) ELSE 0 END AS fee,
    CASE WHEN coalesce(body['min_team_size'], '') = '' OR coalesce(TRY_CAST(trim(body['min_team_size']) AS DOUBLE) = 0, false) THEN 1
         ELSE TRY_CAST(trim(body['min_team_size']) AS INTEGER) END AS tmin,
    CASE WHEN coalesce(body['max_team_size'], '') = '' OR coalesce(TRY_CAST(trim(body['max_team_size']) AS DOUBLE) = 0, false) THEN 4
         ELSE TRY_CAST(trim(body['max_team_size']) AS INTEGER) END AS tmax,
    CASE WHEN coalesce(body['mode'], '') = '' OR coalesce(TRY_CAST(trim(body['mode']) AS DOUBLE) = 0, false) THEN 'Offline' ELSE body['mode'] END AS mode,
    CASE WHEN coalesce(body['participation_type'], '') = '' OR coalesce(TRY_CAST(trim(body['participation_type']) AS DOUBLE) = 0, false) THEN 'individual'
         ELSE body['participation_type'] END AS ptype,
    TRY_CAST(body['event_date'] AS TIMESTAMPTZ) AS edate
  FROM q),
o AS (
  SELECT *, CASE WHEN len(missing_list) > 0 THEN 'rejected'
                 WHEN cap IS NULL OR fee IS NULL OR tmin IS NULL OR tmax IS NULL OR edate IS NULL THEN 'error'
                 ELSE 'created' END AS outcome FROM v),
s AS (SELECT CASE WHEN json_valid(value) AND json_extract_string(value, '$.mode') = 'active' THEN 'active'
                  ELSE 'pending_review' END AS status FROM settings WHERE key = 'event_approval_mode')
SELECT id AS request_id, outcome, CASE WHEN outcome = 'rejected' THEN array_to_string(missing_list, ', ') END AS missing,
  CASE WHEN outcome = 'created' THEN actor_id END AS organizer_id,
  CASE WHEN outcome = 'created' THEN body['name'] END AS name,
  CASE WHEN outcome = 'created' THEN body['event_type'] END AS event_type,
  CASE WHEN outcome = 'created' THEN cap END AS max_registrations,
  CASE WHEN outcome = 'created' THEN paid END AS is_paid,
  CASE WHEN outcome = 'created' THEN fee END AS registration_fee,
  CASE WHEN outcome = 'created' THEN mode END AS mode,
  CASE WHEN outcome = 'created' THEN ptype END AS participation_type,
  CASE WHEN outcome = 'created' THEN tmin END AS min_team_size,
  CASE WHEN outcome = 'created' THEN tmax END AS max_team_size,
  CASE WHEN outcome = 'created' THEN coalesce((SELECT status FROM s), 'pending_review') END AS status
FROM o
"""

LINK_IDENTITIES_SQL = """
WITH q AS (SELECT id, ts, actor_id AS user_id, body['external_id'] AS x FROM api_requests WHERE kind = 'identity_link'),
k AS (
  SELECT q.*, coalesce(q.user_id IN (SELECT id FROM users WHERE id IS NOT NULL), false) AS known,
         EXISTS (SELECT 1 FROM users u WHERE u.external_id = q.x AND u.id <> q.user_id) AS held
  FROM q),
c AS (
  SELECT DISTINCT ON (x) x, user_id AS claimer FROM k
  WHERE known AND NOT held AND x IS NOT NULL ORDER BY x, ts, id)
SELECT k.id AS request_id, k.user_id,
  CASE WHEN NOT k.known THEN 'not_found' WHEN k.held THEN 'conflict'
       WHEN k.x IS NOT NULL AND c.claimer <> k.user_id THEN 'conflict' ELSE 'linked' END AS outcome
FROM k LEFT JOIN c ON c.x = k.x
"""

MERGE_ACCOUNTS_SQL = """
WITH f AS (SELECT DISTINCT ON (email) * FROM account_seeds ORDER BY email, id),
l AS (SELECT DISTINCT ON (email) * FROM account_seeds ORDER BY email, id DESC),
p AS (SELECT email, first(upi_id ORDER BY id) FILTER (upi_id IS NOT NULL) AS upi_id,
        first(bank_account_holder ORDER BY id) FILTER (bank_account_holder IS NOT NULL) AS bank_account_holder,
        first(bank_name ORDER BY id) FILTER (bank_name IS NOT NULL) AS bank_name,
        first(bank_account_number ORDER BY id) FILTER (bank_account_number IS NOT NULL) AS bank_account_number,
        first(bank_ifsc ORDER BY id) FILTER (bank_ifsc IS NOT NULL) AS bank_ifsc FROM account_seeds GROUP BY email)
SELECT f.email, coalesce(u.id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
         || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS user_id, u.id IS NULL AS created,
  CASE WHEN u.id IS NULL THEN f.name ELSE u.name END AS name, l.role,
  CASE WHEN o.user_id IS NULL THEN f.phone ELSE o.phone END AS phone,
  CASE WHEN o.user_id IS NULL THEN f.college ELSE o.college END AS college,
  CASE WHEN o.user_id IS NULL THEN f.city ELSE o.city END AS city,
  CASE WHEN o.user_id IS NULL THEN f.verified ELSE o.verified END AS verified, l.contact_email,
  coalesce(o.upi_id, p.upi_id) AS upi_id, coalesce(o.bank_account_holder, p.bank_account_holder) AS bank_account_holder,
  coalesce(o.bank_name, p.bank_name) AS bank_name,
  coalesce(o.bank_account_number, p.bank_account_number) AS bank_account_number,
  coalesce(o.bank_ifsc, p.bank_ifsc) AS bank_ifsc
FROM (SELECT *, sha256('seed:' || email) AS h FROM f) f JOIN l USING (email) JOIN p USING (email)
LEFT JOIN users u ON u.email = f.email LEFT JOIN user_profiles o ON o.user_id = u.id
"""
