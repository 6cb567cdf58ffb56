"""Account and profile changes applied in bulk: signups, seeds, profile edits, identities.

Three merge policies live here and must not be confused:

* profile edits: the latest non-NULL incoming value wins, so ``''`` overwrites and
  NULL never clears (``upsert_profiles``);
* seed merges: role and contact email are overwritten, payout fields are only filled
  where they are NULL (``merge_accounts``);
* event patches (see ``event_admin``): a present key wins even with a NULL value.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.graph import connected_components
from campusflow.functions.text import or_fallback, present
from campusflow.functions.tables import stable_id


def _b(key: str) -> Column:
    return F.col("body").getItem(key)


def insert_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Idempotent load: rows of ``incoming`` whose keys are new, the first per key by ``order``.

    Existing rows win; running again with the result as ``target`` adds nothing.
    Returns only the rows to add.
    """
    fresh = incoming.join(target.select(*keys).distinct(), list(keys), "left_anti")
    others = [c for c in fresh.columns if c not in keys]
    first = fresh.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("__w"))
    return first.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in others])


def seed_users_by_email(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Idempotent bulk insert of accounts from signup requests, keyed by exact email.

    Existing accounts win; among the remaining requests the first per email by
    (ts, id) is inserted with an id derived from its request id.
    """
    incoming = requests.filter(F.col("kind") == "signup").select(
        "id", "ts", _b("email").alias("email"), _b("name").alias("name"), _b("role").alias("role")
    ).filter(present("email"))
    winners = insert_absent(users, incoming, ["email"], ["ts", "id"]).select(
        "email", stable_id("account", F.col("id")).alias("id"), "name", "role",
        F.lit("incoming").alias("source"), F.col("id").alias("request_id"),
    )
    existing = users.select(
        "email", "id", "name", "role", F.lit("existing").alias("source"),
        F.lit(None).cast("bigint").alias("request_id"),
    )
    return existing.unionByName(winners)


def intake_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate signups; the earliest valid signup per free email creates the account.

    Name, email, college and city are required, and an email is taken by any account.
    """
    reqs = requests.filter(F.col("kind") == "signup").select(
        F.col("id").alias("request_id"), "ts",
        F.when(_b("role") == "organizer", F.lit("organizer")).otherwise(F.lit("student")).alias("role"),
        _b("email").alias("email"), _b("name").alias("name"), _b("college").alias("college"),
        _b("city").alias("city"), _b("phone").alias("phone"), _b("organization").alias("organization"),
    )
    complete = present("name") & present("email") & present("college") & present("city")
    taken = users.select("email").distinct().withColumn("__taken", F.lit(True))
    valid = reqs.filter(complete).join(taken, "email", "left").filter(F.col("__taken").isNull())
    firsts = valid.groupBy("email").agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id"))
    firsts = firsts.select("request_id", F.lit(True).alias("__first"))
    rows = reqs.join(firsts, "request_id", "left")
    outcome = (
        F.when(~complete, F.lit("missing_fields"))
        .when(F.coalesce("__first", F.lit(False)), F.lit("created"))
        .otherwise(F.lit("email_taken"))
    )
    rows = rows.withColumn("outcome", outcome)
    created = F.col("outcome") == "created"
    org = F.col("role") == "organizer"

    def keep(c: Column) -> Column:
        return F.when(created, c)

    return rows.select(
        "request_id", "outcome", "role",
        keep(F.col("email")).alias("email"), keep(F.col("name")).alias("name"),
        keep(F.col("college")).alias("college"), keep(F.col("city")).alias("city"),
        keep(F.when(present("phone"), F.col("phone"))).alias("phone"),
        keep(F.when(org, or_fallback("organization", F.col("name")))).alias("organization"),
        keep(F.when(org, F.col("email"))).alias("contact_email"),
        "ts",
    )


PROFILE_FIELDS = (
    "phone", "college", "city", "year", "gender", "profile_photo", "organization", "contact_email",
    "college_id_proof", "skills", "github", "linkedin", "upi_id", "bank_account_holder",
    "bank_name", "bank_account_number", "bank_ifsc",
)


def upsert_profiles(requests: DataFrame, users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge profile edits: per field the latest non-NULL value wins; names update accounts.

    ``edited_at`` is the time of the account's latest edit.
    """
    edits = requests.filter(F.col("kind") == "profile_update").join(
        users.select(F.col("id").alias("actor_id")), "actor_id", "left_semi"
    )
    pairs = edits.select(
        F.col("actor_id").alias("user_id"), "ts", "id", F.explode("body").alias("field", "value")
    ).filter(
        F.col("value").isNotNull()
        & (F.col("field").isin(*PROFILE_FIELDS) | ((F.col("field") == "name") & (F.col("value") != "")))
    )
    latest = pairs.groupBy("user_id", "field").agg(F.max_by("value", F.struct("ts", "id")).alias("value"))
    wide = latest.groupBy("user_id").pivot("field", ["name", *PROFILE_FIELDS]).agg(F.first("value"))
    actors = edits.groupBy(F.col("actor_id").alias("user_id")).agg(F.max("ts").alias("edited_at"))
    stored = profiles.select("user_id", *[F.col(c).alias(f"__old_{c}") for c in PROFILE_FIELDS]).withColumn(
        "__has", F.lit(True)
    )
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("__old_name"))
    rows = actors.join(wide, "user_id", "left").join(stored, "user_id", "left").join(names, "user_id", "left")
    return rows.select(
        "user_id", F.coalesce("name", "__old_name").alias("name"),
        *[F.coalesce(F.col(c), F.col(f"__old_{c}")).alias(c) for c in PROFILE_FIELDS],
        F.col("__has").isNull().alias("created"), "edited_at",
    )


SEED_FILL_ONLY = ("upi_id", "bank_account_holder", "bank_name", "bank_account_number", "bank_ifsc")


def merge_accounts(users: DataFrame, profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """Account and profile of each seeded email after all its seed rows applied in ``id`` order.

    The role and the contact email are the last row's, payout fields take the first value
    only where they are NULL, and everything else is only set on new accounts and profiles.
    ``has_profile`` tells whether the account had one before.
    """
    once, given = ["phone", "college", "city", "verified"], [f"__{c}" for c in SEED_FILL_ONLY]
    merged = seeds.groupBy("email").agg(
        F.min_by(F.struct("name", *once), "id").alias("first"), F.max_by(F.struct("role", "contact_email"), "id").alias("last"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(g) for c, g in zip(SEED_FILL_ONLY, given, strict=True)],
    )
    held = users.select("email", F.col("id").alias("__id"), F.col("name").alias("__name"))
    stored = profiles.select(F.col("user_id").alias("__id"), F.struct(*once, *SEED_FILL_ONLY).alias("old"), F.lit(True).alias("__has"))
    has = F.coalesce("__has", F.lit(False))
    return merged.join(held, "email", "left").join(stored, "__id", "left").select(
        "email", F.coalesce("__id", stable_id("seed", "email")).alias("user_id"), F.col("__id").isNull().alias("created"),
        F.when(F.col("__id").isNull(), F.col("first.name")).otherwise(F.col("__name")).alias("name"), F.col("last.role").alias("role"),
        *[F.when(has, F.col(f"old.{c}")).otherwise(F.col(f"first.{c}")).alias(c) for c in once],
        F.col("last.contact_email").alias("contact_email"),
        *[F.coalesce(f"old.{c}", g).alias(c) for c, g in zip(SEED_FILL_ONLY, given, strict=True)],
        has.alias("has_profile"),
    )


def link_identities(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Attach provider ids to signed-in accounts unless another account holds them.

    Conflicts are judged against the ids held before the batch, then the earliest
    linked claim of an id wins against other accounts.
    """
    reqs = requests.filter(F.col("kind") == "identity_link").select(
        F.col("id").alias("request_id"), "ts", F.col("actor_id").alias("user_id"),
        _b("external_id").alias("external_id"), _b("avatar_url").alias("avatar_url"),
    )
    known = users.select(F.col("id").alias("user_id")).withColumn("__known", F.lit(True))
    holders = users.filter(F.col("external_id").isNotNull()).select(
        "external_id", F.col("id").alias("__holder")
    )
    rows = reqs.join(known, "user_id", "left")
    held_by_other = holders.join(rows.select("external_id", "user_id").distinct(), "external_id", "inner").filter(
        F.col("__holder") != F.col("user_id")
    ).select("external_id", "user_id").distinct().withColumn("__held", F.lit(True))
    rows = rows.join(held_by_other, ["external_id", "user_id"], "left")
    valid = F.coalesce("__known", F.lit(False))
    pre_conflict = F.coalesce("__held", F.lit(False))
    first_claim = rows.filter(valid & ~pre_conflict & F.col("external_id").isNotNull()).groupBy("external_id").agg(
        F.min_by("user_id", F.struct("ts", "request_id")).alias("__claimer")
    )
    rows = rows.join(first_claim, "external_id", "left")
    outcome = (
        F.when(~valid, F.lit("not_found"))
        .when(pre_conflict, F.lit("conflict"))
        .when(F.col("external_id").isNotNull() & (F.col("__claimer") != F.col("user_id")), F.lit("conflict"))
        .otherwise(F.lit("linked"))
    )
    return rows.select("request_id", "user_id", outcome.alias("outcome"), "external_id", "avatar_url", "ts")


def users_after_links(users: DataFrame, links: DataFrame) -> DataFrame:
    """Next users version: each linked account takes its latest provider id and latest given avatar."""
    latest = links.filter(F.col("outcome") == "linked").groupBy("user_id").agg(
        F.max_by(F.struct("external_id", "ts"), F.struct("ts", "request_id")).alias("__l"),
        F.max_by("avatar_url", F.when(F.col("avatar_url").isNotNull(), F.struct("ts", "request_id"))).alias("__avatar"),
    )
    joined = users.join(latest, users["id"] == latest["user_id"], "left")
    hit = F.col("__l").isNotNull()
    out = []
    for c in users.columns:
        if c == "external_id":
            out.append(F.when(hit, F.col("__l.external_id")).otherwise(users[c]).alias(c))
        elif c == "auth_provider":
            out.append(F.when(hit, F.lit("google")).otherwise(users[c]).alias(c))
        elif c == "avatar_url":
            out.append(F.when(hit, F.coalesce(F.col("__avatar"), users[c])).otherwise(users[c]).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, F.greatest(users[c], F.col("__l.ts"))).otherwise(users[c]).alias(c))
        else:
            out.append(users[c])
    return joined.select(*out)


RESOLVED_SCHEMA = (
    "request_id bigint, outcome string, user_id string, external_id string, avatar_url string, "
    "role string, email string, name string, ts timestamp"
)


def _login_replayer():
    """The per-component replay, built here so it is shipped to workers by value.

    Workers then need only pandas, not this package.
    """

    def _resolve_group(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """Replay one component's logins in order against its accounts (small, in one task)."""
        accounts = frame[frame["kind"] == "account"]
        by_ext: dict[str, dict] = {}
        by_email: dict[str, dict] = {}
        for rec in accounts.to_dict("records"):
            acct = {"id": rec["user_id"], "external_id": rec["external_id"], "avatar_url": rec["avatar_url"],
                    "role": rec["role"], "email": rec["email"]}
            if acct["external_id"] is not None:
                by_ext.setdefault(acct["external_id"], acct)
            if acct["email"] is not None:
                by_email.setdefault(acct["email"], acct)
        out = []
        logins = frame[frame["kind"] == "login"].sort_values(["ts", "request_id"])
        for rec in logins.to_dict("records"):
            email, ext = rec["email"], rec["external_id"]
            if email is None or email == "":
                out.append((rec["request_id"], "no_email", None, None, None, None, None, None, rec["ts"]))
                continue
            acct = by_ext.get(ext) if ext is not None else None
            if acct is None:
                acct = by_email.get(email)
            if acct is not None and acct["external_id"] is None:
                acct["external_id"] = ext
                if acct["avatar_url"] is None:
                    acct["avatar_url"] = rec["avatar_url"]
                if ext is not None:
                    by_ext.setdefault(ext, acct)
                outcome = "linked"
            elif acct is not None:
                outcome = "matched"
            else:
                role = rec["role"] if rec["role"] in ("student", "organizer") else "student"
                acct = {"id": rec["new_id"], "external_id": ext, "avatar_url": rec["avatar_url"],
                        "role": role, "email": email, "name": rec["name"]}
                if ext is not None:
                    by_ext.setdefault(ext, acct)
                by_email.setdefault(email, acct)
                outcome = "created"
            out.append((rec["request_id"], outcome, acct["id"], acct["external_id"], acct["avatar_url"],
                        acct["role"], email if outcome == "created" else None,
                        rec["name"] if outcome == "created" else None, rec["ts"]))
        cols = ["request_id", "outcome", "user_id", "external_id", "avatar_url", "role", "email", "name", "ts"]
        return pd.DataFrame(out, columns=cols)

    return _resolve_group


def resolve_identities(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Match provider logins to accounts by provider id, then email, in arrival order.

    Logins interact only through shared emails and provider ids, so they are grouped
    into connected components of those keys (with the accounts that hold them).
    Components with one email and provider id need no replay; in others, logins are
    replayed in order. Each login sees the accounts created or
    linked before it. Returns one row per login with the account afterwards.
    """
    logins = requests.filter(F.col("kind") == "identity_login").select(
        F.col("id").alias("request_id"), "ts", _b("email").alias("email"),
        _b("external_id").alias("external_id"), _b("name").alias("name"),
        _b("avatar_url").alias("avatar_url"), _b("requested_role").alias("role"),
    )
    ekey = F.concat(F.lit("e:"), F.col("email"))
    xkey = F.concat(F.lit("x:"), F.col("external_id"))
    rkey = F.concat(F.lit("r:"), F.col("request_id").cast("string"))
    ukey = F.concat(F.lit("u:"), F.col("id"))
    emails = logins.select("email").filter(F.col("email").isNotNull()).distinct()
    exts = logins.select("external_id").filter(F.col("external_id").isNotNull()).distinct()
    touched = users.join(emails, "email", "left_semi").unionByName(users.join(exts, "external_id", "left_semi")).distinct()
    # Each login or account joins at most two keys (its email and provider id), so the
    # components are found on the much smaller graph of keys.
    key_edges = logins.select(ekey.alias("a"), xkey.alias("b")).unionByName(
        touched.select(ekey.alias("a"), xkey.alias("b"))
    )
    lone = logins.select(ekey.alias("a"), ekey.alias("b")).unionByName(logins.select(xkey.alias("a"), xkey.alias("b")))
    comp = connected_components(key_edges)
    alone = lone.select(F.col("a").alias("node")).filter("node is not null").distinct().join(comp, "node", "left_anti")
    comp = comp.unionByName(alone.withColumn("component", F.col("node")))

    def component_of(own: Column) -> Column:
        return F.coalesce(F.col("__ce"), F.col("__cx"), own)

    ce = comp.select(F.col("node").alias("__ek"), F.col("component").alias("__ce"))
    cx = comp.select(F.col("node").alias("__xk"), F.col("component").alias("__cx"))

    def attach(df: DataFrame, own: Column) -> DataFrame:
        return (
            df.withColumn("__ek", ekey).withColumn("__xk", xkey)
            .join(ce, "__ek", "left").join(cx, "__xk", "left")
            .withColumn("component", component_of(own))
        )

    logins = attach(logins, rkey)
    touched = attach(touched, ukey)
    login_rows = logins.select(
        "component", F.lit("login").alias("kind"), "request_id", "ts", "email", "external_id", "name",
        "avatar_url", "role", stable_id("identity", "request_id").alias("new_id"),
        F.lit(None).cast("string").alias("user_id"),
    )
    acct_rows = touched.select(
        "component", F.lit("account").alias("kind"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("timestamp").alias("ts"), "email", "external_id", "name", "avatar_url", "role",
        F.lit(None).cast("string").alias("new_id"), F.col("id").alias("user_id"),
    )
    named = present("email")
    # People who log in again and again with one email and provider id are settled by joins and
    # aggregates. Only components in which different logins interact are replayed in order.
    pairs = login_rows.filter(named).groupBy("component", "email", "external_id").agg(*_first_login(login_rows))
    kinds = pairs.groupBy("component").agg(F.count(F.lit(1)).alias("__pairs"))
    alike = pairs.join(kinds.filter(F.col("__pairs") == 1), "component", "left_semi")
    mixed = kinds.filter(F.col("__pairs") > 1).select("component")
    replayed = (
        login_rows.filter(named).join(mixed, "component", "left_semi")
        .unionByName(acct_rows.join(mixed, "component", "left_semi"))
        .groupBy("component")
        .applyInPandas(_login_replayer(), RESOLVED_SCHEMA)
    )
    nobody = login_rows.filter(~named).select("request_id", F.lit("no_email").alias("outcome"), "ts")
    return _resolve_repeat_logins(login_rows.filter(named), alike, users).unionByName(replayed).unionByName(nobody, True)


_ORDER = ("ts", "request_id")


def _first_login(logins: DataFrame) -> list[Column]:
    """Of some logins the first one, and the first one with an avatar."""
    order = F.struct(*_ORDER)
    shown = F.when(F.col("avatar_url").isNotNull(), order)
    return [F.min_by(F.struct(*logins.columns), order).alias("first"),
            F.min_by("avatar_url", shown).alias("shown"), F.min(shown).alias("shown_at")]


def _resolve_repeat_logins(logins: DataFrame, alike: DataFrame, users: DataFrame) -> DataFrame:
    """Logins of components that know one email and provider id, from what the first login of each did.

    It matched, linked or created the account that all later ones match. Without a provider id nothing
    gets linked for good: each later login links again, and the first avatar given stays.
    """
    first = _resolve_single_logins(alike.select("first.*"), users).select(
        F.col("request_id").alias("__first"), F.struct("outcome", "user_id", "external_id", "avatar_url", "role").alias("__r"))
    known = alike.select("component", F.col("first.request_id").alias("__first"), "shown", "shown_at").join(first, "__first")
    rows = logins.select("component", *_ORDER, "email", "name", "external_id").join(known, "component")
    r = F.col("__r")
    again = F.col("request_id") != F.col("__first")
    open_ended = F.col("external_id").isNull() & (r["outcome"] != "matched")
    outcome = F.when(~again, r["outcome"]).when(open_ended, F.lit("linked")).otherwise(F.lit("matched"))
    by_now = F.when(F.struct(*_ORDER) >= F.col("shown_at"), F.col("shown"))
    created = ~again & (r["outcome"] == "created")
    return rows.select(
        "request_id", outcome.alias("outcome"), r["user_id"].alias("user_id"), r["external_id"].alias("external_id"),
        F.when(again & open_ended, F.coalesce(r["avatar_url"], by_now)).otherwise(r["avatar_url"]).alias("avatar_url"),
        r["role"].alias("role"), F.when(created, F.col("email")).alias("email"), F.when(created, F.col("name")).alias("name"), "ts")


def _resolve_single_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """The first login of each component: match by provider id, else by email, with joins."""
    acct_cols = ["id", "external_id", "avatar_url", "role"]
    by_ext = users.filter(F.col("external_id").isNotNull()).select(
        F.col("external_id").alias("__x"), *[F.col(c).alias(f"__x_{c}") for c in acct_cols]
    )
    by_email = users.select(F.col("email").alias("__e"), *[F.col(c).alias(f"__e_{c}") for c in acct_cols])
    rows = (
        logins.join(by_ext, logins["external_id"] == by_ext["__x"], "left")
        .join(by_email, logins["email"] == by_email["__e"], "left")
    )
    hit_x = F.col("__x_id").isNotNull()

    def acct(c: str) -> Column:
        return F.when(hit_x, F.col(f"__x_{c}")).otherwise(F.col(f"__e_{c}"))

    found = acct("id").isNotNull()
    no_email = ~present(logins["email"])
    outcome = (
        F.when(no_email, F.lit("no_email"))
        .when(found & acct("external_id").isNull(), F.lit("linked"))
        .when(found, F.lit("matched"))
        .otherwise(F.lit("created"))
    )
    role = F.when(F.col("role").isin("student", "organizer"), F.col("role")).otherwise(F.lit("student"))
    o = F.col("__outcome")
    return rows.withColumn("__outcome", outcome).select(
        F.col("request_id"), o.alias("outcome"),
        F.when(o == "no_email", None).when(o == "created", F.col("new_id")).otherwise(acct("id")).alias("user_id"),
        F.when(o == "no_email", None).when(o.isin("created", "linked"), logins["external_id"])
        .otherwise(acct("external_id")).alias("external_id"),
        F.when(o == "no_email", None).when(o == "created", logins["avatar_url"])
        .when(o == "linked", F.coalesce(acct("avatar_url"), logins["avatar_url"]))
        .otherwise(acct("avatar_url")).alias("avatar_url"),
        F.when(o == "no_email", None).when(o == "created", role).otherwise(acct("role")).alias("role"),
        F.when(o == "created", logins["email"]).alias("email"),
        F.when(o == "created", logins["name"]).alias("name"),
        F.col("ts"),
    )


def latest_logins(resolved: DataFrame) -> DataFrame:
    """Per account its provider id and avatar after its last login, and whether a login linked it."""
    return resolved.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max_by(F.struct("external_id", "avatar_url"), F.struct("ts", "request_id")).alias("__l"),
        F.bool_or(F.col("outcome") == "linked").alias("__linked"),
    )


def account_rows_from_logins(resolved: DataFrame) -> DataFrame:
    """New accounts made by logins, in the users layout, as their latest login left them."""
    created = resolved.filter(F.col("outcome") == "created").drop("external_id", "avatar_url").join(
        latest_logins(resolved).select("user_id", "__l.*"), "user_id"
    )
    return created.select(
        F.col("user_id").alias("id"), "email", "name", "avatar_url", F.lit("google").alias("auth_provider"),
        "external_id", "role", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


def users_after_logins(users: DataFrame, resolved: DataFrame) -> DataFrame:
    """Next users version: linked accounts gain their provider id, new accounts are added."""
    linked = latest_logins(resolved).filter("__linked")
    joined = users.join(linked, users["id"] == linked["user_id"], "left")
    hit = F.col("__l").isNotNull()
    out = []
    for c in users.columns:
        if c == "external_id":
            out.append(F.when(hit, F.col("__l.external_id")).otherwise(users[c]).alias(c))
        elif c == "auth_provider":
            out.append(F.when(hit, F.lit("google")).otherwise(users[c]).alias(c))
        elif c == "avatar_url":
            out.append(F.when(hit, F.col("__l.avatar_url")).otherwise(users[c]).alias(c))
        else:
            out.append(users[c])
    return joined.select(*out).unionByName(account_rows_from_logins(resolved), True)
