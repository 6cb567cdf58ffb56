"""Identity logins and links decided in bulk equal the one-at-a-time rules."""

import datetime as dt
import random

import pytest

from campusflow.operators.accounts import link_identities, resolve_identities
from campusflow.sources.schemas import API_REQUESTS, USERS

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _user(uid, email, ext=None, avatar=None, role="student"):
    row = {f.name: None for f in USERS.fields}
    row.update(id=uid, email=email, external_id=ext, avatar_url=avatar, role=role, name=uid, auth_provider="local")
    return row


def _req(i, kind, body, actor=None, minute=None):
    return {"id": i, "ts": T0 + dt.timedelta(minutes=i if minute is None else minute), "kind": kind,
            "actor_id": actor, "target_id": None, "body": body}


def resolve_model(users, requests):
    accounts = [dict(u) for u in users]
    out = {}
    for r in sorted(requests, key=lambda r: (r["ts"], r["id"])):
        b = r["body"]
        email, ext = b.get("email"), b.get("external_id")
        if not email:
            out[r["id"]] = ("no_email", None, None, None, None)
            continue
        acct = next((a for a in accounts if ext is not None and a["external_id"] == ext), None)
        acct = acct or next((a for a in accounts if a["email"] == email), None)
        if acct is not None and acct["external_id"] is None:
            acct["external_id"] = ext
            acct["avatar_url"] = acct["avatar_url"] or b.get("avatar_url")
            outcome = "linked"
        elif acct is not None:
            outcome = "matched"
        else:
            role = b.get("requested_role") if b.get("requested_role") in ("student", "organizer") else "student"
            acct = {"id": f"new{r['id']}", "email": email, "external_id": ext, "avatar_url": b.get("avatar_url"),
                    "role": role}
            accounts.append(acct)
            outcome = "created"
        uid = acct["id"] if outcome != "created" else "NEW"
        out[r["id"]] = (outcome, uid, acct["external_id"], acct["avatar_url"], acct["role"])
    return out


@pytest.mark.parametrize("seed,people", [(3, 12), (4, 12), (5, 400)])
def test_resolve_identities_matches_model(spark, seed, people):
    rnd = random.Random(seed)
    # Made-up accounts and logins; a small pool makes logins share emails and provider ids
    # in chains, a large one leaves most logins alone in their component.
    emails = [f"p{i}@mail.test" for i in range(people)] + ["P0@mail.test"]
    users = [_user(f"u{i}", emails[i], ext=("x0" if i == 0 else (f"x{i}" if i % 3 == 0 else None)),
                   avatar=rnd.choice([None, "old.png"]))
             for i in range(min(people, 40))]
    reqs = []
    for i in range(80):
        body = {"email": rnd.choice(emails + ["", None]), "external_id": rnd.choice([f"x{j}" for j in range(people - 4)]),
                "avatar_url": rnd.choice([None, f"a{i}.png"]), "name": f"n{i}",
                "requested_role": rnd.choice(["student", "organizer", "admin", None])}
        reqs.append(_req(i, "identity_login", body, minute=rnd.randint(0, 30)))
    want = resolve_model(users, reqs)
    got = resolve_identities(spark.createDataFrame(reqs, API_REQUESTS), spark.createDataFrame(users, USERS)).collect()
    got_map = {}
    for r in got:
        uid = "NEW" if r["outcome"] == "created" else r["user_id"]
        got_map[r["request_id"]] = (r["outcome"], uid, r["external_id"], r["avatar_url"], r["role"])
    # Accounts created by earlier logins carry derived ids; compare them by their origin.
    new_ids = {r["user_id"]: f"new{r['request_id']}" for r in got if r["outcome"] == "created"}
    got_map = {k: (v[0], new_ids.get(v[1], v[1]) if v[0] != "created" else v[1], *v[2:]) for k, v in got_map.items()}
    assert got_map == want


@pytest.mark.parametrize("ext", ["x7", None])
@pytest.mark.parametrize("held", ["nobody", "email", "email and another id", "id"])
def test_people_who_log_in_again_are_never_replayed(spark, monkeypatch, ext, held):
    from campusflow.operators import accounts

    def replayer():
        def refuse(key, frame):
            raise AssertionError("replayed")
        return refuse

    monkeypatch.setattr(accounts, "_login_replayer", replayer)
    if held == "id" and ext is None:
        pytest.skip("no id to hold")
    users = [] if held == "nobody" else [_user(
        "u1", "other@mail.test" if held == "id" else "p@mail.test", ext={"email": None, "id": ext}.get(held, "x1"))]
    # Made-up logins of one person, some without an avatar or an email.
    reqs = [_req(i, "identity_login", {"email": email, "external_id": ext, "avatar_url": avatar, "name": f"n{i}", "requested_role": "organizer"},
                 minute=minute)
            for i, (email, avatar, minute) in enumerate([
                ("p@mail.test", None, 9), ("p@mail.test", None, 3), ("p@mail.test", "b.png", 5), ("p@mail.test", "c.png", 5), ("", "d.png", 1)])]
    want = resolve_model(users, reqs)
    got = resolve_identities(spark.createDataFrame(reqs, API_REQUESTS), spark.createDataFrame(users, USERS)).collect()
    new_ids = {r["user_id"]: f"new{r['request_id']}" for r in got if r["outcome"] == "created"}
    assert {r["request_id"]: (r["outcome"], "NEW" if r["outcome"] == "created" else new_ids.get(r["user_id"], r["user_id"]),
                              r["external_id"], r["avatar_url"], r["role"]) for r in got} == want


def link_model(users, requests):
    holders = {u["external_id"]: u["id"] for u in users if u["external_id"]}
    known = {u["id"] for u in users}
    linked_by = {}
    out = {}
    for r in sorted(requests, key=lambda r: (r["ts"], r["id"])):
        actor, ext = r["actor_id"], r["body"].get("external_id")
        if actor not in known:
            out[r["id"]] = "not_found"
        elif (ext in holders and holders[ext] != actor) or (ext in linked_by and linked_by[ext] != actor):
            out[r["id"]] = "conflict"
        else:
            out[r["id"]] = "linked"
            linked_by.setdefault(ext, actor)
    return out


def test_link_identities_matches_model(spark):
    rnd = random.Random(11)
    users = [_user(f"u{i}", f"u{i}@mail.test", ext=("x1" if i == 1 else None)) for i in range(6)]
    reqs = [
        _req(i, "identity_link", {"external_id": rnd.choice(["x1", "x2", "x3", "x4"]), "avatar_url": None},
             actor=rnd.choice([f"u{j}" for j in range(7)]), minute=rnd.randint(0, 20))
        for i in range(60)
    ]
    want = link_model(users, reqs)
    got = link_identities(spark.createDataFrame(reqs, API_REQUESTS), spark.createDataFrame(users, USERS)).collect()
    assert {r["request_id"]: r["outcome"] for r in got} == want


def test_resolve_identities_on_tables_matches_model(spark):
    import os

    import pyarrow.parquet as pq

    from campusflow.sources.tables import Tables
    from conftest import data_root

    base = os.path.join(data_root(), "odd")
    users = pq.read_table(os.path.join(base, "users.parquet")).to_pylist()
    reqs = [dict(r, body=dict(r["body"])) for r in pq.read_table(os.path.join(base, "api_requests.parquet")).to_pylist()
            if r["kind"] == "identity_login"]
    want = resolve_model(users, reqs)
    t = Tables(spark, base)
    got = resolve_identities(t.api_requests, t.users).collect()
    new_ids = {r["user_id"]: f"new{r['request_id']}" for r in got if r["outcome"] == "created"}
    got_map = {
        r["request_id"]: (r["outcome"], "NEW" if r["outcome"] == "created" else new_ids.get(r["user_id"], r["user_id"]),
                          r["external_id"], r["avatar_url"], r["role"])
        for r in got
    }
    assert got_map == want
