"""Bulk admission equals deciding the same attempts one at a time."""

import datetime as dt
import random

import pytest

from campusflow.operators.registrations import admit_registrations
from campusflow.sources.schemas import ATTEMPTS, CAMPUS_EVENTS, REGISTRATIONS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def sequential(attempts, events, regs):
    """One attempt at a time in (ts, id) order, as the single-request flow decides."""
    seen, out = set(), {}
    taken = {}
    registered = {(r["event_id"], r["student_id"]) for r in regs}
    for r in regs:
        taken[r["event_id"]] = taken.get(r["event_id"], 0) + 1
    for a in sorted(attempts, key=lambda a: (a["ts"], a["id"])):
        if a["id"] in seen:
            continue
        seen.add(a["id"])
        ev = events.get(a["event_id"])
        if ev is None:
            out[a["id"]] = "not_found"
        elif ev["status"] not in ("live", "upcoming"):
            out[a["id"]] = "not_open"
        elif ev["cap"] and ev["cap"] > 0 and taken.get(a["event_id"], 0) >= ev["cap"]:
            out[a["id"]] = "full"
        elif (a["event_id"], a["student_id"]) in registered:
            out[a["id"]] = "duplicate"
        else:
            out[a["id"]] = "accepted"
            registered.add((a["event_id"], a["student_id"]))
            taken[a["event_id"]] = taken.get(a["event_id"], 0) + 1
    return out


def _event_row(eid, status, cap):
    row = {f.name: None for f in CAMPUS_EVENTS.fields}
    row.update(id=eid, status=status, max_registrations=cap, registration_fee=0)
    return row


def _reg_row(i, eid, sid):
    row = {f.name: None for f in REGISTRATIONS.fields}
    row.update(id=f"r{i}", event_id=eid, student_id=sid, payment_status="pending")
    return row


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_admission_matches_sequential_model(spark, seed):
    rnd = random.Random(seed)
    # Made-up events: one very popular, some closed, NULL and zero capacity.
    events = {
        "hot": {"status": "live", "cap": 40},
        "small": {"status": "upcoming", "cap": 3},
        "open": {"status": "live", "cap": 0},
        "nocap": {"status": "live", "cap": None},
        "shut": {"status": "Live", "cap": 10},
        "draft": {"status": "draft", "cap": 10},
    }
    students = [f"s{i}" for i in range(60)]
    regs = [{"event_id": e, "student_id": rnd.choice(students)} for e in ("hot", "small") for _ in range(2)]
    attempts = []
    for i in range(600):
        ev = "hot" if rnd.random() < 0.5 else rnd.choice(list(events) + ["ghost"])
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 300))
        attempts.append({"id": i, "ts": ts, "event_id": ev, "student_id": rnd.choice(students)})
    attempts += [dict(a) for a in rnd.sample(attempts, 50)]  # client retries: whole-row copies
    want = sequential(attempts, events, regs)

    a_rows = [{**{f.name: None for f in ATTEMPTS.fields}, **a} for a in attempts]
    e_rows = [_event_row(k, v["status"], v["cap"]) for k, v in events.items()]
    r_rows = [_reg_row(i, r["event_id"], r["student_id"]) for i, r in enumerate(regs)]
    got = admit_registrations(
        spark.createDataFrame(a_rows, ATTEMPTS),
        spark.createDataFrame(e_rows, CAMPUS_EVENTS),
        spark.createDataFrame(r_rows, REGISTRATIONS),
    ).select("attempt_id", "outcome").collect()
    assert {r["attempt_id"]: r["outcome"] for r in got} == want
    assert len(got) == len(want)


def test_copies_of_attempts_are_dropped_once(spark, tmp_path, monkeypatch):
    from campusflow.plans import registrations
    from campusflow.sources.store import TableStore

    # Made-up attempts: each of four was sent twice; the event has two seats, one of them taken.
    tries = [{f.name: None for f in ATTEMPTS.fields} | {"id": i, "ts": T0 + dt.timedelta(seconds=i), "event_id": "e", "student_id": f"s{i}"}
             for i in range(4)]
    tables = {"attempts": (tries * 2, ATTEMPTS), "campus_events": ([_event_row("e", "live", 2)], CAMPUS_EVENTS),
              "registrations": ([_reg_row(0, "e", "s9")], REGISTRATIONS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    given, admit = [], registrations.R.admit_registrations
    monkeypatch.setattr(registrations.R, "admit_registrations", lambda tries, *more, **named: given.append(tries) or admit(tries, *more, **named))
    decided = registrations.admit_registrations(spark, str(tmp_path), TableStore(spark, str(tmp_path / "store")))
    assert given[0].count() == 4
    assert sorted((r["attempt_id"], r["outcome"]) for r in decided.collect()) == [(0, "accepted"), (1, "full"), (2, "full"), (3, "full")]
