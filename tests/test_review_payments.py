"""Folding payment actions in bulk equals applying them one at a time."""

import datetime as dt
import random

import pytest

from campusflow.operators.registrations import review_payments
from campusflow.sources.schemas import CAMPUS_EVENTS, PAYMENT_ACTIONS, REGISTRATIONS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
BLOCKING = ("confirmed", "free_confirmed")


def sequential(regs, actions, owners):
    state = {r["id"]: dict(r, applied=0, touched=False) for r in regs}
    seen = set()
    for a in sorted(actions, key=lambda a: (a["ts"], a["id"])):
        if a["id"] in seen:
            continue
        seen.add(a["id"])
        s = state.get(a["registration_id"])
        if s is None or a["action"] not in ("submit", "approve", "reject"):
            continue
        if a["action"] == "submit":
            if a["actor_id"] != s["student_id"]:
                continue
            s["touched"] = True
            utr = (a["utr_number"] or "").strip()
            if utr and s["payment_status"] not in BLOCKING:
                s.update(payment_status="payment_submitted", utr_number=utr, payment_time=a["ts"])
                s["applied"] += 1
            continue
        if a["actor_id"] != owners[s["event_id"]]:
            continue
        s["touched"] = True
        s["applied"] += 1
        if a["action"] == "approve":
            s.update(payment_status="confirmed", approved_by=a["actor_id"], approved_at=a["ts"], rejection_reason=None)
        else:
            s.update(payment_status="rejected", rejection_reason=a["reason"] or "Payment not verified",
                     approved_by=None, approved_at=a["ts"])
    cols = ["payment_status", "utr_number", "payment_time", "approved_by", "approved_at", "rejection_reason"]
    return {k: tuple(v[c] for c in cols) + (v["applied"],) for k, v in state.items() if v["applied"] or v["touched"]}


@pytest.mark.parametrize("seed", [7, 8])
def test_review_matches_sequential_model(spark, seed):
    rnd = random.Random(seed)
    owners = {"e1": "org1", "e2": "org2"}
    statuses = ["pending_payment", "confirmed", "free_confirmed", "rejected", "payment_submitted", "pending"]
    regs = []
    for i in range(30):
        row = {f.name: None for f in REGISTRATIONS.fields}
        row.update(id=f"r{i}", event_id=rnd.choice(list(owners)), student_id=f"s{i}",
                   payment_status=rnd.choice(statuses), utr_number=rnd.choice([None, "OLD1"]),
                   rejection_reason=rnd.choice([None, "blurry"]))
        regs.append(row)
    actions = []
    for i in range(400):
        r = rnd.choice(regs + [{"id": "ghost", "student_id": "x", "event_id": "e1"}])
        kind = rnd.choice(["submit", "submit", "approve", "reject", "Approve", "cancel"])
        actor = r["student_id"] if kind == "submit" else owners.get(r["event_id"], "org1")
        if rnd.random() < 0.1:
            actor = "intruder"
        actions.append({
            "id": i, "ts": T0 + dt.timedelta(minutes=rnd.randint(0, 50)), "registration_id": r["id"],
            "actor_id": actor, "action": kind,
            "utr_number": rnd.choice([None, "", "   ", " UTR9 ", "UTR1"]),
            "screenshot_base64": None, "reason": rnd.choice([None, "mismatch"]),
        })
    actions += [dict(a) for a in rnd.sample(actions, 40)]  # repeated deliveries of the same action
    want = sequential(regs, actions, owners)

    e_rows = []
    for eid, org in owners.items():
        row = {f.name: None for f in CAMPUS_EVENTS.fields}
        row.update(id=eid, organizer_id=org)
        e_rows.append(row)
    got = review_payments(
        spark.createDataFrame(regs, REGISTRATIONS),
        spark.createDataFrame(actions, PAYMENT_ACTIONS),
        spark.createDataFrame(e_rows, CAMPUS_EVENTS),
    ).collect()
    got_map = {
        r["registration_id"]: (r["payment_status"], r["utr_number"], r["payment_time"], r["approved_by"],
                               r["approved_at"], r["rejection_reason"], r["applied"])
        for r in got
    }

    def naive(v):
        return tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) and x.tzinfo else x for x in v)

    assert {k: naive(v) for k, v in got_map.items()} == {
        k: naive(tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in v))
        for k, v in want.items()
    }
