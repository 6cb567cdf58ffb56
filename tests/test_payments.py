"""Gateway reconciliation: reruns, redeliveries, proofs and the approximate viewer count."""

import base64
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from campusflow.operators import payments as P
from campusflow.operators.registrations import extract_payment_proofs
from campusflow.sources.schemas import PAYMENT_ACTIONS, PAYMENTS, WEBHOOKS
from campusflow.sources.tables import Tables
from conftest import data_root

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _hook(i, body, minutes=0):
    return {"id": f"d{i}", "received_at": T0 + dt.timedelta(minutes=minutes), "body": body}


def _capture(order, pay):
    return json.dumps({"event": "payment.captured", "payload": {"payment": {"entity": {"id": pay, "order_id": order}}}})


def test_parse_captures_classifies_bodies(spark):
    # Made-up gateway notifications, including broken and odd ones.
    rows = [
        _hook(1, _capture("o1", "p1")),
        _hook(2, json.dumps({"event": "payment.failed", "payload": {}})),
        _hook(3, '{"event": "payment.captured", "payload": {"payment": {"entity": {"id": "p3"'),
        _hook(4, json.dumps({"event": "payment.captured", "payload": {"payment": {"entity": {"id": 5, "order_id": "o4"}}}})),
        _hook(5, json.dumps({"event": "payment.captured", "payload": {"payment": {"entity": {"id": "", "order_id": "o5"}}}})),
        _hook(6, "[1, 2]"),
        _hook(1, _capture("o1", "p1")),
    ]
    got = {r["delivery_id"]: (r["outcome"], r["order_id"], r["capture_id"])
           for r in P.parse_captures(spark.createDataFrame(rows, WEBHOOKS)).collect()}
    assert got == {
        "d1": ("capture", "o1", "p1"), "d2": ("ignored", None, None), "d3": ("malformed", None, None),
        "d4": ("invalid", None, None), "d5": ("invalid", None, None), "d6": ("ignored", None, None),
    }


def _payment(pid, order, status="pending", gp=None, kind="registration"):
    row = {f.name: None for f in PAYMENTS.fields}
    row.update(id=pid, user_id="u", type=kind, amount=100, status=status, gateway_order_id=order,
               gateway_payment_id=gp, created_at=T0)
    return row


def test_reconcile_redelivery_and_supersede(spark):
    pays = [_payment("A", "o1"), _payment("B", "o2", status="completed", gp="p9"), _payment("C", "o3")]
    hooks = [
        _hook(1, _capture("o1", "p1"), 1), _hook(1, _capture("o1", "p1"), 5),  # redelivered
        _hook(2, _capture("o2", "p9"), 2),  # already recorded
        _hook(3, _capture("o3", "p3a"), 3), _hook(4, _capture("o3", "p3b"), 4),  # captured twice
        _hook(5, _capture("o-unknown", "p5"), 6),
    ]
    caps = P.parse_captures(spark.createDataFrame(hooks, WEBHOOKS))
    got = {r["capture_id"]: (r["outcome"], r["payment_id"], r["newly_completed"])
           for r in P.reconcile_payments(spark.createDataFrame(pays, PAYMENTS), caps).collect()}
    assert got == {
        "p1": ("applied", "A", True), "p9": ("already_recorded", "B", None),
        "p3a": ("superseded", "C", None), "p3b": ("applied", "C", True), "p5": ("unmatched", None, None),
    }


def test_boost_days_reads_numbers_and_text(spark):
    df = spark.createDataFrame(
        [('{"days":"5"}',), ('{"days":2}',), ('{"days":" 2.5 "}',), ('{"days":"two"}',), ("{}",), (None,), ('{"days":0}',)],
        "metadata string",
    )
    assert [r[0] for r in df.select(P.boost_days("metadata")).collect()] == [5.0, 2.0, 2.5, 0.0, 0.0, 0.0, 0.0]


def test_payment_proofs_decode_like_lenient_base64(spark):
    raw = b"\x89PNG fake image bytes"
    good = base64.b64encode(raw).decode()
    rows = [
        {"id": 1, "action": "submit", "screenshot_base64": "data:image/png;base64," + good},
        {"id": 2, "action": "submit", "screenshot_base64": "data:image/jpeg;base64," + good[:5] + "\n !" + good[5:]},
        {"id": 3, "action": "submit", "screenshot_base64": "data:image/png;base64," + good[:-3]},
        {"id": 4, "action": "submit", "screenshot_base64": "image/png;base64," + good},
        {"id": 5, "action": "approve", "screenshot_base64": "data:image/png;base64," + good},
        {"id": 1, "action": "submit", "screenshot_base64": "data:image/png;base64," + good},
    ]
    rows = [{**{f.name: None for f in PAYMENT_ACTIONS.fields}, **r, "registration_id": "r", "actor_id": "s",
             "ts": T0} for r in rows]
    got = {r["action_id"]: (r["extension"], bytes(r["bytes"]), r["byte_count"])
           for r in extract_payment_proofs(spark.createDataFrame(rows, PAYMENT_ACTIONS)).collect()}
    assert got == {1: ("png", raw, len(raw)), 2: ("jpg", raw, len(raw))}


def test_approx_viewers_within_five_percent(spark):
    from campusflow.operators.analytics import approx_distinct_viewers

    t = Tables(spark, os.path.join(data_root(), "sf0.1"))
    exact = t.view_log.groupBy("event_id").agg(F.count_distinct("viewer_id").alias("exact"))
    got = approx_distinct_viewers(t.view_log).join(exact, "event_id").collect()
    assert got
    for r in got:
        if r["exact"] == 0:
            assert r["viewers"] == 0
        else:
            assert abs(r["viewers"] - r["exact"]) <= 0.05 * r["exact"], r
