"""Event-admin requests applied in bulk equal applying them one at a time."""

import os

import pyarrow.parquet as pq
import pytest

from campusflow.operators import event_admin as EA
from campusflow.operators.event_admin import PATCHABLE
from campusflow.operators.payments import approval_status
from campusflow.plans.event_replay import replay_event_requests
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables
from conftest import data_root


def one_at_a_time(spark, folder, requests):
    """Plain Python: a dictionary of events, changed request by request."""
    rows = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    events = {e["id"]: {"deleted": False, **{c: e[c] for c in ("organizer_id", "name", "event_type", "status")}} for e in rows("campus_events")}
    admins = {u["id"] for u in rows("users") if u["role"] == "admin"}
    payments = rows("payments")
    paid = {p["registration_id"] for p in payments}
    held = {p["event_id"] for p in payments} | {r["event_id"] for r in rows("registrations") if r["id"] in paid}
    intake = {r["request_id"]: r for r in EA.intake_events(requests, approval_status(Tables(spark, folder).settings)).collect()}
    for q in sorted(requests.collect(), key=lambda q: (q["ts"], q["id"])):
        event, body = events.get(q["target_id"]), q["body"]
        alive = event is not None and not event["deleted"]
        mine = alive and event["organizer_id"] is not None and event["organizer_id"] == q["actor_id"]
        if q["kind"] == "event_create" and intake[q["id"]]["outcome"] == "created":
            made = intake[q["id"]]
            events[f"request {q['id']}"] = {"deleted": False, **{c: made[c] for c in ("organizer_id", "name", "event_type", "status")}}
        elif q["kind"] == "event_patch" and mine:
            event.update({k: v for k, v in body.items() if k in PATCHABLE and k in event})
        elif q["kind"] == "event_approve" and alive and q["actor_id"] in admins:
            event["status"] = "active"
        elif q["kind"] == "event_delete" and mine and q["target_id"] not in held:
            event["deleted"] = True
        elif q["kind"] == "event_reassign":
            for e in events.values():
                if not e["deleted"] and body.get("event_name") in ("*", e["name"]) and body.get("event_name") is not None:
                    e["organizer_id"] = body.get("organizer_id")
    return {(i, e["deleted"], e["organizer_id"], e["name"], e["event_type"], e["status"]) for i, e in events.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables_equal_the_sequential_model(spark, name, tmp_path):
    folder = os.path.join(data_root(), name)
    store = TableStore(spark, str(tmp_path))
    got = {tuple(r) for r in replay_event_requests(spark, folder, store).collect()}
    assert got == one_at_a_time(spark, folder, Tables(spark, folder).api_requests)
    after = Tables(spark, folder, store)
    assert after.campus_events.count() == sum(not r[1] for r in got)
    assert after.campus_events.select("id").distinct().count() == after.campus_events.count()
    assert store.read("event_request_outcomes").filter("outcome IS NULL").isEmpty()


def test_requests_act_on_one_another(spark, sf0001, tmp_path):
    import datetime as dt

    t = Tables(spark, sf0001)
    held = t.payments.select("event_id")
    a, b = t.campus_events.join(held.withColumnRenamed("event_id", "id"), "id", "left_anti").orderBy("id").limit(2).collect()
    registered = t.registrations.select("event_id")
    create = {"name": "New", "event_type": "Other", "college": "C", "city": "D", "event_date": "2026-09-01", "max_registrations": "5"}
    # Made-up requests; each only works because of the one before.
    script = [
        ("event_reassign", None, None, {"event_name": a["name"], "organizer_id": "o1"}),
        ("event_patch", a["organizer_id"], a["id"], {"name": "refused"}),
        ("event_patch", "o1", a["id"], {"name": "Renamed", "status": "draft"}),
        ("event_create", "o2", None, create),
        ("event_reassign", None, None, {"event_name": "New", "organizer_id": "o3"}),
        ("event_reassign", None, None, {"event_name": "Renamed", "organizer_id": "o4"}),
        ("event_reassign", None, None, {"event_name": "*", "organizer_id": "o5"}),
        ("event_patch", "o5", b["id"], {"event_type": None}),
        ("event_delete", "o5", b["id"], {}),
        ("event_patch", "o5", b["id"], {"name": "too late"}),
        ("event_create", "o6", None, create),
        ("event_approve", t.users.filter("role = 'admin'").first()["id"], "nowhere", {}),
    ]
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    made = spark.createDataFrame([(i, start + dt.timedelta(minutes=i), k, actor, target, body) for i, (k, actor, target, body) in enumerate(script, 1)],
                                 t.api_requests.schema)
    store = TableStore(spark, str(tmp_path))
    store.write("api_requests", made, "made_up")
    store.write("payments", t.payments.limit(0), "made_up")
    got = {r["origin"]: r for r in replay_event_requests(spark, sf0001, store).collect()}
    assert tuple(got[a["id"]])[1:4] == (False, "o5", "Renamed") and got[a["id"]]["status"] == "draft"
    assert tuple(got[b["id"]])[1:5] == (True, "o5", b["name"], None)
    assert got["request 4"]["organizer_id"] == "o5" and got["request 11"]["organizer_id"] == "o6"
    assert Tables(spark, sf0001, store).registrations.filter(f"event_id = '{b['id']}'").isEmpty() and not registered.isEmpty()
    told = {r["request_id"]: r["outcome"] for r in store.read("event_request_outcomes").collect()}
    assert [told[i] for i in range(1, 13)] == ["moved", "not_found", "applied", "created", "moved", "moved", "moved", "applied", "deleted",
                                               "not_found", "created", "not_found"]
