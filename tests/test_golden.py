"""Golden cases on twelve seed-style events, and one edge case per tricky rule.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from campusflow.operators import accounts as AC
from campusflow.operators import analytics as A
from campusflow.operators import discovery as D
from campusflow.operators import event_admin as EA
from campusflow.operators import older_rules
from campusflow.operators import payments as P
from campusflow.operators import registrations as R
from campusflow.sources.schemas import (
    API_REQUESTS, ATTEMPTS, CAMPUS_EVENTS, PAYMENT_ACTIONS, PAYMENTS, REGISTRATIONS, TEAM_MEMBERS, USER_PROFILES, USERS,
    WEBHOOKS,
)

UTC = dt.timezone.utc


def frame(spark, schema, rows):
    return spark.createDataFrame([{**{f.name: None for f in schema.fields}, **r} for r in rows], schema)


def day(m, d, h=10):
    return dt.datetime(2026, m, d, h, tzinfo=UTC)


SEED = [
    ("IIT Madras Shaastra AI Hack", "Hackathon", "IIT Madras", "Chennai", (8, 11), 25000),
    ("IIT Bombay Techfest Innovate", "Technical", "IIT Bombay", "Mumbai", (8, 13), 30000),
    ("IIT Delhi Rendezvous Code Night", "Workshop", "IIT Delhi", "Delhi", (8, 16), 0),
    ("COEP Robotics Challenge", "Technical", "COEP Technological University", "Pune", (8, 22), 20000),
    ("COEP Startup Seminar", "Seminar", "COEP Technological University", "Pune", (9, 10), 5000),
    ("VIT Pune TechNova", "Workshop", "VIT Pune", "Pune", (8, 25), 0),
    ("Walchand CyberSprint", "Technical", "Walchand College of Engineering Sangli", "Sangli", (9, 2), 12000),
    ("CodeSprint Winter", "Technical", "MIT College of Engineering", "Pune", (8, 10), 10000),
    ("InnovateMIT 2025", "Hackathon", "MIT College of Engineering", "Pune", (7, 28), 0),
    ("AIThon IIIT Hyd", "Hackathon", "IIIT Hyderabad", "Hyderabad", (8, 15), 20000),
    ("PICT Codeverse 2026", "Hackathon", "PICT Pune", "Pune", (8, 18), 15000),
    ("PICT Cultural Pulse", "Cultural", "PICT Pune", "Pune", (9, 6), 0),
]


@pytest.fixture(scope="module")
def seed(spark):
    rows = []
    for i, (name, kind, college, city, (m, d), fee) in enumerate(SEED, start=1):
        rows.append(dict(
            id=f"e{i:02d}", organizer_id="org", name=name, event_type=kind, college=college, city=city,
            event_date=day(m, d), status="active", is_visible=True, is_boosted=(i == 8), registration_fee=fee,
            is_paid=fee > 0, current_registrations=0, views=0, max_registrations=100, registration_status="open",
            created_at=day(1, i), updated_at=day(1, i),
        ))
    return frame(spark, CAMPUS_EVENTS, rows)


def ids(df, col="id"):
    return sorted(int(r[col][1:]) for r in df.select(col).collect())


def test_search_filters(seed):
    assert ids(D.discover_events(seed, fee="free")) == [3, 6, 9, 12]
    assert ids(D.discover_events(seed, city="pune")) == [4, 5, 6, 8, 9, 11, 12]
    assert ids(D.discover_events(seed, types=["Hackathon"])) == [1, 9, 10, 11]
    assert ids(D.discover_events(seed, types=["hackathon"])) == []
    assert ids(D.discover_events(seed, search="iit")) == [1, 2, 3, 10]


def test_default_rank_is_seed_order(seed):
    ranked = D.rank_events(seed).orderBy("position").select("id").collect()
    assert [r["id"] for r in ranked] == [f"e{i:02d}" for i in range(1, 13)]


def test_distinct_colleges(seed):
    colleges = [r["college"] for r in D.distinct_colleges(seed).orderBy("position").collect()]
    assert len(colleges) == 9
    assert colleges.index("IIIT Hyderabad") < colleges.index("IIT Bombay")


def test_single_organizer_dashboard(spark, seed):
    users = frame(spark, USERS, [dict(id="org", email="o@x.test", name="Org", role="organizer")])
    regs = frame(spark, REGISTRATIONS, [])
    row = A.organizer_kpis(users, seed, regs).collect()
    assert [tuple(r) for r in row] == [("org", 12, 0, 0, 0)]


def test_three_notions_of_listed(spark):
    ev = frame(spark, CAMPUS_EVENTS, [
        dict(id="a", organizer_id="o", status="pending_review", is_visible=True, college="X", city="Y"),
        dict(id="b", organizer_id="o", status="cancelled", is_visible=True, college="X", city="Y"),
    ])
    users = frame(spark, USERS, [dict(id="o", name="O", email="o@x", role="organizer")])
    assert sorted(r["id"] for r in D.listed(ev).collect()) == ["a"]
    assert sorted(r["id"] for r in D.legacy_listed(ev, users).collect()) == ["a", "b"]
    assert D.open_events(ev).count() == 0


def test_college_tier_beats_boost(spark):
    ev = frame(spark, CAMPUS_EVENTS, [
        dict(id="pict", college="PICT Pune", is_boosted=True, event_date=day(8, 1)),
        dict(id="iiitd", college="IIIT Delhi", is_boosted=False, event_date=day(9, 1)),
    ])
    order = [r["id"] for r in D.rank_events(ev).orderBy("position").collect()]
    assert order == ["iiitd", "pict"]


def test_wildcard_city_filter(spark):
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="p", city="Pune", status="live", is_visible=True)])
    assert D.discover_events(ev, city="p_ne").count() == 1


def test_confirmed_differs_by_generation(spark):
    users = frame(spark, USERS, [dict(id="o", role="organizer")])
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="e", organizer_id="o", views=0)])
    regs = frame(spark, REGISTRATIONS, [
        dict(id="r1", event_id="e", student_id="s1", payment_status="confirmed"),
        dict(id="r2", event_id="e", student_id="s2", payment_status="free_confirmed"),
    ])
    assert A.organizer_kpis(users, ev, regs).first()["confirmed_registrations"] == 2
    assert A.organizer_kpis(users, ev, regs, legacy=True).first()["confirmed_registrations"] == 1


def test_capacity_two_with_retries(spark):
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="e", status="live", max_registrations=2, registration_fee=0)])
    tries = frame(spark, ATTEMPTS, [
        dict(id=i, ts=day(5, 1, 10 + i), event_id="e", student_id=s) for i, s in enumerate("aabac")
    ])
    got = R.admit_registrations(tries, ev, frame(spark, REGISTRATIONS, [])).orderBy("attempt_id").collect()
    assert [r["outcome"] for r in got] == ["accepted", "duplicate", "accepted", "full", "full"]
    assert got[0]["payment_status"] == "free_confirmed" and got[0]["notes"] == ""


def test_notes_first_label_wins(spark):
    regs = frame(spark, REGISTRATIONS, [dict(id="r", notes="City: Pune | Phone: 99 | City: Mumbai | Note: hi")])
    row = R.backfill_notes(regs).first()
    assert (row["reg_city"], row["reg_phone"], row["reg_note"], row["filled"]) == ("Pune", "99", "hi", 3)


def test_submit_reject_submit_keeps_reason(spark):
    regs = frame(spark, REGISTRATIONS, [dict(id="r", event_id="e", student_id="s", payment_status="pending_payment")])
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="e", organizer_id="o")])
    acts = frame(spark, PAYMENT_ACTIONS, [
        dict(id=1, ts=day(5, 1, 10), registration_id="r", actor_id="s", action="submit", utr_number="U1"),
        dict(id=2, ts=day(5, 1, 11), registration_id="r", actor_id="o", action="reject", reason="blurry"),
        dict(id=3, ts=day(5, 1, 12), registration_id="r", actor_id="s", action="submit", utr_number=" U2 "),
    ])
    row = R.review_payments(regs, acts, ev).first()
    assert (row["payment_status"], row["utr_number"], row["rejection_reason"], row["applied"]) == (
        "payment_submitted", "U2", "blurry", 3)


def test_repeated_boost_capture_counts_from_first(spark):
    body = json.dumps({"event": "payment.captured", "payload": {"payment": {"entity": {"id": "pay1", "order_id": "ord1"}}}})
    hooks = frame(spark, WEBHOOKS, [dict(id="w1", received_at=day(5, 1), body=body),
                                    dict(id="w1", received_at=day(5, 2), body=body)])
    pays = frame(spark, PAYMENTS, [dict(id="p", user_id="o", event_id="e", type="boost", amount=1,
                                        status="pending", gateway_order_id="ord1", metadata='{"days":"2"}')])
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="e", organizer_id="o", name="E")])
    users = frame(spark, USERS, [dict(id="o", name="O", email="o@x")])
    done = P.completed_payments(pays, P.reconcile_payments(pays, P.parse_captures(hooks)))
    row = P.apply_boosts(done, ev, users).first()
    assert row["boost_expiry"].astimezone(UTC) == day(5, 3)


def test_team_text_when_no_members(spark):
    regs = frame(spark, REGISTRATIONS, [dict(id="r", student_id="s", event_id="e")])
    users = frame(spark, USERS, [dict(id="s", name="S", email="s@x")])
    members = frame(spark, TEAM_MEMBERS, [])
    assert A.event_roster(regs, users, members).first()["team_members"] is None
    assert A.team_lists(regs, members).first()["team_members_list"] == ""


def test_delete_with_one_registration(spark):
    reqs = frame(spark, API_REQUESTS, [dict(id=1, ts=day(5, 1), kind="event_delete", actor_id="o", target_id="e", body={})])
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="e", organizer_id="o")])
    regs = frame(spark, REGISTRATIONS, [dict(id="r", event_id="e", student_id="s")])
    members = frame(spark, TEAM_MEMBERS, [dict(id="m", registration_id="r", name="M", email="m@x")])
    none = frame(spark, PAYMENTS, [])
    paid = frame(spark, PAYMENTS, [dict(id="p", user_id="s", registration_id="r", type="registration", amount=1)])
    assert older_rules.delete_events(reqs, ev, regs).first()["outcome"] == "blocked"
    row = EA.delete_events(reqs, ev, regs, members, none).first()
    assert (row["outcome"], row["registrations_removed"], row["members_removed"]) == ("deleted", 1, 1)
    assert EA.delete_events(reqs, ev, regs, members, paid).first()["outcome"] == "blocked"


def test_team_size_zero_by_generation(spark):
    body = {"name": "N", "event_type": "Technical", "college": "C", "city": "X", "event_date": "2026-07-01T10:00:00Z",
            "max_registrations": "10", "min_team_size": "0"}
    reqs = frame(spark, API_REQUESTS, [dict(id=1, ts=day(5, 1), kind="event_create", actor_id="o", body=body)])
    profiles = frame(spark, USER_PROFILES, [])
    assert EA.intake_events(reqs, "active").first()["min_team_size"] == 1
    assert EA.intake_events_legacy(reqs, profiles).first()["min_team_size"] == 0


def test_free_event_without_payee_uses_fallback(spark):
    ev = frame(spark, CAMPUS_EVENTS, [dict(id="e", name="A very long event name here", college="C",
                                            registration_fee=0, upi_id="")])
    row = R.payment_requests(ev, "Event-", "payments@upi").first()
    assert row["upi_url"] == "upi://pay?pa=payments@upi&pn=C&am=0&cu=INR&tn=Event-A very long event na"


def test_emails_differ_by_case(spark):
    reqs = frame(spark, API_REQUESTS, [
        dict(id=i, ts=day(5, 1, 10 + i), kind="signup",
             body={"name": "N", "email": e, "college": "C", "city": "X"})
        for i, e in enumerate(["A@example.org", "a@example.org"])
    ])
    got = AC.intake_accounts(reqs, frame(spark, USERS, [])).collect()
    assert sorted(r["outcome"] for r in got) == ["created", "created"]
