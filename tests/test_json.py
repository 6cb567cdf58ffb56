"""JSON as a source: exact round trips, and values of another type stop the job."""

import json
import os

import pytest

from campusflow.plans.exports import restore_snapshot
from campusflow.sources.schemas import SCHEMAS, SIDE_SCHEMAS
from campusflow.sources.snapshot import export_tables
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables, load_table


def same(a, b):
    rows = lambda df: sorted(map(repr, df.collect()))
    return rows(a) == rows(b)


def test_tables_survive_json_exactly(spark, odd, tmp_path):
    t = Tables(spark, odd)
    names = ("users", "campus_events", "registrations", "attempts", "api_requests", "old_rows")
    path = export_tables(spark, {name: t[name] for name in names}, str(tmp_path), "2026-06-01T00:00:00Z", "json")
    from campusflow.sources.snapshot import read_snapshot

    back = read_snapshot(spark, path, SCHEMAS | SIDE_SCHEMAS)
    for name in names:
        assert back[name].schema == t[name].schema and same(back[name], t[name]), name


@pytest.mark.parametrize("table,field,value", [
    ("users", "name", 5), ("users", "created_at", 1700000000), ("users", "created_at", "yesterday"), ("payments", "amount", "12"),
    ("payments", "amount", 1.5), ("campus_events", "views", 1 << 40), ("campus_events", "is_paid", "true"), ("attempts", "team_members", ["a", 1]),
    ("attempts", "team_members", "a"), ("api_requests", "body", {"days": 5}), ("users", None, '{"id": "u1", "name'),
])
def test_a_value_of_another_type_stops_the_job(spark, tmp_path, table, field, value):
    folder = tmp_path / f"{table}.json"
    folder.mkdir()
    # A made-up row with one wrong value after a right one.
    line = value if field is None else json.dumps({"id": "u1", field: value} if table in ("users", "payments", "campus_events") else {"id": 1, field: value})
    (folder / "part.json").write_text('{"id": %s}\n%s\n' % ('"u0"' if table in ("users", "payments", "campus_events") else "0", line))
    with pytest.raises(Exception):
        load_table(spark, str(tmp_path), table, "json").collect()


def test_missing_and_unknown_keys_are_fine(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"id": "u1", "name": null, "unknown": 5, "created_at": "2026-01-02T03:04:05.678901Z"}\n')
    row = load_table(spark, str(tmp_path), "users", "json").first()
    assert (row["id"], row["name"], row["email"], row["created_at"].microsecond) == ("u1", None, None, 678901)


def test_restore_adds_lost_rows_once_and_a_misfit_changes_nothing(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    path = export_tables(spark, {"users": t.users, "payments": t.payments}, str(tmp_path / "s"), "2026-06-01T00:00:00Z", "json")
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("users", t.users.filter("id < '8'"), "older")
    kept = store.read("users").count()
    report = {r["table_name"]: tuple(r)[1:] for r in restore_snapshot(spark, sf0001, path, store).collect()}
    users, payments = t.users.count(), t.payments.count()
    assert report == {"users": (users, kept, users - kept), "payments": (payments, payments, 0)}
    assert same(Tables(spark, sf0001, store).users, t.users)
    assert [r["restored"] for r in restore_snapshot(spark, sf0001, path, store).collect()] == [0, 0]
    version = store.entries("users")
    with open(os.path.join(path, "payments", "made-up.json"), "w") as file:
        file.write('{"id": "new", "amount": "12"}\n')
    with pytest.raises(Exception):
        restore_snapshot(spark, sf0001, path, store)
    assert store.entries("users") == version
