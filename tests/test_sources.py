"""Typed reads, snapshots, roster files and versioned table folders."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from campusflow.plans.exports import export_rosters
from campusflow.sources import rosters
from campusflow.sources.rosters import read_rosters
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.snapshot import export_tables, read_snapshot, restore_absent, saved_at
from campusflow.sources.store import TableStore
from campusflow.sources.tables import SchemaMismatch, Tables, load_table
from conftest import data_root


def _multiset(df):
    return sorted((tuple(map(repr, r)) for r in df.collect()))


def test_load_table_fails_on_missing_or_retyped_column(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    users = spark.read.parquet(os.path.join(base, "users.parquet"))
    users.drop("role").write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatch, match="role: missing"):
        load_table(spark, str(tmp_path), "users")
    views = spark.read.parquet(os.path.join(base, "view_log.parquet"))
    views.withColumn("id", F.col("id").cast("string")).write.parquet(str(tmp_path / "view_log.parquet"))
    with pytest.raises(SchemaMismatch, match="id: stored string"):
        load_table(spark, str(tmp_path), "view_log")


def test_snapshot_round_trip_and_restore(spark, tmp_path):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    tables = {name: t[name] for name in SCHEMAS}
    path = export_tables(spark, tables, str(tmp_path / "snap"), "2026-06-01T00:00:00Z")
    back = read_snapshot(spark, path, SCHEMAS)
    assert str(saved_at(spark, path)).startswith("2026-06-01")
    for name in ("users", "attempts", "api_requests", "webhooks"):
        assert _multiset(back[name]) == _multiset(tables[name])
    live_rows = t.users.orderBy("id").limit(10).collect()
    live = spark.createDataFrame(live_rows, SCHEMAS["users"])
    restored = restore_absent(live, back["users"])
    live_ids = {r["id"] for r in live_rows}
    missing = [r for r in back["users"].collect() if r["id"] not in live_ids]
    assert restored.count() == len(live_rows) + len(missing)


def test_roster_files_are_in_position_order(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "rosters")
    rows = export_rosters(spark, base, path=out)
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".csv")]
    assert files
    for path in files:
        assert "event_id=" in path and "slug=" in path
        with open(path, newline="", encoding="utf-8") as fh:
            positions = [int(rec["position"]) for rec in csv.DictReader(fh)]
        assert positions == sorted(positions)
    back = read_rosters(spark, out)
    assert _multiset(back.select(*rows.columns)) == _multiset(rows)


def _contents(root):
    """Every visible file under ``root``: its bytes by folder, part files of one folder in order."""
    found = {}
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if not f.startswith((".", "_"))):
            with open(os.path.join(folder, name), "rb") as file:
                found.setdefault(os.path.relpath(folder, root), []).append(file.read())
    return found


def test_roster_files_on_disk_equal_those_of_other_storage(spark, tmp_path):
    # Names and ids are made up for the test: they hold every character that CSV or a folder name must escape.
    odd = ["a,b", 'say "hi"', "two\nlines", "cr\rhere", " blanks ", "", None, "\\N", "back\\slash", '\\"', "Zoë 李", "#1", "'"]
    made = [(i + 1, f"r{i}", text, text, text, text, text, text or "", "paid", event, "made-up")
            for event in ("e1", "a/b:c=%d", "x [1]{2}^*?#'\"\\", "e 2") for i, text in enumerate(odd)]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rosters.ROSTER_SCHEMA if f.name != "registration_date")
    rows = spark.createDataFrame(made, kinds).withColumn("registration_date", F.expr("timestamp_micros(1700000000123456 + position)"))
    disk, other = str(tmp_path / "disk"), str(tmp_path / "other")
    one = rows.repartition(3, "event_id")
    rosters.write_rosters(one, disk)
    rosters._write_remote(one.sortWithinPartitions("event_id", "slug", "position").select(*rosters.ROSTER_SCHEMA.names), other)
    assert _contents(disk) == _contents(other)
    assert len(_contents(disk)) == 4
    assert _multiset(read_rosters(spark, disk)) == _multiset(read_rosters(spark, other))


def test_a_roster_costs_one_new_file(spark, sf0001, tmp_path):
    """On a mounted disk each new file may cost a process, so none is made beside the rosters."""
    out = str(tmp_path / "rosters")
    export_rosters(spark, sf0001, path=f"file:{out}")
    made = [f for folder, _, files in os.walk(out) if folder != out for f in files]
    assert made and all(f.endswith(".csv") for f in made)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert os.listdir(tmp_path) == ["rosters"]


def test_store_publishes_current_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(3), "a")
    store.write("t", spark.range(5), "b")
    assert store.current_version("t") == "b"
    assert store.read("t").count() == 5
    assert store.read("t", "a").count() == 3


def test_store_never_replaces_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.write("t", spark.range(2), "v")
    second = store.write("t", spark.range(4), "v")
    assert first != second
    assert os.path.isdir(first) and os.path.isdir(second)
    assert store.read("t", "v").count() == 4


def test_roster_export_refuses_existing_folder(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("someone else's file")
    with pytest.raises(Exception):
        export_rosters(spark, base, path=str(out))
    assert (out / "keep.txt").read_text() == "someone else's file"


def test_load_tables_registers_typed_views(spark):
    from campusflow.plans.exports import load_tables

    load_tables(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert spark.table("attempts").schema == SCHEMAS["attempts"]
    assert spark.sql("SELECT count(*) AS n FROM campus_events").first()["n"] > 0


def test_seeding_again_from_its_own_output_adds_nothing(spark):
    from campusflow.operators.accounts import seed_users_by_email

    t = Tables(spark, os.path.join(data_root(), "odd"))
    first = seed_users_by_email(t.users, t.api_requests)
    assert first.filter("source = 'incoming'").count() > 0
    again = seed_users_by_email(first.select("email", "id", "name", "role"), t.api_requests)
    assert again.filter("source = 'incoming'").count() == 0
    assert again.count() == first.count()


def test_append_publishes_parts_without_copying(spark, tmp_path):
    from campusflow.plans.registrations import admit_registrations
    from campusflow.sources.tables import table_path

    base = os.path.join(data_root(), "sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    decided = admit_registrations(spark, base, store=store)
    parts = store.parts("registrations")
    assert parts[0] == table_path(base, "registrations") and len(parts) == 2
    accepted = decided.filter("outcome = 'accepted'").count()
    t = Tables(spark, base)
    nxt = store.read("registrations")
    assert nxt.count() == t.registrations.count() + accepted
    assert nxt.select("id").distinct().count() == nxt.count()
    assert spark.read.parquet(parts[1]).count() == accepted
