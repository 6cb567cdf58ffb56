"""Published tables of jobs that build on each other, and captures that are decided once."""

import os

from pyspark.sql import functions as F

from campusflow.operators import accounts as AC
from campusflow.operators import follow_up
from campusflow.operators import payments as P
from campusflow.plans import admin, registrations
from campusflow.sources.schemas import WEBHOOKS
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_seed_merge_rerun_changes_nothing(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    admin.merge_accounts(spark, sf0001, store=store)
    users, profiles = _sorted(store.read("users")), _sorted(store.read("user_profiles"))
    assert admin.merge_accounts(spark, sf0001, store=store).filter("created").count() == 0
    assert (_sorted(store.read("users")), _sorted(store.read("user_profiles"))) == (users, profiles)


def test_new_profiles_have_times(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    admin.upsert_profiles(spark, sf0001, store=store)
    assert store.read("user_profiles").filter("created_at IS NULL OR updated_at IS NULL").count() == 0


def test_json_is_read_strictly(spark):
    # Bodies made up for this test.
    capture = '{"event":"payment.captured","payload":{"payment":{"entity":{"id":"p","order_id":"o"}}}}'
    bodies = {
        capture: "capture", '{"event":"x",' + capture[1:]: "capture", '{"a":1} xyz': "malformed", '{"a":1},{"b":2}': "malformed",
        '{"a":1}] xyz': "malformed", '{"a":1}} xyz': "malformed", '1,"b":2': "malformed", "": "malformed", ' {"a":1} ': "ignored",
    }
    hooks = spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "id string, body string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(0)))
    hooks = hooks.select(*[F.col(f.name).cast(f.dataType) if f.name in hooks.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in WEBHOOKS.fields])
    got = {int(r["delivery_id"]): r["outcome"] for r in P.parse_captures(hooks).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_accounts_keep_what_later_logins_and_links_gave(spark):
    users = spark.createDataFrame(
        [("a", "a@x", "local", None, None)], "id string, email string, auth_provider string, external_id string, avatar_url string"
    ).select("id", "email", F.lit("A").alias("name"), "avatar_url", "auth_provider", "external_id", F.lit("student").alias("role"),
             F.timestamp_seconds(F.lit(0)).alias("created_at"), F.timestamp_seconds(F.lit(0)).alias("updated_at"))
    logins = spark.createDataFrame(
        [(1, "linked", "a", None, None, None), (2, "linked", "a", "g1", "pic", None),
         (3, "created", "b", None, None, "b@x"), (4, "linked", "b", "g2", None, None)],
        "request_id bigint, outcome string, user_id string, external_id string, avatar_url string, email string",
    ).withColumns({"role": F.lit("student"), "name": F.lit("B"), "ts": F.timestamp_seconds("request_id")})
    after = {r["id"]: (r["external_id"], r["avatar_url"]) for r in AC.users_after_logins(users, logins).collect()}
    assert after == {"a": ("g1", "pic"), "b": ("g2", None)}
    links = spark.createDataFrame(
        [(1, "a", "linked", "g1", "new"), (2, "a", "linked", "g1", None)],
        "request_id bigint, user_id string, outcome string, external_id string, avatar_url string",
    ).withColumn("ts", F.timestamp_seconds("request_id"))
    assert AC.users_after_links(users, links).first()["avatar_url"] == "new"


def test_students_of_many_events_count_the_same_in_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(follow_up, "BLOCK_EVENTS", 20)
    tables = Tables(spark, sf0001)
    want, got = (_sorted(follow_up.related_events(tables.registrations, tables.campus_events, most_paired=n)) for n in (10**6, 3))
    assert want and got == want
