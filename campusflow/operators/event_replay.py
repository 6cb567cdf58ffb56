"""All event-admin requests applied in one order of time, each to the events as those before left them.

Who may change an event depends on its owner at that moment, and which events a reassignment moves
depends on their names at that moment. So each event's requests are walked through in order, but only with
the few columns that decide them; the walk holds one event's owner and name at a time. What the
requests that took effect put into the events is then settled by joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.ranking import last_before
from campusflow.functions.tables import rows_with_changes
from campusflow.operators.event_admin import PATCHABLE, events_after_patches

STEP = ("event_id", "ts", "request_id", "kind", "actor_id", "allowed", "renames", "name", "organizer_id")
END = "9999-12-31"


def event_steps(requests: DataFrame, events: DataFrame, created: DataFrame, admins: DataFrame, blocked: DataFrame) -> DataFrame:
    """The requests that may touch each event, between its start and its end.

    ``created`` holds the events made by requests, with request_id. ``blocked`` names the events that can't be deleted.
    """
    none = {"event_id": "string", "ts": "timestamp", "request_id": "bigint", "kind": "string", "actor_id": "string",
            "allowed": "boolean", "renames": "boolean", "name": "string", "organizer_id": "string"}

    def steps(df: DataFrame, **values) -> DataFrame:
        return df.select(*[(values[c] if c in values else F.lit(None)).cast(kind).alias(c) for c, kind in none.items()])

    own = {c: F.col(c) for c in ("name", "organizer_id")}
    begun = steps(events, event_id=F.col("id"), kind=F.lit("start"), **own).unionByName(
        steps(created, event_id=F.col("id"), ts=F.col("created_at"), request_id=F.col("request_id"), kind=F.lit("start"), **own))
    keys = F.map_keys("body")
    direct = requests.filter(F.col("kind").isin("event_patch", "event_delete", "event_approve") & F.col("target_id").isNotNull())
    direct = direct.join(admins.select(F.col("id").alias("actor_id"), F.lit(True).alias("admin")).distinct(), "actor_id", "left").join(
        blocked.select(F.col("event_id").alias("target_id"), F.lit(True).alias("held")).distinct(), "target_id", "left")
    allowed = (F.when(F.col("kind") == "event_patch", F.arrays_overlap(keys, F.array(*map(F.lit, PATCHABLE))))
               .when(F.col("kind") == "event_approve", F.col("admin").isNotNull()).otherwise(F.col("held").isNull()))
    direct = steps(direct, event_id=F.col("target_id"), ts=F.col("ts"), request_id=F.col("id"), kind=F.col("kind"), actor_id=F.col("actor_id"),
                   allowed=F.coalesce(allowed, F.lit(False)), renames=F.array_contains(keys, "name"), name=F.col("body")["name"])
    moves = steps(requests.filter("kind = 'event_reassign'"), ts=F.col("ts"), request_id=F.col("id"), kind=F.col("kind"),
                  name=F.col("body")["event_name"], organizer_id=F.col("body")["organizer_id"])
    # An event can only be named by a name that it has at some time.
    names = begun.select("event_id", "name").unionByName(
        direct.filter("kind = 'event_patch' AND renames").select("event_id", "name")).distinct()
    named = moves.filter("name != '*'").drop("event_id").join(names, "name").select(*STEP)
    ends = begun.select(*[F.to_timestamp(F.lit(END)).alias(c) if c == "ts" else F.lit("end").alias(c) if c == "kind"
                          else F.col(c) if c == "event_id" else F.lit(None).cast(kind).alias(c) for c, kind in none.items()])
    # Of the moves of all events, only the last one before each step matters.
    star = F.when(F.col("kind") == "everything", F.struct("ts", "request_id", "organizer_id"))
    dated = direct.unionByName(named).unionByName(ends).unionByName(moves.filter("name = '*'").withColumn("kind", F.lit("everything")))
    placed = last_before(dated, star, ["ts", "request_id"], [], "star").filter("kind != 'everything'")
    return begun.unionByName(placed, allowMissingColumns=True)


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each request did to an event, from its steps in order; an event's end tells its last owner."""
    event = owner = name = since = None
    gone = True
    for batch in batches:
        out = []
        for step in batch.to_pylist():
            key, kind = (step["ts"], step["request_id"] or 0), step["kind"]
            if step["event_id"] != event:
                # Until an event starts, there is nothing to change.
                event, gone = step["event_id"], True
            if kind == "start":
                owner, name, gone = step["organizer_id"], step["name"], False
                since = key if step["ts"] else None
                continue
            star = step["star"]
            if star and not gone and (since is None or (star["ts"], star["request_id"]) > since):
                owner, since = star["organizer_id"], (star["ts"], star["request_id"])
            mine = not gone and owner is not None and owner == step["actor_id"]
            if kind == "end":
                outcome = "deleted" if gone else "stands"
            elif kind == "event_reassign":
                if gone or since and key < since or name != step["name"]:
                    continue
                owner, since, outcome = step["organizer_id"], key, "moved"
            elif kind == "event_approve":
                outcome = "forbidden" if not step["allowed"] else "not_found" if gone else "approved"
            elif kind == "event_delete":
                outcome = "not_found" if not mine else "deleted" if step["allowed"] else "blocked"
                gone = gone or outcome == "deleted"
            else:
                outcome = "rejected" if not step["allowed"] else "applied" if mine else "not_found"
                if outcome == "applied" and step["renames"]:
                    name = step["name"]
            out.append((step["event_id"], step["request_id"], kind, outcome, owner))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["event_id", "request_id", "kind", "outcome", "organizer_id"])


def decide_requests(steps: DataFrame) -> DataFrame:
    """One row per event and request that reached it, and one per event for its end."""
    ordered = steps.repartition("event_id").sortWithinPartitions("event_id", F.col("ts").asc_nulls_first(), F.expr("kind != 'start'"), "request_id")
    return ordered.mapInArrow(walk, "event_id string, request_id bigint, kind string, outcome string, organizer_id string")


def events_after_requests(events: DataFrame, requests: DataFrame, decided: DataFrame) -> DataFrame:
    """All events with what the requests put into them, and ``deleted``."""
    done = decided.filter(F.col("outcome").isin("applied", "approved")).select("event_id", "request_id")
    effective = requests.withColumnRenamed("id", "request_id").join(done, "request_id")
    fields = effective.select("event_id", "ts", "request_id", F.explode(
        F.when(F.col("kind") == "event_approve", F.create_map(F.lit("status"), F.lit("active"))).otherwise(F.col("body"))).alias("field", "value"))
    winners = fields.filter(F.col("field").isin(*PATCHABLE)).groupBy("event_id", "field").agg(
        F.max_by(F.struct("value"), F.struct("ts", "request_id")).alias("last")).select("event_id", "field", "last.value")
    approved = effective.filter("kind = 'event_approve'").groupBy(F.col("event_id").alias("id")).agg(F.max("ts").alias("updated_at"))
    ends = decided.filter("kind = 'end'").select(F.col("event_id").alias("id"), "organizer_id", (F.col("outcome") == "deleted").alias("deleted"))
    after = rows_with_changes(events_after_patches(events, winners), approved, "id", ["updated_at"])
    return rows_with_changes(after, ends, "id", ["organizer_id"]).join(ends.select("id", "deleted"), "id")
