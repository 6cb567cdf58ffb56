"""Structured Streaming forms of view counting, gateway finalization and admission.

Each job reads an append-only log as a file stream and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.

Jobs that change tables do so in ``foreachBatch`` against committed state: batch
``N`` reads the table versions committed by the last finished batch, writes its
own versions labelled ``N``, and records ``N`` as finished last. A batch that is
replayed after a failure therefore recomputes exactly the same versions, and a
batch already recorded as finished is skipped, so nothing is applied twice.
Deduplication without an event-time bound keeps one key per id in the state
store; the RocksDB provider keeps that state on local disk rather than in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import registrations as R
from campusflow.plans.payments import FINALIZE_GATEWAY_PAYMENTS_SQL, decide_captures, gateway_changes, overlay
from campusflow.session import work_dir
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.store import TableStore
from campusflow.sources.tables import Tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream of one log table in ``folder``, with its declared schema.

    ``glob`` selects the table's files inside the folder (``<table>.parquet`` by default). What it
    selects may be single files or folders of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The braces make the path a pattern, and a stream takes a single file only by a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{glob or f'{table}{{.parquet}}'}")


# Layout of the state each job keeps beside its checkpoint; a new layout starts new folders
# instead of resuming from state it cannot read.
STATE_FORMAT = "5"


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one job over one source folder."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{job}/format={STATE_FORMAT}/{key}"


def _run(query_builder: Callable[[], object], restarts: int = 1) -> None:
    # Run to the end of the available input, then start again from the checkpoint to
    # show the resumed query picks up nothing twice.
    for _ in range(1 + restarts):
        q = query_builder()
        q.awaitTermination()


class BatchLedger:
    """Which micro-batch last finished, kept beside a job's table versions."""

    def __init__(self, store: TableStore):
        self.store = store

    def finished(self) -> int | None:
        v = self.store.current_version("_progress")
        return int(v) if v is not None else None

    def mark(self, batch_id: int) -> None:
        self.store.write("_progress", self.store.spark.createDataFrame([(batch_id,)], "batch bigint"), str(batch_id))


def _label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def stream_views(
    spark: SparkSession, base: str, root: str | None = None, restarts: int = 1,
    glob: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Running view count per event from the view log stream; late and repeated rows handled.

    Each distinct view id counts once however late it arrives. Counts are emitted as
    they change (update mode) into one folder per batch; the current count of an
    event is its value in the latest batch that changed it.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    root = root or stream_root(spark, "stream_views", base)
    out = f"{root}/running_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Appended, never replaced: a replayed batch adds the same counts again under
        # the same batch id, which leaves the latest count per event unchanged.
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    def build():
        counts = log_stream(spark, base, "view_log", glob, max_files).dropDuplicates(["id"]).groupBy("event_id").agg(
            F.count(F.lit(1)).alias("views")
        )
        return (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )

    _run(build, restarts)
    return current_counts(spark, out)


STREAM_VIEWS_SQL = """
SELECT event_id, count(DISTINCT id)::BIGINT AS views FROM view_log GROUP BY event_id
"""


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest emitted count per event across all written batches."""
    rows = spark.read.schema("event_id string, views bigint, batch_id bigint").parquet(folder)
    return rows.groupBy("event_id").agg(F.max_by("views", "batch_id").cast("bigint").alias("views"))


CHANGED_TABLES = ("payments", "registrations", "campus_events")

# What earlier batches left lies in at most so many folders; the next batch makes them one.
MOST_PARTS = 4


class BatchState:
    """Rows that batches hand on to later ones, as of the last finished batch.

    A batch writes only its own rows. Once they lie in ``MOST_PARTS`` folders, it folds them and its own
    into one, so a batch reads as few folders in an old stream as in a young one.
    """

    def __init__(self, store: TableStore, ledger: BatchLedger):
        self.store, self.ledger = store, ledger

    def parts(self, table: str) -> list[str]:
        last = self.ledger.finished()
        return [] if last is None else self.store.parts(table, _label(last))

    def read(self, table: str) -> DataFrame | None:
        parts = self.parts(table)
        return self.store.spark.read.parquet(*parts) if parts else None

    def add(self, table: str, rows: DataFrame, label: str, fold: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Write a batch's rows; returns the folders to publish. ``fold`` merges rows that make others obsolete."""
        parts = self.parts(table)
        if len(parts) < MOST_PARTS:
            return self.store.put_append(table, rows, label, parts)
        return [self.store.put(table, fold(self.read(table).unionByName(rows)), label)]


def latest_rows(changes: DataFrame) -> DataFrame:
    """The last state of every changed row."""
    return changes.groupBy("id").agg(F.max_by(F.struct(*changes.columns), "__batch").alias("__row")).select("__row.*")


def current_state(state: BatchState, base: DataFrame, table: str) -> DataFrame:
    """A table as of the last finished batch: its stored rows overlaid with every changed row.

    Batches keep only the rows they change (``<table>_changes``), so a batch costs
    what it changes rather than a rewrite of the table; the latest change of a row wins.
    """
    changes = state.read(f"{table}_changes")
    return base if changes is None else overlay(base, latest_rows(changes).drop("__batch"))


def stream_captures(
    spark: SparkSession, base: str, root: str | None = None, restarts: int = 1,
    glob: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Gateway notifications finalized as they arrive; each capture applied at most once.

    Each batch keeps the ids of the captures it decided, and later batches leave those out,
    however late they are delivered again. A payment completes with the first capture to
    arrive for its order. Each batch appends only the
    payment, registration and event rows it changes, plus its receipts and effects,
    and commits them together. Returns the effect rows of every finished batch.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    root = root or stream_root(spark, "stream_captures", base)
    store = TableStore(spark, f"{root}/tables")
    ledger = BatchLedger(store)
    kept = BatchState(store, ledger)
    t = Tables(spark, base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = ledger.finished()
        if last is not None and last >= batch_id:
            return
        label = _label(batch_id)
        state = {name: current_state(kept, t[name], name) for name in CHANGED_TABLES}
        batch.persist()
        try:
            run = decide_captures(
                t, store, label, batch, state["payments"].select(*SCHEMAS["payments"].fieldNames()),
                decided=kept.read("decided_captures"), on_arrival=True,
            )
            changes = gateway_changes(run, state["payments"].select(*SCHEMAS["payments"].fieldNames()),
                                      state["registrations"], state["campus_events"], label)
            written = {
                name: store.put(name, changes[name], label)
                for name in ("registration_receipts", "organizer_receipts", "unmatched_captures", "payment_effects")
            }
            written["decided_captures"] = kept.add("decided_captures", changes["decided_captures"], label, lambda rows: rows)
            for name in CHANGED_TABLES:
                stamped = changes[name].withColumn("__batch", F.lit(batch_id).cast("bigint"))
                written[f"{name}_changes"] = kept.add(f"{name}_changes", stamped, label, latest_rows)
        finally:
            batch.unpersist()
        store.commit(label, written)
        ledger.mark(batch_id)

    def build():
        hooks = log_stream(spark, base, "webhooks", glob, max_files)
        return (
            hooks.writeStream.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(apply)
            .start()
        )

    _run(build, restarts)
    return _finished_rows(spark, store, ledger, "payment_effects", "payment_id string, type string, effect string")


STREAM_CAPTURES_SQL = FINALIZE_GATEWAY_PAYMENTS_SQL.replace("rec.received_at AS completed_at", """
    (SELECT min(j.received_at) FROM j WHERE j.order_id = rec.order_id AND NOT j.rec) AS completed_at""")


def _finished_rows(spark: SparkSession, store: TableStore, ledger: BatchLedger, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` published by every finished batch, one version per batch."""
    finished = sorted(int(v) for v in store.published("_progress"))
    paths = store.published(table)
    chosen = [paths[_label(b)] for b in finished if _label(b) in paths]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen)


def total_seats(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_id").agg(F.sum("taken").alias("taken"))


def stream_admissions(
    spark: SparkSession, base: str, root: str | None = None, restarts: int = 1,
    glob: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Registration attempts admitted per micro-batch against the registrations committed so far.

    A copy of an attempt (same id) is decided once, however late it arrives. An
    attempt in a later batch is judged against registrations that already include
    every earlier admission, so it can never displace one. Each batch appends only
    the registrations it accepted. Returns the decisions of every finished batch.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    root = root or stream_root(spark, "stream_admissions", base)
    store = TableStore(spark, f"{root}/tables")
    ledger = BatchLedger(store)
    kept = BatchState(store, ledger)
    t = Tables(spark, base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = ledger.finished()
        if last is not None and last >= batch_id:
            return
        label = _label(batch_id)
        # Who is registered so far, and the seats taken: counted once, then added up batch by batch.
        earlier, counted = kept.read("registrations_changes"), kept.read("seats")
        pair = ["event_id", "student_id"]
        regs = t.registrations.select(*pair) if earlier is None else t.registrations.select(*pair).union(earlier.select(*pair))
        stored = None if counted else store.stage(
            "stored_seats", t.registrations.groupBy("event_id").agg(F.count("*").alias("taken")), label)
        batch.persist()
        try:
            decisions_path = store.put(
                "admission_decisions", R.admit_registrations(batch, t.campus_events, regs, seats=total_seats(counted or stored)), label)
        finally:
            batch.unpersist()
        accepted = R.accepted_registrations(spark.read.parquet(decisions_path))
        seats = accepted.groupBy("event_id").agg(F.count("*").alias("taken"))
        store.commit(label, {
            "admission_decisions": decisions_path,
            "registrations_changes": kept.add(
                "registrations_changes", accepted.withColumn("__batch", F.lit(batch_id).cast("bigint")), label, latest_rows),
            "seats": kept.add("seats", seats.union(stored) if stored else seats, label, total_seats),
        })
        ledger.mark(batch_id)

    def build():
        tries = log_stream(spark, base, "attempts", glob, max_files).dropDuplicates(["id"])
        return (
            tries.writeStream.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(apply)
            .start()
        )

    _run(build, restarts)
    schema = (
        "attempt_id bigint, event_id string, student_id string, outcome string, payment_status string, "
        "payment_amount bigint, notes string"
    )
    return _finished_rows(spark, store, ledger, "admission_decisions", schema)
