"""Streaming jobs equal their batch twins, across a stop and a restart."""

import os

from pyspark.sql import functions as F
from campusflow.plans.registrations import admit_registrations
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.store import TableStore
from campusflow.streaming import jobs as S
from conftest import data_root


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_stream_views_equals_distinct_count(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    got = S.stream_views(spark, base, root=str(tmp_path / "v"), restarts=1)
    want = spark.read.parquet(os.path.join(base, "view_log.parquet")).groupBy("event_id").agg(
        F.count_distinct("id").alias("views")
    )
    assert _rows(got) == _rows(want)
    again = S.stream_views(spark, base, root=str(tmp_path / "v"), restarts=0)
    assert _rows(again) == _rows(want)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    # Made-up views: five ids, three of them logged twice.
    views = [(i % 5, None, f"e{i % 5 % 2}", None, None) for i in range(8)]
    spark.createDataFrame(views, SCHEMAS["view_log"]).repartition(3).write.parquet(str(tmp_path / "view_log.parquet"))
    got = S.stream_views(spark, str(tmp_path), root=str(tmp_path / "v"))
    assert _rows(got) == [("e0", "3"), ("e1", "2")]


def test_stream_admissions_equals_batch(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    got = S.stream_admissions(spark, base, root=str(tmp_path / "a"))
    want = admit_registrations(spark, base, store=TableStore(spark, str(tmp_path / "batch")))
    assert _rows(got) == _rows(want)


def _split_log(spark, src, dst, table, column, parts):
    """Copy every table of ``src`` into ``dst`` and add ``table`` again as several files in time order."""
    import shutil
    import time as _time

    import pyarrow.parquet as pq

    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        shutil.copy(os.path.join(src, name), os.path.join(dst, name))
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by([(column, "ascending"), ("id", "ascending")])
    size = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * size, size), os.path.join(dst, f"{table}-part{i}.parquet"))
        _time.sleep(0.05)


def _parts_per_batch(monkeypatch):
    """Record how many folders each read of earlier batches' rows takes."""
    seen = []
    read = S.BatchState.parts

    def parts(self, table):
        found = read(self, table)
        seen.append((self.ledger.finished(), len(found)))
        return found

    monkeypatch.setattr(S.BatchState, "parts", parts)
    return seen


def test_admissions_never_count_stored_registrations_again(spark, tmp_path, monkeypatch):
    from campusflow.operators import registrations as R

    src = os.path.join(data_root(), "sf0.001")
    given, admit = [], R.admit_registrations

    def spy(attempts, events, regs, **more):
        given.append((more["seats"].inputFiles(), regs.columns))
        return admit(attempts, events, regs, **more)

    monkeypatch.setattr(S.R, "admit_registrations", spy)
    dst = str(tmp_path / "tables")
    _split_log(spark, src, dst, "attempts", "ts", 3)
    S.stream_admissions(spark, dst, root=str(tmp_path / "a"), glob="attempts-part*.parquet", max_files=1, restarts=0)
    assert len(given) == 3
    assert not any("registrations.parquet" in path for files, _ in given for path in files)


def test_stream_admissions_over_several_batches(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    dst = str(tmp_path / "tables")
    _split_log(spark, src, dst, "attempts", "ts", 3)
    got = S.stream_admissions(spark, dst, root=str(tmp_path / "a"), glob="attempts-part*.parquet", max_files=1)
    want = admit_registrations(spark, src, store=TableStore(spark, str(tmp_path / "batch")))
    assert _rows(got) == _rows(want)
