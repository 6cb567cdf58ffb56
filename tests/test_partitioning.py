"""Results do not depend on how many shuffle partitions the session uses."""

import os

import pytest

from campusflow.plans import dashboards, discovery, registrations
from campusflow.sources.store import TableStore
from conftest import data_root

JOBS = [dashboards.organizer_registrations, discovery.event_listing, dashboards.student_history,
        dashboards.daily_views_by_event]


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, job):
    base = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(job(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(job(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_admission_same_for_any_partition_count(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        few = _rows(registrations.admit_registrations(spark, base, store=TableStore(spark, str(tmp_path / "a"))))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = _rows(registrations.admit_registrations(spark, base, store=TableStore(spark, str(tmp_path / "b"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
