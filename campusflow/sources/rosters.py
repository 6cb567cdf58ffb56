"""Roster export: one CSV file set with a header per event, in a folder keyed by event and slug.

Rows come range-partitioned on (event, position), as numbering them leaves them, and are
sorted inside each task before the partitioned write. So every file holds its rows in position
order and a very large roster is written by several tasks as several files of one folder. NULL is written as ``\\N`` so that it
stays distinct from ``''`` when the files are read back.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROSTER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("registration_id", T.StringType()),
    T.StructField("student_name", T.StringType()),
    T.StructField("student_email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("college", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("team_members_list", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("registration_date", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("slug", T.StringType()),
])

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_rosters(rows: DataFrame, path: str) -> None:
    """Write roster rows under ``path/event_id=<id>/slug=<slug>/`` as CSV with a header.

    ``path`` must not exist yet; the export never replaces files.
    """
    data_cols = [f.name for f in ROSTER_SCHEMA.fields if f.name not in ("event_id", "slug")]
    # Numbering has spread a popular event over several partitions; each task writes its own
    # part file (with a header) in position order, without another shuffle.
    ordered = rows.sortWithinPartitions("event_id", "slug", "position").select(*data_cols, "event_id", "slug")
    folder = _local_folder(rows.sparkSession, path)
    if folder:
        _write_local(ordered, data_cols, folder)
    else:
        _write_remote(ordered, path)


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of a mounted disk, or None if it is in another kind of storage."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = storage.makeQualified(target).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_remote(ordered: DataFrame, path: str) -> None:
    ordered.write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy("event_id", "slug").csv(path)


def _write_local(ordered: DataFrame, data_cols: list[str], folder: str) -> None:
    """The same rosters on a mounted disk, where Hadoop may start a process for each new folder and file.

    Spark turns the rows into lines of CSV and its tasks store them. They fill a hidden folder next to ``folder``, which gets its name when all are done. A failed
    export leaves only the hidden folder.
    """
    if os.path.lexists(folder):
        raise AnalysisException(f"Path {folder} already exists.")
    parent, name = os.path.split(folder)
    hidden = os.path.join(parent, f".{name}-{uuid.uuid4().hex}")
    os.makedirs(hidden)
    header = ",".join(data_cols).encode() + b"\n"

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part = f"part-{task.partitionId():05d}.csv"
        # An attempt that is stopped halfway never touches the file of one that finished.
        draft = f".{part}-{task.taskAttemptId()}"
        lines = ((event, slug, line) for b in batches for event, slug, line in zip(*(c.to_pylist() for c in b.columns), strict=True))
        written = 0
        for (event, slug), roster in groupby(lines, key=itemgetter(0, 1)):
            target = os.path.join(hidden, f"event_id={_folder_value(event)}", f"slug={_folder_value(slug)}")
            os.makedirs(target, exist_ok=True)
            with open(os.path.join(target, draft), "wb") as file:
                file.write(header)
                file.writelines(line + b"\n" for _, _, line in roster)
            os.replace(os.path.join(target, draft), os.path.join(target, part))
            written += 1
        yield pa.RecordBatch.from_pydict({"files": [written]})

    line = F.to_csv(F.struct(*data_cols), CSV_OPTIONS).cast("binary")
    ordered.select("event_id", "slug", line).mapInArrow(store, "files bigint").write.format("noop").mode("overwrite").save()
    with open(os.path.join(hidden, "_SUCCESS"), "wb"):
        pass
    os.rename(hidden, folder)


def _folder_value(value: str | None) -> str:
    """A partition value as Spark spells it in a folder name."""
    if not value:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def read_rosters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROSTER_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
