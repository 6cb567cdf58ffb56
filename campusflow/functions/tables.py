"""Row-level helpers shared by the jobs: derived ids and column-wise replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_id(prefix: str, key: str | Column) -> Column:
    """A UUID-shaped id derived from a change id, so a replay yields the same id."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.sha2(F.concat(F.lit(prefix + ":"), k.cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def rows_with_changes(table: DataFrame, changes: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Next version of a table: ``cols`` replaced from ``changes`` on rows it names by ``key``.

    ``changes`` holds ``key`` and the new ``cols`` (already final); other rows and
    columns stay as they are.
    """
    marked = changes.select(F.col(key).alias("__k"), F.lit(True).alias("__hit"), *[F.col(c).alias(f"__new_{c}") for c in cols])
    joined = table.join(marked, table[key] == marked["__k"], "left")
    out = []
    for c in table.columns:
        if c in cols:
            out.append(F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(table[c]).alias(c))
        else:
            out.append(table[c])
    return joined.select(*out)
