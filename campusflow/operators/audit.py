"""Constraint audit: every row that breaks a key, uniqueness, not-null, domain or reference rule.

Stored tables do not enforce the current schema's constraints, so they are checked
in bulk: one violation row per broken rule and row (per repeated value for keys).
NULLs never collide in key or unique columns, and a NULL reference is not checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.schemas import REQUIRED

PRIMARY_KEYS = {
    "users": "id",
    "user_profiles": "user_id",
    "campus_events": "id",
    "registrations": "id",
    "team_members": "id",
    "payments": "id",
}

UNIQUE = {
    "users": [("email",), ("external_id",)],
    "registrations": [("event_id", "student_id")],
}

# Allowed values of the enumerated columns, compared exactly.
DOMAINS = {
    ("users", "role"): ("student", "organizer", "admin"),
    ("campus_events", "status"): ("draft", "pending_review", "active", "live", "upcoming", "cancelled"),
    ("campus_events", "registration_status"): ("open", "closed", "full"),
    ("campus_events", "participation_type"): ("individual", "team"),
    ("payments", "type"): ("registration", "listing", "boost"),
}

# (table, column, referenced table); every referenced key is the target table's id.
REFERENCES = (
    ("campus_events", "organizer_id", "users"),
    ("registrations", "student_id", "users"),
    ("payments", "user_id", "users"),
    ("user_profiles", "user_id", "users"),
    ("registrations", "event_id", "campus_events"),
    ("payments", "event_id", "campus_events"),
    ("team_members", "registration_id", "registrations"),
    ("payments", "registration_id", "registrations"),
)

_OUT = ["table_name", "rule", "column_name", "row_id", "value"]


def _repeats(name: str, df: DataFrame, rule: str, cols: tuple[str, ...]) -> DataFrame:
    first = df.columns[0]
    filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    value = F.concat_ws(",", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0]).cast("string")
    return (
        df.filter(filled)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__n"), F.min(F.col(first).cast("string")).alias("row_id"))
        .filter(F.col("__n") > 1)
        .select(
            F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(",".join(cols)).alias("column_name"), "row_id", value.alias("value"),
        )
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violation over the six core tables: pk, unique, not_null, enum, fk."""
    parts: list[DataFrame] = []
    for name, key in PRIMARY_KEYS.items():
        parts.append(_repeats(name, tables[name], "pk", (key,)))
    for name, groups in UNIQUE.items():
        for cols in groups:
            parts.append(_repeats(name, tables[name], "unique", cols))
    for name, cols in REQUIRED.items():
        df = tables[name]
        first = df.columns[0]
        # One pass per table: every required column checked, each NULL becomes a row.
        flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(
            df.select(F.col(first).cast("string").alias("row_id"), F.explode(flags).alias("column_name")).select(
                F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"), "column_name", "row_id",
                F.lit(None).cast("string").alias("value"),
            )
        )
    for (name, col), allowed in DOMAINS.items():
        df = tables[name]
        parts.append(
            df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).select(
                F.lit(name).alias("table_name"), F.lit("enum").alias("rule"), F.lit(col).alias("column_name"),
                F.col(df.columns[0]).cast("string").alias("row_id"), F.col(col).cast("string").alias("value"),
            )
        )
    for name, col, target in REFERENCES:
        df = tables[name]
        ids = tables[target].select(F.col("id").alias(col))
        parts.append(
            df.filter(F.col(col).isNotNull()).join(ids, col, "left_anti").select(
                F.lit(name).alias("table_name"), F.lit("fk").alias("rule"), F.lit(col).alias("column_name"),
                F.col(df.columns[0]).cast("string").alias("row_id"), F.col(col).cast("string").alias("value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts).select(*_OUT)
