"""JSON files read with a declared schema, where a value that doesn't fit stops the job.

Spark's own JSON reader turns numbers into text and numbers into times where a schema asks for
them. Here each value must have the kind of JSON value that its column's type is written as.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Types whose values are written as JSON text.
TEXT_TYPES = (T.StringType, T.TimestampType)


def _misfits(node: Column, kind: T.DataType) -> Column:
    """Whether text, or a time, anywhere in a JSON value is written as something else."""
    if isinstance(kind, TEXT_TYPES):
        return ~F.schema_of_variant(node).isin("STRING", "VOID")
    if isinstance(kind, T.StructType):
        return reduce(or_, [F.coalesce(_misfits(F.variant_get(node, f"$['{f.name}']", "variant"), f.dataType), F.lit(False)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return F.exists(F.try_variant_get(node, "$", "array<variant>"), lambda item: F.coalesce(_misfits(item, kind.elementType), F.lit(False)))
    if isinstance(kind, T.MapType):
        values = F.map_values(F.try_variant_get(node, "$", "map<string,variant>"))
        return F.exists(values, lambda item: F.coalesce(_misfits(item, kind.valueType), F.lit(False)))
    return F.lit(False)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as one JSON object a line; NULL is written out, times keep their microseconds."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampFormat", TIME).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of JSON files in a declared schema; reading fails on a broken line or a value of another type.

    Missing keys are NULL and unknown ones are ignored, as in a table that gained columns.
    """
    parsed = F.from_json("value", schema, {"mode": "FAILFAST", "timestampFormat": TIME})
    known = F.concat_ws(", ", *[
        F.when(_misfits(F.variant_get("document", f"$['{f.name}']", "variant"), f.dataType), F.lit(f.name)) for f in schema.fields])
    lines = spark.read.text(path).filter("trim(value) != ''").select("value", F.try_parse_json("value").alias("document"))
    message = F.concat(F.lit(f"{path}: not of the declared type: "), known)
    checked = lines.select(F.when(known == "", parsed).otherwise(F.raise_error(message)).alias("row"))
    return checked.select("row.*")
