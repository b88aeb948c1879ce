"""People as JSON Lines, typed without trusting the writer.

A line is valid when it parses as one JSON object.  A field takes the value of its key, the last one if
the key repeats, and only when the JSON value has the declared type: a string for STRING, an integer for
INT/BIGINT (within the type's range).  Quoted numbers, text ages, nulls and absent keys give NULL.  Fields
are parsed as VARIANT, which keeps the JSON type of a value, so the check stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_OPTIONS = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"}


def parsed(line: Column, keys: Sequence[str]) -> Column:
    """A struct with the value of each key as a VARIANT; NULL unless the line is one JSON object.

    The parser ignores text after a value.  Such text breaks at least one of the two wrappings, as a
    member of an object and as an element of an array.
    """
    fields = ", ".join(f"`{k}`: variant" for k in keys)
    member = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), f"v struct<{fields}>, _bad string", _OPTIONS)
    element = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<v: string>>", _OPTIONS)
    return F.when(member["_bad"].isNull() & element.isNotNull(), member["v"])


def typed_field(v: Column, key: str, spark_type: str) -> Column:
    """The value of ``key`` when its JSON type matches ``spark_type``, else NULL."""
    value = v[key]
    kind = F.schema_of_variant(value)
    if spark_type == "string":
        ok = kind == "STRING"
    elif spark_type in ("int", "bigint"):
        ok = kind.isin(*_INTEGER_TYPES)
    else:
        raise ValueError(f"unsupported field type {spark_type}")
    return F.when(value.isNotNull() & ok, F.try_variant_get(value, "$", spark_type))


def with_validity(df: DataFrame, keys: Sequence[str], line_col: str = "line") -> DataFrame:
    """Adds the parsed ``keys`` as ``_v`` and a ``_valid`` flag."""
    return df.withColumn("_v", parsed(F.col(line_col), keys)).withColumn("_valid", F.col("_v").isNotNull())


def typed_people(df: DataFrame, fields: list[tuple[str, str]], line_col: str = "line") -> DataFrame:
    """Valid lines as typed rows of ``fields`` (name, spark type)."""
    checked = with_validity(df, [n for n, _ in fields], line_col).where("_valid")
    return checked.select(*[typed_field(F.col("_v"), n, t).alias(n) for n, t in fields])
