"""Embed small Python lists as query plan literals without a JVM call per element."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    values_sql = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"cast(array({values_sql}) as array<double>)")


def struct_array(rows: Iterable[Mapping[str, Any]], schema: StructType) -> Column:
    """Build a literal array of structs. Missing fields are null."""
    rows_json = json.dumps(list(rows), default=lambda dt: dt.isoformat())
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from the rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(F.inline(struct_array(rows, schema)))
