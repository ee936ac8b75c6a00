"""DataFrame-level schema and column helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql("VALUES (0)").limit(0).select().to(schema.toNullable())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used in reports."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into every filter on it, which would
    repeat document parsing or Python UDF calls. Generator output is not inlined.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(output_col))
