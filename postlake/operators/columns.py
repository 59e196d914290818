"""General-purpose helpers for DataFrame columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit


def single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Return a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(value.alias(name) for name, value in values.items())
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Catalyst pushes predicates through a projection by inlining its expressions, which would repeat
    a JSON parse or a model call. Wrapping the expression in a generator blocks this pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def union_outputs(**outputs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its output's name in ``kind``."""
    result, *other_dfs = (
        df.select(lit(kind).alias("kind"), "*") for kind, df in outputs.items()
    )
    for other_df in other_dfs:
        result = result.unionByName(other_df, allowMissingColumns=True)
    return result


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
