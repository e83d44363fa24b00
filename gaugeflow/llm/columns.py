"""Column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id (nulls last), with a text hash to distinguish duplicate ids."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that won't collide with existing ones, even if prefixed."""
    while any(name.lower().endswith(base_name) for name in df.columns):
        base_name += "_"
    return base_name


def first_row_per_key(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Return the first row per key by `order`. Each task shuffles only its first row per key."""
    row_num_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked_df.filter(F.col(row_num_col) == 1).drop(row_num_col)
