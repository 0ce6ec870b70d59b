"""Single-pass data profiling across multiple columns or tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, explode, expr, inline, lit, struct


def profile_columns(
    df: DataFrame, columns: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per column with ``column_name`` and the measures, even if ``df`` is empty.

    Each measure is a SQL aggregate expression with ``{0}`` as a placeholder for the column name.
    """
    profiles = (
        struct(
            lit(column).alias("column_name"),
            *(
                expr(f"{measure.format(column)} AS {name}")
                for name, measure in measures.items()
            ),
        )
        for column in columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_tables(tables: Mapping[str, DataFrame], *measures: Column) -> DataFrame:
    """Return ``name``, ``row_count`` and the measures for each table, including empty tables.

    Columns missing from a table are treated as null. All tables share a single aggregation.
    """
    spark = next(iter(tables.values())).sparkSession
    combined = spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(tables))).alias("name")
    )
    for name, df in tables.items():
        df = df.select("*", lit(name).alias("name"), lit(True).alias("_is_row"))
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("name").agg(count("_is_row").alias("row_count"), *measures)
