"""Daily column profiles and day-over-day distribution drift.

A single scan computes daily value counts for every column. The statistics are derived from those
counts, in which even the most frequent value has only one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    rpad,
    struct,
    to_date,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructField, TimestampNTZType, TimestampType

from sitemill.operators.joins import lookup_join
from sitemill.plans.sizing import broadcast_if_small, repartition_if_small
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import table_path

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def profile_table(table: DataFrame, time_column: str) -> DataFrame:
    """Profile every column of a table for each `day` of `time_column`. Duplicate rows are counted.

    Values are compared in their native type and output as strings; maps and variants are not orderable,
    so they are converted to JSON. `top_value` is the mode, with ties broken by the smallest value. `drift`
    is the total variation distance from the previous day's distribution, treating null as a value; it is
    null if that day has no rows. Rows with a null timestamp are grouped under a null day with null drift.
    """
    column_names = table.columns
    day = to_date(f"c{table.columns.index(time_column)}").alias("day")
    table = table.toDF(
        *(f"c{column_index}" for column_index in range(len(column_names)))
    )
    table = table.select(day, *map(_to_comparable, table.schema))
    # Each cell is a struct with one field per data type. Unused fields are null, so it sorts by its value.
    fields = table.schema.fields[1:]
    data_types = list(dict.fromkeys(field.dataType for field in fields))

    def build_cell(column_index: int, field: StructField) -> Column:
        typed_values = (
            col(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in data_types
        )
        return struct(
            lit(column_index).alias("column_no"),
            *(expr.alias(f"v{i}") for i, expr in enumerate(typed_values)),
        )

    def format_value(value: Column) -> Column:
        return coalesce(
            *(_as_text(value[f"v{i}"], dtype) for i, dtype in enumerate(data_types))
        )

    value_columns = [f"v{i}" for i in range(len(data_types))]
    unpivoted = repartition_if_small(table).select(
        "day", inline(array(*(build_cell(*pair) for pair in enumerate(fields))))
    )
    value_counts = unpivoted.groupBy("column_no", *value_columns, "day").count()
    value_window = Window.partitionBy("column_no", *value_columns).orderBy("day")
    previous_count = when(
        lag("day").over(value_window) == date_sub("day", 1),
        lag("count").over(value_window),
    )
    value_counts = lookup_join(
        value_counts.withColumn("count_before", zeroifnull(previous_count)),
        broadcast_if_small(_count_daily_rows(table)),
        "day",
    )

    value = when(
        greatest(lit(False), *map(isnotnull, value_columns)), struct(*value_columns)
    )
    mode_sort_key = when(
        value.isNotNull(), struct(F.expr("-count AS rarity"), value.alias("value"))
    )
    # Compare proportions over a common denominator so that identical distributions have exactly 0 drift.
    current_total, previous_total = (
        col(name).cast("decimal(18,0)") for name in ("row_count", "rows_before")
    )
    scaled_increase = greatest(
        col("count") * previous_total - col("count_before") * current_total, lit(0)
    )
    profiles = value_counts.groupBy("day", "column_no", "row_count", "rows_before").agg(
        F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.min(mode_sort_key).alias("top"),
        F.sum(scaled_increase).alias("gained"),
    )
    return profiles.select(
        "day",
        lit(column_names)[col("column_no")].alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        format_value(col("lowest")).alias("min_value"),
        format_value(col("highest")).alias("max_value"),
        format_value(col("top.value")).alias("top_value"),
        zeroifnull(-col("top.rarity")).alias("top_count"),
        F.expr("double(gained) / double(row_count) / double(rows_before) AS drift"),
    )


def _to_comparable(field: StructField) -> Column:
    type_name = field.dataType.simpleString()
    return (
        to_json(field.name).alias(field.name)
        if "map<" in type_name or "variant" in type_name
        else col(field.name)
    )


def _count_daily_rows(table: DataFrame) -> DataFrame:
    """Return `row_count` per `day`, and the previous day's count as `rows_before` (null if it has no rows)."""
    daily_counts = table.groupBy("day").agg(count("*").alias("row_count"))
    return materialize(
        daily_counts.join(
            daily_counts.selectExpr("day + 1 AS day", "row_count AS rows_before"),
            "day",
            "left",
        )
    )


def _as_text(value: Column, dtype: DataType) -> Column:
    text = value.cast("string")
    if not isinstance(dtype, TimestampType | TimestampNTZType):
        return text
    # Avoid `date_format`, which shifts `timestamp_ntz` values that fall in the session time zone's DST gap.
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))),
        len(_TIMESTAMP_FORMAT),
        "0",
    )


def table_profile_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    table: str = "edge_requests",
    time_column: str = "logged_at",
) -> DataFrame:
    """Profile every column of a source table by day, and measure day-over-day distribution drift."""
    output = resolve_output_folder(spark, output)
    with working_tables():
        profiles = profile_table(
            spark.read.parquet(table_path(data_dir, table)), time_column
        )
        return (
            StoredTable(spark, output)
            .overwrite(profiles.withColumnRenamed("day", "logged_day"))
            .read()
        )
