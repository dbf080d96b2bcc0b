"""The date dimension. Its size depends only on the date range, not on data volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.casts import literal
from tillstar.functions.dates import to_yyyymmdd
from tillstar.operators.frames import project
from tillstar.operators.scd import UNKNOWN_KEY, Dimension, build_unknown_member

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2028, 12, 31)
UNKNOWN = "Unknown"
# Partition column of the stored fact tables.
MONTH_COLUMN = "_month"

DAY_ATTRIBUTES = {
    "year": "bigint(year(full_date))",
    "quarter": "bigint(quarter(full_date))",
    "month_num": "bigint(month(full_date))",
    "month_name": "monthname(full_date)",
    "day_of_month": "bigint(day(full_date))",
    "day_of_week": "weekday(full_date) + 1L",
    "day_name": "dayname(full_date)",
    "week_of_year": "bigint(weekofyear(full_date))",
    "is_weekend": "weekday(full_date) >= 5",
    "is_month_end": "full_date = last_day(full_date)",
    "year_month": "date_format(full_date, 'yyyy-MM')",
}
DATE = Dimension(
    "date",
    natural_key="full_date",
    attributes=tuple(DAY_ATTRIBUTES),
    placeholders={
        **dict.fromkeys(["month_name", "day_name", "year_month"], UNKNOWN),
        **dict.fromkeys(["is_weekend", "is_month_end"], False),
    },
)


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return project(offsets_df, full_date=f"date_add({literal(start_date)}, int(id))")


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, including the unknown member. Weeks and weekdays follow ISO (Monday is 1)."""
    key_expr = f"{to_yyyymmdd('full_date')} AS date_key"
    dates_df = project(
        date_spine(spark, start_date, end_date), key_expr, "full_date", **DAY_ATTRIBUTES
    )
    return dates_df.unionByName(build_unknown_member(dates_df, DATE))


def month_of(key: str) -> str:
    """Return SQL for a date key's month as ``yyyymm``, or 0 for the unknown member."""
    return f"({key} DIV 100)"


def date_key(moment: str) -> str:
    """Return SQL that derives a timestamp's date key without a join, or -1 if it is null or out of range."""
    in_range = f"date({moment}) >= {literal(FIRST_DAY)} AND date({moment}) <= {literal(LAST_DAY)}"
    return f"if({in_range}, {to_yyyymmdd(moment)}, {UNKNOWN_KEY})"
