from collections import Counter

from pyspark.sql.functions import col, expr

from tests.llm.corpus import collect_row_counts
from tillstar.llm.ordering import with_cyclic_lag, with_prefix_sum


def test_prefix_sum_matches_partitioned_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id * id, 4) AS key", "nullif(least(id % 9, 3), 1) AS kind", "id AS n"
    )
    prefix_sum_sql = "sum(n) OVER (PARTITION BY kind ORDER BY key) - n"
    assert collect_row_counts(
        with_prefix_sum(df, "total", col("n"), ["key"], ["kind"])
    ) == collect_row_counts(df.withColumn("total", expr(prefix_sum_sql)))


def test_cyclic_lag_wraps_around_with_ties_and_nulls(spark):
    sorted_rows = [(None, "n"), *((key // 2, f"v{key:04}") for key in range(1000))]
    df = spark.createDataFrame(sorted_rows, "key bigint, value string")
    expected = Counter(
        (*row, sorted_rows[i - 1][1]) for i, row in enumerate(sorted_rows)
    )
    assert (
        collect_row_counts(with_cyclic_lag(df, "key", "value", "previous")) == expected
    )
    assert collect_row_counts(
        with_cyclic_lag(df.where("value = 'v0007'"), "key", "value", "previous")
    ) == {(3, "v0007", "v0007"): 1}
