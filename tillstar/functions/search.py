"""Binary search over a literal array of integers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def numeric_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal, passed to Spark as a single JSON string regardless of its length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` less than ``value`` using binary search; return 0 for null."""
    sorted_array = numeric_array_literal(sorted_values)
    strides = numeric_array_literal(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, (count + stride - 1).cast("int")) < value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0).cast("bigint"), search_step)
