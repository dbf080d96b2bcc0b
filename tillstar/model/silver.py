"""Silver layer: validate, deduplicate and standardize raw records into one row per key.

Validation runs first, so an older valid row is kept over a newer invalid one. Standardization runs last,
so ties are broken on raw values and string processing is applied only to the deduplicated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.functions.casts import read_date, read_integer
from tillstar.functions.dates import days_between, seconds_between
from tillstar.functions.numbers import as_amount, as_price, clamp_min, null_out_of_range
from tillstar.functions.text import lower_case, title_case, trimmed, upper_case
from tillstar.operators.cleanse import (
    LOADED_AT,
    PRECEDENCE,
    ColumnRules,
    conform_types,
    dedup_latest,
    standardize,
)
from tillstar.operators.frames import project
from tillstar.sources.catalog import SOURCES, Source

# Net revenue of a cleaned order line, excluding tax.
NET_REVENUE = "(quantity * unit_price - discount)"


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from the cleaned columns that precede it in the schema."""

    name: str
    value: str
    after: str


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one source. Rows where ``valid`` is false or null are dropped."""

    columns: ColumnRules
    valid: str = "true"
    derived: DerivedColumn | None = None


def _price_or_zero(amount: str) -> str:
    return f"coalesce({as_price(amount)}, 0.00)"


def _non_negative_price(amount: str) -> str:
    return as_price(clamp_min(amount))


# Spark treats NaN as greater than any number, so the rules on monetary columns exclude it explicitly.
CLEANING_RULES = {
    "categories": CleaningRules({"category_name": title_case}),
    "suppliers": CleaningRules(
        {
            "supplier_name": title_case,
            "country": title_case,
            "lead_time_days": clamp_min,
        }
    ),
    "products": CleaningRules(
        {
            "product_name": trimmed,
            "brand": title_case,
            "unit_price": as_price,
            "cost": as_price,
        },
        valid="unit_price > 0 AND cost >= 0 AND NOT isnan(unit_price + cost)",
        derived=DerivedColumn(
            "unit_margin", as_price("unit_price - cost"), after="cost"
        ),
    ),
    "inventory": CleaningRules(
        {
            "warehouse": upper_case,
            "stock_qty": lambda text: clamp_min(read_integer(text)),
            "restock_date": read_date,
        }
    ),
    "customers": CleaningRules(
        {
            **dict.fromkeys(
                ["first_name", "last_name", "country", "state", "city"], title_case
            ),
            "email": lower_case,
            "gender": upper_case,
            "age": lambda age: null_out_of_range(age, 13, 120),
        }
    ),
    "marketing_campaigns": CleaningRules(
        {"campaign_name": trimmed, "channel": title_case, "budget": as_amount},
        valid="end_date >= start_date",
        derived=DerivedColumn(
            "duration_days", days_between("start_date", "end_date"), after="budget"
        ),
    ),
    "coupons": CleaningRules(
        {"code": upper_case, "discount_type": upper_case, "discount_value": as_price},
        valid="discount_value > 0 AND NOT isnan(discount_value)",
    ),
    "orders": CleaningRules(
        {"status": upper_case, "payment_method": upper_case, "total_amount": as_amount},
        valid="total_amount >= 0 AND NOT isnan(total_amount)",
    ),
    "order_items": CleaningRules(
        {"unit_price": as_price, "discount": _price_or_zero, "tax": _price_or_zero},
        valid="quantity > 0 AND unit_price >= 0 AND NOT isnan(unit_price)",
        derived=DerivedColumn(
            "line_total", as_amount(f"{NET_REVENUE} + tax"), after="tax"
        ),
    ),
    "payments": CleaningRules(
        {
            "amount": as_amount,
            "payment_status": upper_case,
            "method": upper_case,
            "transaction_id": trimmed,
        },
        valid="amount >= 0 AND NOT isnan(amount)",
    ),
    "shipments": CleaningRules(
        {
            "shipping_status": upper_case,
            "carrier": title_case,
            "shipping_cost": _non_negative_price,
        },
        valid="delivery_date IS NULL OR delivery_date >= shipped_date",
        derived=DerivedColumn(
            "days_to_deliver",
            days_between("shipped_date", "delivery_date"),
            after="carrier",
        ),
    ),
    "returns": CleaningRules(
        {"reason": title_case, "refund_amount": _non_negative_price}
    ),
    "reviews": CleaningRules(
        {
            "rating": lambda rating: null_out_of_range(rating, 1, 5),
            "review_text": trimmed,
        },
        valid="rating IS NOT NULL",
    ),
    "web_sessions": CleaningRules(
        {"source": lower_case, "medium": lower_case, "device": title_case},
        valid="session_end IS NULL OR session_end >= session_start",
        derived=DerivedColumn(
            "session_duration_sec",
            seconds_between("session_start", "session_end"),
            after="session_end",
        ),
    ),
}


@dataclass(frozen=True)
class SourceRegistry:
    """Source definitions and their cleaning rules. A source without rules is only cast and deduplicated."""

    sources: Mapping[str, Source]
    rules: Mapping[str, CleaningRules]

    def rules_of(self, name: str) -> CleaningRules:
        return self.rules.get(name, CleaningRules({}))


SHOP_REGISTRY = SourceRegistry(SOURCES, CLEANING_RULES)


def silver_columns(name: str, book: SourceRegistry = SHOP_REGISTRY) -> list[str]:
    """Return a silver table's column names, ending with the three load audit columns."""
    columns = book.sources[name].schema.fieldNames()
    derived = book.rules_of(name).derived
    if derived:
        columns.insert(columns.index(derived.after) + 1, derived.name)
    return columns


def is_valid(name: str, book: SourceRegistry = SHOP_REGISTRY) -> str:
    """Return a SQL predicate that checks a raw row has a non-null key and passes its source's validation rule."""
    return f"{book.sources[name].key} IS NOT NULL AND ({book.rules_of(name).valid})"


def validate_rows(
    name: str, raw_df: DataFrame, book: SourceRegistry = SHOP_REGISTRY
) -> DataFrame:
    """Cast raw rows to the source schema and drop invalid rows."""
    return conform_types(raw_df, book.sources[name].schema).where(is_valid(name, book))


def _standardize_and_project(
    rules: CleaningRules, deduped_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    derived_exprs = (
        {rules.derived.name: f"{rules.derived.value} AS {rules.derived.name}"}
        if rules.derived
        else {}
    )
    return project(
        standardize(deduped_df, rules.columns),
        *[derived_exprs.get(column, column) for column in columns],
    )


def build_silver_table(
    name: str,
    raw_df: DataFrame,
    columns: Sequence[str] = (),
    per_load: bool = False,
    keep_precedence: bool = False,
    book: SourceRegistry = SHOP_REGISTRY,
    arrange: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Build a silver table with one row per key, or one per key and load if ``per_load`` is set.

    Ties are broken column by column in schema order, so columns after the last one in ``columns`` cannot
    affect the result. They are pruned from the scan and the shuffle.

    ``keep_precedence`` adds the raw values used to rank each row, for comparison with other batches.
    ``arrange`` repartitions the valid rows by columns it derives from their key. The result includes those columns.
    """
    source = book.sources[name]
    all_columns = silver_columns(name, book)
    columns = columns or all_columns
    tiebreak_columns = all_columns[
        : 1
        + max(all_columns.index(column) for column in columns if column != LOADED_AT)
    ]
    input_columns = [
        column
        for column in source.schema.names
        if column in tiebreak_columns or column == LOADED_AT
    ]
    key_columns = [source.key, *([LOADED_AT] if per_load else [])]
    valid_df = project(validate_rows(name, raw_df, book), *input_columns)
    valid_df = arrange(valid_df, key_columns) if arrange else valid_df
    partition_columns = valid_df.columns[len(input_columns) :]
    deduped_df = dedup_latest(
        valid_df, [*partition_columns, *key_columns], keep_precedence=keep_precedence
    )
    return _standardize_and_project(
        book.rules_of(name),
        deduped_df,
        [*columns, *partition_columns, *([PRECEDENCE] if keep_precedence else [])],
    )
