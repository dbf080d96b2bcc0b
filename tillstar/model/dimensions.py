"""Definitions of the five dimensions, and staging logic for the SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillstar.functions.text import row_hash
from tillstar.model.calendar import DATE, UNKNOWN
from tillstar.operators.cleanse import LOADED_AT
from tillstar.operators.frames import derive, project
from tillstar.operators.hierarchy import hierarchy_flatten
from tillstar.operators.joins import key_lookup
from tillstar.operators.scd import Dimension

CAMPAIGN = Dimension(
    "campaign",
    attributes=(
        "campaign_name",
        "channel",
        "start_date",
        "end_date",
        "budget",
        "duration_days",
    ),
    placeholders=dict.fromkeys(["campaign_name", "channel"], UNKNOWN),
)
COUPON = Dimension(
    "coupon",
    attributes=("code", "discount_type", "discount_value", "start_date", "end_date"),
    placeholders=dict.fromkeys(["code", "discount_type"], UNKNOWN),
)
CUSTOMER = Dimension(
    "customer",
    attributes=(
        "first_name",
        "last_name",
        "full_name",
        "email",
        "city",
        "state",
        "country",
        "age",
        "age_band",
        "gender",
        "signup_date",
    ),
    placeholders=dict.fromkeys(
        [
            "first_name",
            "last_name",
            "full_name",
            "city",
            "state",
            "country",
            "age_band",
            "gender",
        ],
        UNKNOWN,
    ),
    versioned=True,
)
PRODUCT = Dimension(
    "product",
    attributes=(
        "product_name",
        "category_id",
        "category_name",
        "parent_category",
        "brand",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "unit_price",
        "cost",
        "unit_margin",
    ),
    placeholders=dict.fromkeys(
        [
            "product_name",
            "category_name",
            "parent_category",
            "brand",
            "supplier_name",
            "supplier_country",
        ],
        UNKNOWN,
    ),
    versioned=True,
)

DIMENSIONS = {
    dimension.name: dimension
    for dimension in (DATE, CAMPAIGN, COUPON, CUSTOMER, PRODUCT)
}
SOURCE_OF = {
    CAMPAIGN: "marketing_campaigns",
    COUPON: "coupons",
    CUSTOMER: "customers",
    PRODUCT: "products",
}

# A change in any of these columns creates a new SCD2 version; they are hashed in this order.
# Untracked attributes keep the values they had when the version was created.
TRACKED_COLUMNS = {
    CUSTOMER: (
        "first_name",
        "last_name",
        "email",
        "city",
        "state",
        "country",
        "age",
        "gender",
    ),
    PRODUCT: (
        "product_name",
        "category_name",
        "brand",
        "supplier_name",
        "unit_price",
        "cost",
    ),
}

# Minimum age of each band. The youngest band also includes customers aged 13 to 17.
AGE_BANDS = {"18-24": 0, "25-34": 25, "35-44": 35, "45-54": 45, "55-64": 55, "65+": 65}


def age_band(age: str) -> str:
    """Return SQL that maps an age to its band, or to ``Unknown`` if it is null."""
    when_clauses = " ".join(
        f"WHEN {age} >= {min_age} THEN '{band}'"
        for band, min_age in reversed(AGE_BANDS.items())
    )
    return f"CASE {when_clauses} ELSE '{UNKNOWN}' END"


def stage_customers(customers_df: DataFrame) -> DataFrame:
    """Add the full name (null if either part is null), age band and row hash to cleaned customers."""
    staged_df = derive(
        customers_df,
        full_name="first_name || ' ' || last_name",
        age_band=age_band("age"),
        row_hash=row_hash(*TRACKED_COLUMNS[CUSTOMER]),
    )
    return project(staged_df, *CUSTOMER.staged_columns, LOADED_AT)


def stage_products(
    products_df: DataFrame,
    categories_df: DataFrame,
    suppliers_df: DataFrame,
    hot_keys: Mapping[str, Collection],
) -> DataFrame:
    """Add the category, parent category, supplier and row hash to cleaned products.

    Unmatched lookups yield nulls. ``hot_keys`` holds the category and supplier ids to salt.
    """
    category_lookup_df = hierarchy_flatten(
        categories_df,
        "category_id",
        "parent_category_id",
        "category_name",
        "parent_category",
    )
    category_lookup_df = project(
        category_lookup_df, "category_name", "parent_category", _category="category_id"
    )
    supplier_lookup_df = project(
        suppliers_df,
        "supplier_name",
        supplier_country="country",
        _supplier="supplier_id",
    )
    enriched_df = key_lookup(
        products_df,
        category_lookup_df,
        "category_id",
        "_category",
        "product_id",
        hot_keys["category_id"],
    )
    enriched_df = key_lookup(
        enriched_df,
        supplier_lookup_df,
        "supplier_id",
        "_supplier",
        "product_id",
        hot_keys["supplier_id"],
    )
    return project(
        derive(enriched_df, row_hash=row_hash(*TRACKED_COLUMNS[PRODUCT])),
        *PRODUCT.staged_columns,
        LOADED_AT,
    )
