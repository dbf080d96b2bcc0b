"""Schema definitions for the fourteen source tables in the shop's operational system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
MONEY = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

AUDIT_COLUMN_TYPES = {"_loaded_at": TIME, "_ingestion_id": TEXT, "_source_system": TEXT}

RUN_LOG_SCHEMA = (
    "run_id string, log_name string, source_system string, object_name string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, rows_extracted bigint, rows_loaded bigint, "
    "row_count bigint, status string, error_message string"
)


class SourceSystem(Protocol):
    """Interface for reading source tables by name."""

    declared: Mapping[str, Source]

    def has(self, name: str) -> bool: ...

    def count(self, name: str) -> int: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Source:
    """A source table definition. The first column is the primary key."""

    name: str
    columns: dict[str, DataType]
    # Table name in the source system, if it differs from the default.
    table: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        """The landing schema: source columns followed by audit columns."""
        return StructType(
            [
                StructField(name, dtype)
                for name, dtype in (self.columns | AUDIT_COLUMN_TYPES).items()
            ]
        )


def _source(name: str, /, **columns: DataType) -> tuple[str, Source]:
    return name, Source(name, columns)


SOURCES = dict(
    [
        _source(
            "categories",
            category_id=INTEGER,
            category_name=TEXT,
            parent_category_id=INTEGER,
        ),
        _source(
            "suppliers",
            supplier_id=INTEGER,
            supplier_name=TEXT,
            country=TEXT,
            lead_time_days=INTEGER,
        ),
        _source(
            "products",
            product_id=INTEGER,
            product_name=TEXT,
            category_id=INTEGER,
            brand=TEXT,
            unit_price=MONEY,
            cost=MONEY,
            supplier_id=INTEGER,
        ),
        _source(
            "inventory",
            inventory_id=INTEGER,
            product_id=INTEGER,
            warehouse=TEXT,
            stock_qty=TEXT,
            restock_date=TEXT,
        ),
        _source(
            "customers",
            customer_id=INTEGER,
            first_name=TEXT,
            last_name=TEXT,
            email=TEXT,
            signup_date=DATE,
            country=TEXT,
            state=TEXT,
            city=TEXT,
            age=INTEGER,
            gender=TEXT,
        ),
        _source(
            "marketing_campaigns",
            campaign_id=INTEGER,
            campaign_name=TEXT,
            channel=TEXT,
            start_date=DATE,
            end_date=DATE,
            budget=MONEY,
        ),
        _source(
            "coupons",
            coupon_id=INTEGER,
            code=TEXT,
            discount_type=TEXT,
            discount_value=MONEY,
            start_date=DATE,
            end_date=DATE,
        ),
        _source(
            "orders",
            order_id=INTEGER,
            customer_id=INTEGER,
            order_date=TIME,
            status=TEXT,
            total_amount=MONEY,
            payment_method=TEXT,
            coupon_id=INTEGER,
            campaign_id=INTEGER,
        ),
        _source(
            "order_items",
            order_item_id=INTEGER,
            order_id=INTEGER,
            product_id=INTEGER,
            quantity=INTEGER,
            unit_price=MONEY,
            discount=MONEY,
            tax=MONEY,
        ),
        _source(
            "payments",
            payment_id=INTEGER,
            order_id=INTEGER,
            payment_date=TIME,
            amount=MONEY,
            payment_status=TEXT,
            method=TEXT,
            transaction_id=TEXT,
        ),
        _source(
            "shipments",
            shipment_id=INTEGER,
            order_id=INTEGER,
            shipped_date=TIME,
            delivery_date=TIME,
            shipping_status=TEXT,
            shipping_cost=MONEY,
            carrier=TEXT,
        ),
        _source(
            "returns",
            return_id=INTEGER,
            order_item_id=INTEGER,
            return_date=TIME,
            reason=TEXT,
            refund_amount=MONEY,
        ),
        _source(
            "reviews",
            review_id=INTEGER,
            order_id=INTEGER,
            product_id=INTEGER,
            customer_id=INTEGER,
            rating=INTEGER,
            review_text=TEXT,
            review_date=TIME,
        ),
        _source(
            "web_sessions",
            session_id=INTEGER,
            customer_id=INTEGER,
            session_start=TIME,
            session_end=TIME,
            source=TEXT,
            medium=TEXT,
            campaign_id=INTEGER,
            device=TEXT,
        ),
    ]
)
# Maps a key column such as ``order_id`` to the source table it references.
SOURCE_BY_KEY = {source.key: name for name, source in SOURCES.items()}
