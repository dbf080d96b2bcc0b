"""Build small landing folders for tests. All names, addresses and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.sources.catalog import DATE, INTEGER, MONEY, SOURCES, TEXT, TIME
from tillstar.sources.landing import LOOKUP_TABLES

FIRST_LOAD_TIME = datetime(2024, 1, 1, 2)
RUN_LOGS_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("run_id", "log_name", "source_system", "object_name")
    ]
    + [(name, pa.timestamp("us")) for name in ("started_at", "ended_at")]
    + [(name, pa.int64()) for name in ("rows_extracted", "rows_loaded", "row_count")]
    + [(name, pa.string()) for name in ("status", "error_message")]
)


def landed(name: str, rows: list[dict]) -> pa.Table:
    """Build a source table with audit columns. Omitted columns are null; ``at`` sets a row's load time."""
    audited_rows = []
    for row in rows:
        loaded_at = row.get("at", FIRST_LOAD_TIME)
        audited_rows.append(
            {
                "_loaded_at": loaded_at,
                "_ingestion_id": f"load_{loaded_at:%Y%m%d%H}",
                "_source_system": "test",
                **row,
            }
        )
    return pa.Table.from_pylist(audited_rows, to_arrow_schema(SOURCES[name].schema))


def write_shop(
    folder: Path, run_logs: list[dict] = (), **rows_by_source: list[dict]
) -> str:
    """Write a complete landing folder and return its path. Omitted sources are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    lookup_tables = []
    for name in SOURCES:
        table = landed(name, rows_by_source.get(name, []))
        if name in LOOKUP_TABLES:
            table = table.rename_columns(["lookup_id", *table.column_names[1:]])
            lookup_tables.append(
                table.add_column(
                    1, "source_table", pa.array([name] * len(table), pa.string())
                )
            )
        else:
            pq.write_table(table, folder / f"raw_{name}.parquet")
    pq.write_table(
        pa.concat_tables(lookup_tables, promote_options="default"),
        folder / "raw_lookups.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(run_logs), RUN_LOGS_SCHEMA),
        folder / "run_logs.parquet",
    )
    return str(folder)


TEXTS = [
    "social",
    " SOCIAL ",
    "mary-JANE",
    "o'neil  jr.",
    "élan/ÜBER",
    "a|b",
    "x\t",
    "",
    " ",
    "Unknown",
    "ПРИВЕТ мир",
]
STOCK_TEXTS = [
    "5",
    " +15 ",
    "007",
    "-3",
    "12",
    "0",
    "7.5",
    "1e3",
    "4\t",
    "9" * 22,
    "",
    "5\n",
]
DATE_TEXTS = [
    "2024-02-29",
    " 2025-01-31 ",
    "2023-06-01",
    "2025-02-30",
    "2024-7",
    "0000-01-01",
    "tbd",
]
# Date dimension boundaries, extreme dates, a DST gap, and fractional seconds.
EDGE_CASE_TIMESTAMPS = [
    datetime(1899, 12, 31),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30, 0, 900000),
    datetime(2028, 12, 31, 23, 59, 59),
    datetime(2029, 1, 1),
    datetime(9999, 12, 31),
]
KEY_CARDINALITIES = {
    "category_id": 12,
    "supplier_id": 5,
    "campaign_id": 8,
    "coupon_id": 6,
    "product_id": 25,
    "customer_id": 30,
    "order_id": 150,
    "order_item_id": 400,
}


def generate_dirty_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random rows per source with many nulls, ties, duplicates, orphaned keys and boundary timestamps.

    Keys are skewed: ID 1 accounts for about a third of each table's rows and foreign key values.
    """
    rng = random.Random(seed)
    cutoffs = [
        datetime(2024, 7, 1),
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
        datetime(2026, 1, 1),
    ]
    load_times = [
        *cutoffs,
        datetime(2027, 3, 1),
        *[datetime(2023, 1, 1, 2) + timedelta(days=31 * n) for n in range(44)],
    ]

    def generate_skewed_id(column: str) -> int:
        return (
            1
            if rng.random() < 0.33
            else rng.randint(
                -1, KEY_CARDINALITIES.get(column.removeprefix("parent_"), 120)
            )
        )

    def generate_value(column: str, data_type: object) -> object:
        if rng.random() < 0.08:
            return None
        if data_type == INTEGER:
            if column.endswith("_id"):
                return generate_skewed_id(column) + 1000 * (rng.random() < 0.05)
            return rng.choice(
                [-1, 12, 13, 24, 25, 44, 65, 120, 121]
                if column == "age"
                else range(-1, 8)
            )
        if data_type == MONEY:
            return rng.choice([0, -250, 1250, *[rng.randint(1, 50_000)] * 7]) / 100
        if data_type == DATE:
            return date(2024, 1, 1) + timedelta(
                days=rng.randint(0, 3) + (column == "end_date")
            )
        if data_type == TIME:
            typical_time = datetime(2023, 1, 1) + timedelta(
                milliseconds=rng.randrange(10**11)
            )
            return rng.choice(
                [
                    rng.choice(EDGE_CASE_TIMESTAMPS),
                    rng.choice(load_times),
                    typical_time,
                    typical_time,
                    typical_time,
                ]
            )
        assert data_type == TEXT
        return rng.choice(
            {"stock_qty": STOCK_TEXTS, "restock_date": DATE_TEXTS}.get(column, TEXTS)
        )

    rows_by_source = {}
    for name, source in SOURCES.items():
        rows, latest_by_key = [], {}
        non_key_columns = [column for column in source.columns if column != source.key]
        for _ in range(
            KEY_CARDINALITIES.get(source.key, 120)
            * (8 if name in ("customers", "products") else 4)
        ):
            key = generate_skewed_id(source.key)
            changed_columns = (
                rng.sample(non_key_columns, rng.randint(0, 2))
                if key in latest_by_key
                else non_key_columns
            )
            updates = {
                column: generate_value(column, source.columns[column])
                for column in changed_columns
            }
            row = latest_by_key.get(key, {source.key: key}) | updates
            if key not in latest_by_key or rng.random() < 0.7:
                row["at"] = rng.choice(load_times)
            rows.append(row)
            latest_by_key[key] = row
        rows_by_source[name] = rows
    return rows_by_source


def write_dirty_shop(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    run_logs = [
        {
            "run_id": f"{log_name}_{run}",
            "log_name": log_name,
            "object_name": table,
            "started_at": datetime(2026, 1, 1 + run // 2),
            "ended_at": rng.choice([None, datetime(2026, 1, 1 + run, 3)]),
            **{
                count_column: rng.choice([None, 0, 7, 90])
                for count_column in ("rows_extracted", "rows_loaded", "row_count")
            },
            "status": rng.choice(["SUCCESS", "SUCCESS", "FAILED", "success"]),
        }
        for log_name in ("ingestion_log", "silver_run_log", "gold_run_log")
        for run in range(8)
        for table in ("A", "B")
    ]
    return write_shop(folder, run_logs, **generate_dirty_rows(seed))
