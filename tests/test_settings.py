"""Test user-configurable settings: sources, cleaning rules, the calendar range and catalog names."""

from datetime import date, datetime

from tests.helpers import assert_same_rows, make_df
from tests.shop import write_shop
from tillstar.functions.text import upper_case
from tillstar.model.facts import SALES
from tillstar.model.silver import CLEANING_RULES, SourceRegistry, CleaningRules
from tillstar.model.star import StoredStar
from tillstar.plans.incremental import apply_new_loads
from tillstar.plans.refresh import refresh
from tillstar.quality.counts import reconcile_counts, retention_report, source_inventory
from tillstar.quality.star_checks import date_coverage
from tillstar.sources.catalog import INTEGER, SOURCES, TEXT, Source
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse
from tillstar.sqlspec import build_statement
from tillstar.streaming.tables import SilverStream


def test_custom_source_with_table_name_override_and_extended_calendar(spark, tmp_path):
    order = {"order_id": 1, "order_date": datetime(2029, 2, 3), "total_amount": 5.0}
    order_item = {"order_item_id": 1, "order_id": 1, "quantity": 1, "unit_price": 5.0}
    gift_cards = Source(
        "gift_cards", {"card_id": INTEGER, "code": TEXT}, table="voucher_export"
    )
    landing_dir = write_shop(tmp_path, orders=[order], order_items=[order_item])
    landing = Landing(
        spark, landing_dir, declared=SOURCES | {gift_cards.name: gift_cards}
    )
    warehouse = Warehouse.at(spark)
    rules = CLEANING_RULES | {
        gift_cards.name: CleaningRules({"code": upper_case}, valid="code <> ''")
    }

    def append_gift_cards(day, *rows):
        rows_with_metadata = [
            (*row, datetime(2025, 1, day), "load", "shop") for row in rows
        ]
        make_df(spark, gift_cards.schema.toDDL(), rows_with_metadata).write.mode(
            "append"
        ).parquet(f"{landing_dir}/voucher_export.parquet")

    append_gift_cards(1, (1, " abc "), (2, ""))
    refresh(
        warehouse, landing, rules=rules, days=(date(2022, 1, 1), date(2035, 12, 31))
    )
    assert_same_rows(
        StoredStar(warehouse).silver(gift_cards.name, "card_id", "code"), [(1, "ABC")]
    )
    assert_same_rows(
        StoredStar(warehouse).rows(SALES, "date_key", "date.year"), [(20290203, 2029)]
    )
    assert date_coverage(spark, warehouse.root).first().covered

    append_gift_cards(2, (2, "def"))
    apply_new_loads(warehouse, landing, rules=rules, database="small_shop")
    assert_same_rows(
        StoredStar(warehouse).silver(gift_cards.name, "card_id", "code"),
        [(1, "ABC"), (2, "DEF")],
    )
    assert_same_rows(
        spark.sql("SELECT year FROM small_shop.vw_sales_detail"), [(2029,)]
    )
    assert spark.table("small_shop.fact_returns").isEmpty()

    def get_gift_card_metrics(report_df, *columns):
        return tuple(
            report_df.where("lower(table_name) = 'gift_cards'").select(*columns).first()
        )

    star = StoredStar(warehouse, SourceRegistry(landing.declared, rules))
    assert get_gift_card_metrics(source_inventory(spark, landing), "row_count") == (3,)
    assert get_gift_card_metrics(
        reconcile_counts(warehouse, landing), "bronze_rows", "status"
    ) == (3, "OK")
    assert get_gift_card_metrics(
        retention_report(spark, star), "silver_rows", "invalid_rows"
    ) == (2, 1)

    stream = SilverStream(
        landing, str(tmp_path / "stream"), name=gift_cards.name, rules=rules
    )
    stream.catch_up()
    assert_same_rows(
        stream.result().select("card_id", "code"), [(1, "ABC"), (2, "DEF")]
    )
