"""End-to-end tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, failing_writes
from tests.shop import landed, write_shop
from tillstar.cli import main


def test_refresh_restart_update_and_query(spark, tmp_path, capsys):
    orders = [
        {"order_id": year, "order_date": datetime(year, 5, 1), "total_amount": 1.0}
        for year in (2024, 2025)
    ]
    order_items = [
        {"order_item_id": year, "order_id": year, "quantity": 2, "unit_price": 5.0}
        for year in (2024, 2025)
    ]
    landing_dir = write_shop(
        tmp_path / "landing", orders=orders, order_items=order_items
    )
    warehouse_dir = str(tmp_path / "warehouse")

    def run_command(*args):
        output_dir = str(tmp_path / args[0])
        assert main([*args, "--output", output_dir]) == 0
        return spark.read.parquet(output_dir)

    with failing_writes("fact_sales"):
        assert main(["refresh", landing_dir, warehouse_dir]) == 1
    assert "fact_sales: OSError" in capsys.readouterr().err
    assert main(["refresh", landing_dir, warehouse_dir, "--restart"]) == 0
    assert capsys.readouterr().out.count("SUCCESS") == 6

    correction = order_items[1] | {"quantity": 3, "at": datetime(2025, 6, 1)}
    write_shop(
        tmp_path / "landing", orders=orders, order_items=[*order_items, correction]
    )
    assert_same_rows(
        run_command("inventory", landing_dir).where("row_count > 2"),
        [("order_items", True, 3)],
    )
    mismatches_df = run_command("reconcile", landing_dir, warehouse_dir).where(
        "diff != 0"
    )
    assert_same_rows(mismatches_df, [("ORDER_ITEMS", 3, 2, -1, "MISMATCH", False)])
    assert (
        run_command("update", landing_dir, warehouse_dir)
        .where("object_name = 'FACT_SALES'")
        .first()
        .row_count
        == 1
    )

    by_country_df = run_command(
        "report", warehouse_dir, "revenue_by_country", "--where", "date.year=2025"
    )
    assert_same_rows(by_country_df, [("Unknown", 1, 15)])
    assert_same_rows(
        run_command("measure", warehouse_dir, "total_quantity", "--by", "date.year"),
        [(2024, 2), (2025, 3)],
    )
    query = "SELECT sum(fact_sales.quantity) FROM vw_sales_detail JOIN fact_sales USING (order_item_id)"
    assert_same_rows(run_command("sql", warehouse_dir, query), [(5,)])

    unused_folders = [
        row.folder for row in run_command("unused", warehouse_dir).collect()
    ]
    assert any("/gold/fact_sales/" in folder for folder in unused_folders)
    active_files = spark.table("vw_sales_detail").inputFiles()
    assert active_files and not any(
        folder in file for folder in unused_folders for file in active_files
    )


def test_stream_processes_pending_files(spark, tmp_path, capsys):
    source_dir = tmp_path / "landing" / "raw_returns.parquet"
    source_dir.mkdir(parents=True)
    pq.write_table(
        landed("returns", [{"return_id": 1, "reason": " too BIG "}]),
        source_dir / "first.parquet",
    )
    assert (
        main(
            [
                "stream",
                str(source_dir.parent),
                str(tmp_path / "state"),
                "silver_returns",
            ]
        )
        == 0
    )
    assert "Too Big" in capsys.readouterr().out
