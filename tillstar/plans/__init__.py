"""Jobs that write to the warehouse: single-table loads, stages, full and incremental refreshes, and backfills."""
