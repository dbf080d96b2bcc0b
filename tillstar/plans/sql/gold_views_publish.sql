SELECT *, view_rows = expected_rows AS matches
FROM (
    SELECT 'vw_run_history', count(*), (SELECT count(*) FROM run_logs) FROM run_history
    UNION ALL
    SELECT 'vw_sales_detail', count(*), (SELECT count(*) FROM fact_sales) FROM sales_detail
    UNION ALL
    SELECT 'vw_customer_360', count(*), (SELECT count(*) FROM silver_customers) FROM customer_360
) sizes(view_name, view_rows, expected_rows)
