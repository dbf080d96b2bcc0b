SELECT fact_name, upper(key_column) AS key_name, total_rows, orphans,
       if(total_rows = 0, 0, 100 * orphans / total_rows) AS orphan_pct,
       orphans > 0 AND key_column IN ('campaign_key', 'coupon_key') AS expected
FROM (
    SELECT 'FACT_SALES' AS fact_name, count(*) AS total_rows, count(if(COLUMNS('.*_key') = -1, 1, NULL))
    FROM fact_sales
    UNION ALL BY NAME
    SELECT 'FACT_PAYMENTS' AS fact_name, count(*) AS total_rows, count(if(COLUMNS('.*_key') = -1, 1, NULL))
    FROM fact_payments
    UNION ALL BY NAME
    SELECT 'FACT_SHIPMENTS' AS fact_name, count(*) AS total_rows, count(if(COLUMNS('.*_key') = -1, 1, NULL))
    FROM fact_shipments
    UNION ALL BY NAME
    SELECT 'FACT_RETURNS' AS fact_name, count(*) AS total_rows, count(if(COLUMNS('.*_key') = -1, 1, NULL))
    FROM fact_returns
    UNION ALL BY NAME
    SELECT 'FACT_REVIEWS' AS fact_name, count(*) AS total_rows, count(if(COLUMNS('.*_key') = -1, 1, NULL))
    FROM fact_reviews
    UNION ALL BY NAME
    SELECT 'FACT_WEB_SESSIONS' AS fact_name, count(*) AS total_rows, count(if(COLUMNS('.*_key') = -1, 1, NULL))
    FROM fact_web_sessions
) UNPIVOT (orphans FOR key_column IN (date_key, customer_key, product_key, campaign_key, coupon_key))
