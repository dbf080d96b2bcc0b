-- The sales over the loads before 2026 against those over all loads, surrogate keys aside.
SELECT order_item_id,
       CASE WHEN earlier.order_id IS NULL THEN 'INSERT' WHEN later.order_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS change_type,
       earlier.net_revenue AS old_net_revenue, earlier.gross_margin AS old_gross_margin,
       later.net_revenue AS new_net_revenue, later.gross_margin AS new_gross_margin
FROM (
    SELECT * EXCLUDE (customer_key, product_key, campaign_key, coupon_key) FROM {fact_sales | _loaded_at < '2026-01-01'}
) earlier
FULL JOIN (
    SELECT * EXCLUDE (customer_key, product_key, campaign_key, coupon_key) FROM fact_sales
) later USING (order_item_id)
WHERE earlier IS DISTINCT FROM later
