-- The lines from July 2025 on, each with the share of its category's earlier lines that came back.
SELECT order_item_id, was_returned, avg(earlier_outcome) OVER () AS overall_share,
       coalesce(avg(earlier_outcome) OVER (PARTITION BY category_id), overall_share) AS category_share
FROM (
    SELECT order_item_id, category_id, order_item_id IN (SELECT order_item_id FROM fact_returns) AS was_returned,
           date_key < 20250701 AS earlier
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE date_key <> -1
), LATERAL (SELECT if(earlier, CAST(was_returned AS INTEGER), NULL) AS earlier_outcome)
QUALIFY NOT earlier
