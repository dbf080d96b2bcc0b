SELECT product_id, product_name, CAST(coalesce(held, 0) AS BIGINT) AS units_on_hand,
       CAST(coalesce(held, 0) * cost AS DECIMAL(31, 2)) AS stock_value,
       CAST(coalesce(sold, 0) AS BIGINT) AS recent_units, coalesce(held, 0) * 90 / sold AS days_of_cover
FROM dim_product
LEFT JOIN (SELECT product_id, sum(stock_qty) AS held FROM silver_inventory GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(quantity) AS sold FROM fact_sales
    WHERE (SELECT max(_loaded_at)::DATE FROM raw_orders) - order_date::DATE BETWEEN 1 AND 90
    GROUP BY ALL
) USING (product_id)
WHERE is_current AND product_key > 0
