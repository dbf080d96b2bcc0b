SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS version_number,
       product_name, dim_product.unit_price, cost, valid_from, valid_to, is_current,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(coalesce(sum(gross_margin), 0) AS DECIMAL(22, 2)) AS gross_margin
FROM dim_product LEFT JOIN fact_sales USING (product_key, product_id)
WHERE product_key > 0
GROUP BY product_id, product_name, dim_product.unit_price, cost, valid_from, valid_to, is_current
