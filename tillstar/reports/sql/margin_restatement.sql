SELECT product_id, product_name, cost AS current_cost, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(gross_margin) AS DECIMAL(22, 2)) AS historical_margin,
       CAST(sum(net_revenue - quantity * cost) AS DECIMAL(22, 2)) AS restated_margin,
       CAST(sum(cost_amt - quantity * cost) AS DECIMAL(22, 2)) AS margin_diff
FROM fact_sales JOIN dim_product USING (product_id)
WHERE is_current
GROUP BY ALL
