SELECT category_name, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS sales_revenue,
       CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(22, 2)) AS refunds
FROM fact_sales
LEFT JOIN fact_returns USING (order_id, product_key)
JOIN dim_product USING (product_key)
GROUP BY ALL
