SELECT CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(gross_margin) AS DECIMAL(22, 2)) AS gross_margin,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
