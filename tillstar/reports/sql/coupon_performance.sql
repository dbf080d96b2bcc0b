SELECT dim_coupon.coupon_id, code, discount_type, discount_value, count(DISTINCT order_id) AS total_orders,
       CAST(sum(discount_amt) AS DECIMAL(22, 2)) AS total_discount,
       CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
       sum(net_revenue) / count(DISTINCT order_id) AS avg_order_value,
       sum(gross_margin) / nullif(sum(net_revenue), 0) AS gross_margin_pct
FROM fact_sales JOIN dim_coupon USING (coupon_key)
GROUP BY ALL
