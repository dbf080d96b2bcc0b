SELECT category_name, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
       nullif(count(net_revenue), 0) AS order_lines, nullif(count(return_id), 0) AS total_returns,
       CAST(sum(refund_amount) AS DECIMAL(22, 2)) AS total_refunds,
       total_returns / order_lines AS return_rate_pct, total_refunds / nullif(total_revenue, 0) AS refund_ratio_pct,
       nullif(count(review_id), 0) AS total_reviews, avg(rating) AS avg_rating
FROM (
    SELECT product_key, net_revenue FROM fact_sales
    UNION ALL BY NAME SELECT product_key, return_id, refund_amount FROM fact_returns
    UNION ALL BY NAME SELECT product_key, review_id, rating FROM fact_reviews
) JOIN dim_product USING (product_key)
GROUP BY category_name
