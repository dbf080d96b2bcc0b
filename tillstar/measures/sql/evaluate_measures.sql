-- Every measure by month and age band.
WITH sold AS (
    SELECT year_month, age_band,
           CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
           CAST(sum(gross_revenue) AS DECIMAL(22, 2)) AS gross_revenue,
           CAST(sum(discount_amt) AS DECIMAL(22, 2)) AS total_discount,
           CAST(sum(tax_amt) AS DECIMAL(22, 2)) AS total_tax,
           CAST(sum(cost_amt) AS DECIMAL(22, 2)) AS total_cost,
           CAST(sum(gross_margin) AS DECIMAL(22, 2)) AS gross_margin,
           sum(gross_margin) / nullif(total_revenue, 0) AS gross_margin_pct,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(DISTINCT order_id) AS total_orders,
           count(*) AS order_lines,
           total_revenue / total_orders AS avg_order_value,
           total_quantity / total_orders AS avg_items_per_order,
           count(DISTINCT customer_key) AS active_customers,
           total_revenue / active_customers AS revenue_per_customer,
           count(DISTINCT fact_sales.customer_id) AS active_customers_scd2_safe
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
    GROUP BY year_month, age_band
), other AS (
    SELECT year_month, age_band, nullif(count(return_id), 0) AS total_returns,
           CAST(sum(refund_amount) AS DECIMAL(22, 2)) AS total_refunds,
           avg(rating) AS avg_rating, nullif(count(review_id), 0) AS total_reviews,
           nullif(count(session_id), 0) AS total_sessions,
           CAST(sum(session_duration_sec) AS BIGINT) AS total_session_seconds,
           nullif(count(payment_id), 0) AS payment_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_payments,
           nullif(count(shipment_id), 0) AS total_shipments,
           avg(shipping_cost) AS avg_shipping_cost, avg(days_to_deliver) AS avg_days_to_deliver
    FROM (
        SELECT * FROM fact_returns
        UNION ALL BY NAME SELECT * FROM fact_reviews
        UNION ALL BY NAME SELECT * FROM fact_web_sessions
        UNION ALL BY NAME SELECT * FROM fact_payments
        UNION ALL BY NAME SELECT * FROM fact_shipments
    ) JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
    GROUP BY ALL
), timed AS (
    SELECT strftime(shown, '%Y-%m') AS year_month, age_band,
           CAST(sum(total_revenue) FILTER (began = shown - INTERVAL 1 YEAR) AS DECIMAL(22, 2)) AS revenue_py,
           CAST(sum(total_revenue) FILTER (began = shown - INTERVAL 1 MONTH) AS DECIMAL(22, 2)) AS revenue_prior_month,
           CAST(sum(total_revenue) FILTER (began <= shown AND year(began) = year(shown)) AS DECIMAL(22, 2))
               AS revenue_ytd,
           CAST(sum(total_revenue) FILTER (began <= shown) AS DECIMAL(22, 2)) AS revenue_running_total
    FROM (
        SELECT *, try_strptime(year_month, '%Y-%m') AS began,
               unnest(range(TIMESTAMP '2022-01-01', TIMESTAMP '2029-01-01', INTERVAL 1 MONTH)) AS shown
        FROM sold
    )
    GROUP BY shown, age_band
), latest AS (
    SELECT age_band, latest_sales_year,
           sum(net_revenue) FILTER (year = latest_sales_year)
               / nullif(sum(net_revenue) FILTER (year = latest_sales_year - 1), 0) - 1 AS revenue_yoy_latest_year
    FROM (SELECT *, max(year) OVER (PARTITION BY age_band) AS latest_sales_year FROM sales_detail)
    GROUP BY age_band, latest_sales_year
)
SELECT year_month, age_band, sold.* EXCLUDE (year_month, age_band), total_returns, total_refunds,
       total_returns / order_lines AS return_rate_pct, total_refunds / nullif(total_revenue, 0) AS refund_ratio_pct,
       avg_rating, total_reviews, total_sessions, total_session_seconds,
       total_session_seconds / total_sessions / 60 AS avg_session_minutes,
       total_orders / total_sessions AS conversion_rate_pct,
       payment_count, total_payments, total_shipments, avg_shipping_cost, avg_days_to_deliver,
       revenue_py, (coalesce(total_revenue, 0) - revenue_py) / nullif(revenue_py, 0) AS revenue_yoy_pct,
       revenue_ytd, revenue_prior_month,
       (coalesce(total_revenue, 0) - revenue_prior_month) / nullif(revenue_prior_month, 0) AS revenue_mom_pct,
       revenue_running_total, latest_sales_year, revenue_yoy_latest_year
FROM sold
FULL JOIN other USING (year_month, age_band)
FULL JOIN timed USING (year_month, age_band)
LEFT JOIN latest USING (age_band)
