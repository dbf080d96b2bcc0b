SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS total_orders,
       count(*) FILTER (year(order_date) < 2022) AS before_calendar,
       count(*) FILTER (year(order_date) > 2028) AS after_calendar,
       count(*) - count(order_date) AS undated,
       before_calendar = 0 AND after_calendar = 0 AS covered
FROM silver_orders
