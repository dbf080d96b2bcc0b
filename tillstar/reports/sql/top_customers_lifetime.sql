SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS revenue_rank,
       customer_id, full_name, country, total_orders, total_revenue, total_returns, avg_rating
FROM customer_360
QUALIFY revenue_rank <= 10
