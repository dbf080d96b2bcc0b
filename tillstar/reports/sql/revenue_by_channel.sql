SELECT channel, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue FROM sales_detail GROUP BY ALL
