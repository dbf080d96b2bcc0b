SELECT breakdown, segment, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue
FROM sales_detail UNPIVOT INCLUDE NULLS (segment FOR breakdown IN (age_band, gender))
GROUP BY ALL
