SELECT year, month_num, month_name,
       CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(gross_margin) AS DECIMAL(22, 2)) AS gross_margin
FROM sales_detail
GROUP BY ALL
