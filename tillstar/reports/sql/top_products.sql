SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking ORDER BY revenue DESC, product_name NULLS LAST, category_name NULLS LAST
       ) AS revenue_rank,
       product_name, category_name, revenue, units
FROM (
    SELECT if(grouping(category_name) = 1, 'name', 'name_category') AS ranking, product_name, category_name,
           CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM sales_detail
    GROUP BY product_name, ROLLUP (category_name)
)
QUALIFY revenue_rank <= 10
