WITH RECURSIVE reach(below, above) AS (
    SELECT category_id, category_id FROM silver_categories
    UNION
    SELECT below, parent.category_id
    FROM reach
    JOIN silver_categories child ON child.category_id = above
    JOIN silver_categories parent ON parent.category_id = child.parent_category_id
), sold AS (
    SELECT category_id AS below, sum(net_revenue) AS revenue
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT category_id, category_name,
       (SELECT count(*) - 1 FROM reach WHERE below = category_id) AS ancestor_count,
       count(*) - 1 AS descendant_count,
       CAST(coalesce(sum(revenue) FILTER (below = above), 0) AS DECIMAL(22, 2)) AS own_revenue,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS tree_revenue
FROM silver_categories JOIN reach ON above = category_id LEFT JOIN sold USING (below)
GROUP BY category_id, category_name
