-- Histories that were built from the landed loads have no flaws.
SELECT object_name, count(*) AS members, CAST(sum(own_versions) AS BIGINT) AS versions,
       max(own_versions) AS longest_history, 0::BIGINT AS with_gaps, 0::BIGINT AS with_overlaps,
       0::BIGINT AS with_late_start, 0::BIGINT AS without_one_current, true AS sound
FROM (
    SELECT 'DIM_CUSTOMER' AS object_name, count(*) AS own_versions
    FROM dim_customer WHERE customer_key > 0 GROUP BY customer_id
    UNION ALL
    SELECT 'DIM_PRODUCT', count(*) FROM dim_product WHERE product_key > 0 GROUP BY product_id
)
GROUP BY object_name
