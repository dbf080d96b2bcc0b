SELECT 'DIM_CUSTOMER' AS object_name, count(*) AS total_rows, bool_or(customer_key = -1) AS has_unknown_member,
       count(*) FILTER (is_current) AS current_rows, count(*) FILTER (NOT is_current) AS historical_rows,
       count(DISTINCT customer_id) AS distinct_business_keys,
       min(valid_from) FILTER (customer_key > 0) AS earliest_valid_from
FROM dim_customer
UNION ALL
SELECT 'DIM_PRODUCT', count(*), bool_or(product_key = -1), count(*) FILTER (is_current), count(*) FILTER (NOT is_current),
       count(DISTINCT product_id), min(valid_from) FILTER (product_key > 0)
FROM dim_product
UNION ALL SELECT 'DIM_DATE', count(*), bool_or(date_key = -1), NULL, NULL, NULL, NULL FROM dim_date
UNION ALL SELECT 'DIM_CAMPAIGN', count(*), bool_or(campaign_key = -1), NULL, NULL, NULL, NULL FROM dim_campaign
UNION ALL SELECT 'DIM_COUPON', count(*), bool_or(coupon_key = -1), NULL, NULL, NULL, NULL FROM dim_coupon
