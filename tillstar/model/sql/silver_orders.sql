SELECT order_id, customer_id, order_date,
       upper(trim(status, ' ')) AS status,
       CAST(total_amount AS DECIMAL(12, 2)) AS total_amount,
       upper(trim(payment_method, ' ')) AS payment_method,
       coupon_id, campaign_id,
       _loaded_at, _ingestion_id
FROM raw_orders
WHERE total_amount >= 0
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY _loaded_at DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
             total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, coupon_id DESC NULLS LAST,
             campaign_id DESC NULLS LAST, _ingestion_id DESC
) = 1
