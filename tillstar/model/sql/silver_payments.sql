SELECT payment_id, order_id, payment_date,
       CAST(amount AS DECIMAL(12, 2)) AS amount,
       upper(trim(payment_status, ' ')) AS payment_status,
       upper(trim(method, ' ')) AS method,
       trim(transaction_id, ' ') AS transaction_id,
       _loaded_at, _ingestion_id
FROM raw_payments
WHERE amount >= 0
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY _loaded_at DESC, order_id DESC NULLS LAST, payment_date DESC NULLS LAST, amount DESC NULLS LAST,
             payment_status DESC NULLS LAST, method DESC NULLS LAST, transaction_id DESC NULLS LAST,
             _ingestion_id DESC
) = 1
