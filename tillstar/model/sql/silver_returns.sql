SELECT return_id, order_item_id, return_date,
       title_case(reason) AS reason,
       CAST(if(refund_amount < 0, 0, refund_amount) AS DECIMAL(10, 2)) AS refund_amount,
       _loaded_at, _ingestion_id
FROM raw_returns
QUALIFY row_number() OVER (
    PARTITION BY return_id
    ORDER BY _loaded_at DESC, order_item_id DESC NULLS LAST, return_date DESC NULLS LAST, reason DESC NULLS LAST,
             refund_amount DESC NULLS LAST, _ingestion_id DESC
) = 1
