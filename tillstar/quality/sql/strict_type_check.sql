SELECT _ingestion_id, count(*) AS total_rows,
       count(*) FILTER (stock_qty IS NOT NULL AND units IS NULL OR restock_date IS NOT NULL AND restocked IS NULL)
           AS bad_rows,
       if(bad_rows > 0, 'FAILED', 'SUCCESS') AS status,
       if(bad_rows > 0, 0, total_rows) AS rows_stored,
       CAST(if(bad_rows > 0, NULL, sum(units)) AS BIGINT) AS stock_total
FROM typed_inventory
GROUP BY _ingestion_id
