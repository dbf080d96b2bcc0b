SELECT order_id, total_amount,
       CAST(coalesce(billed, 0) AS DECIMAL(22, 2)) AS lines_total,
       CAST(coalesce(paid, 0) AS DECIMAL(22, 2)) AS paid_amount,
       CAST(coalesce(refunded, 0) AS DECIMAL(22, 2)) AS refunded_amount,
       CAST(lines_total - total_amount AS DECIMAL(22, 2)) AS lines_diff,
       CAST(paid_amount - total_amount AS DECIMAL(22, 2)) AS paid_diff,
       lines_diff = 0 AND paid_diff = 0 AS balanced
FROM silver_orders
LEFT JOIN (SELECT order_id, sum(line_total) AS billed FROM silver_order_items GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM silver_payments WHERE payment_status = 'PAID' GROUP BY ALL)
    USING (order_id)
LEFT JOIN (SELECT order_id, sum(refund_amount) AS refunded FROM fact_returns GROUP BY ALL) USING (order_id)
