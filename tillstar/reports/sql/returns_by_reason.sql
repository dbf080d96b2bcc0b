SELECT reason, count(*) AS total_returns, CAST(sum(refund_amount) AS DECIMAL(22, 2)) AS total_refunds
FROM fact_returns
GROUP BY ALL
