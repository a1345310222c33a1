WITH days AS (
    SELECT invoicevendorname, received AS received_date, count(*) AS row_count,
        round(coalesce(sum(total), 0), 2)::DOUBLE AS billed
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND received IS NOT NULL
    GROUP BY invoicevendorname, received
)
SELECT *, (received_date - max(received_date) OVER earlier)::INTEGER AS silent_days,
    (sum(row_count) OVER earlier)::BIGINT AS earlier_rows
FROM days
WINDOW earlier AS (
    PARTITION BY invoicevendorname ORDER BY received_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY silent_days > 365
