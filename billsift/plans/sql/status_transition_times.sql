WITH starts AS (
    SELECT * FROM update_rows
    WHERE invoiceno IS NOT NULL AND invoicestatusdesc IS NOT NULL
    QUALIFY invoicestatusdesc IS DISTINCT FROM
        lag(invoicestatusdesc) OVER (PARTITION BY invoiceno ORDER BY changed_at, update_id)
),
moves AS (
    SELECT invoiceno, invoicestatusdesc AS from_status,
        lead(invoicestatusdesc) OVER life AS to_status,
        (epoch_us(lead(changed_at) OVER life) - epoch_us(changed_at)) / 3600e6 AS duration
    FROM starts
    WINDOW life AS (PARTITION BY invoiceno ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT invoiceno) AS invoice_count,
    avg(duration) AS mean_hours, median(duration) AS median_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
