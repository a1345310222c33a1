WITH opened AS (
    SELECT *,
        min(changed_at) FILTER (invoicestatusdesc = 'Open')
            OVER (PARTITION BY invoiceno) AS opened_at
    FROM invoice_updates
    WHERE invoiceno IS NOT NULL
),
cases AS (
    SELECT invoiceno, opened_at,
        min(changed_at) FILTER (
            changed_at >= opened_at AND invoicestatusdesc
                IN ('Approved', 'Partially Paid', 'Paid-in-Full', 'Rejected', 'Cancelled')
        ) AS decided_at
    FROM opened
    GROUP BY ALL
)
SELECT * FROM cases
WHERE epoch_us(coalesce(decided_at, (SELECT max(changed_at) FROM invoice_updates)))
    - epoch_us(opened_at) > 720 * 3600e6
