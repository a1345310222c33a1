WITH monthly AS (
    SELECT invoicevendorname, date_trunc('month', invoiced)::DATE AS invoice_month,
        sum(effect) AS amount
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND invoiced IS NOT NULL AND effect IS NOT NULL
    GROUP BY ALL
)
SELECT this.invoicevendorname, this.invoice_month, round(this.amount, 2)::DOUBLE AS turnover,
    round(sum(this.amount) OVER (
        PARTITION BY this.invoicevendorname, year(this.invoice_month) ORDER BY this.invoice_month
    ), 2)::DOUBLE AS year_to_date,
    round(this.amount - coalesce(earlier.amount, 0), 2)::DOUBLE AS monthly_change
FROM monthly AS this
LEFT JOIN monthly AS earlier ON earlier.invoicevendorname = this.invoicevendorname
    AND earlier.invoice_month + INTERVAL 1 MONTH = this.invoice_month
