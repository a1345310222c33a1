SELECT invoiceno, invoiced AS invoice_date, received AS received_date,
    round(months, 8) AS gap_months, late AS over_one_year
FROM export_rows
