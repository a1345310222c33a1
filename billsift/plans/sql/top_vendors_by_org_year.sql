SELECT payingorg, year(invoiced)::INT AS invoice_year,
    row_number() OVER (
        PARTITION BY payingorg, invoice_year ORDER BY round(sum(effect), 2) DESC, invoicevendorname
    )::INT AS vendor_rank,
    invoicevendorname, round(sum(effect), 2)::DOUBLE AS turnover
FROM export_rows
WHERE COLUMNS(['payingorg', 'invoicevendorname', 'invoiced', 'effect']) IS NOT NULL
GROUP BY payingorg, invoice_year, invoicevendorname
QUALIFY vendor_rank <= 5
