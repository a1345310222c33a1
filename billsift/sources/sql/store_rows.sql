-- The keyed table with exact totals, receipt dates and each row's effect on turnover.
SELECT *,
    invoicetotal::VARCHAR::DECIMAL(28, 10) AS total,
    try_strptime(
        regexp_extract(invoicerecvddate, '^ *(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4})(\D|$)', 1),
        ['%m/%d/%Y', '%m-%d-%Y']
    )::DATE AS received,
    CASE WHEN invoicestatusdesc = 'Paid-in-Full' THEN coalesce(total, 0)
        WHEN invoicestatusdesc IN ('Rejected', 'Exception') THEN -coalesce(total, 0) END AS effect
FROM invoice_store
