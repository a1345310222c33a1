SELECT invoiceno, invoicevendorname,
    concat_ws(
        ',',
        CASE WHEN trim(coalesce(invoiceno, ''), ' ') = '' THEN 'no_number' END,
        CASE WHEN trim(coalesce(invoicevendorname, ''), ' ') = '' THEN 'no_vendor' END,
        CASE WHEN trim(coalesce(invoicestatusdesc, ''), ' ') = '' THEN 'no_status' END,
        CASE WHEN invoicetotal IS NULL THEN 'bad_total' END,
        CASE WHEN invoiced IS NULL THEN 'bad_invoice_date' END,
        CASE WHEN received IS NULL THEN 'bad_received_date' END,
        CASE WHEN received < invoiced THEN 'received_early' END
    ) AS reasons
FROM export_rows
WHERE reasons <> ''
