SELECT DISTINCT invoiceno, invoiced AS invoice_date, received AS received_date,
    (received - invoiced)::INT AS lag_days
FROM update_rows
WHERE invoiceno IS NOT NULL AND late
