WITH cells AS (
    SELECT unnest(['invoicedate', 'invoicerecvddate', 'approveddate', 'createdate']) AS field_name,
        unnest([invoicedate, invoicerecvddate, approveddate, createdate]) AS date_text,
        unnest([invoiced, received, approved, created]) AS parsed_date
    FROM export_rows
)
SELECT *, count(*) AS row_count FROM cells WHERE date_text IS NOT NULL GROUP BY ALL
