WITH exported AS (
    SELECT invoiceno, pono, invoicevendorname, invoicedate, invoicerecvddate, payingorg,
        invoicestatusdesc, approveddate, invoicetotal, paidamt, invoicematchstatusdesc, createdate,
        org, distributionprofile, projectdesc, projectcode, fullapliabilityglacct
    FROM export_rows
    WHERE invoiceno IS NOT NULL
),
unseen AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_store)
    UNPIVOT INCLUDE NULLS (entry FOR field IN (COLUMNS(* EXCLUDE (invoiceno))))
    EXCEPT
    FROM (SELECT COLUMNS(*)::VARCHAR FROM exported)
    UNPIVOT INCLUDE NULLS (entry FOR field IN (COLUMNS(* EXCLUDE (invoiceno))))
),
changes AS (
    SELECT invoiceno, string_agg(field, ',' ORDER BY place) AS fields
    FROM unseen
    JOIN (SELECT column_name AS field, row_number() OVER () AS place FROM (DESCRIBE invoice_store))
        USING (field)
    GROUP BY ALL
),
identical AS (
    SELECT invoiceno, true AS same FROM (FROM invoice_store INTERSECT FROM exported)
)
SELECT invoiceno, coalesce(n, 0) AS export_rows,
    CASE WHEN n IS NULL THEN 'store_only' WHEN stored.invoiceno IS NULL THEN 'export_only'
        WHEN same THEN 'same' ELSE 'changed' END AS state,
    CASE WHEN state = 'changed' THEN coalesce(fields, '') END AS changed_fields
FROM invoice_store AS stored
LEFT JOIN changes USING (invoiceno)
LEFT JOIN identical USING (invoiceno)
FULL JOIN (SELECT invoiceno, count(*) AS n FROM exported GROUP BY ALL) USING (invoiceno)
