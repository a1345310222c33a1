-- Of several rows with one number and origin, the greatest in table order stands.
WITH written AS (
    SELECT invoiceno, pono, invoicevendorname, invoicedate, invoicerecvddate, payingorg,
        invoicestatusdesc, approveddate, invoicetotal, paidamt, invoicematchstatusdesc, createdate,
        org, distributionprofile, projectdesc, projectcode, fullapliabilityglacct,
        if(late, 'late', 'above_average') AS origin
    FROM judged_rows
    WHERE invoiceno IS NOT NULL AND (above OR late)
    UNION ALL
    SELECT *, 'kept' FROM invoice_store
)
SELECT DISTINCT ON (invoiceno) *
FROM written
ORDER BY list_position(['late', 'above_average', 'kept'], origin), COLUMNS(*) DESC NULLS LAST
