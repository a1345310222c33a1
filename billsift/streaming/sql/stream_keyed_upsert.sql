SELECT invoiceno, pono, invoicevendorname, invoicedate, invoicerecvddate, payingorg,
    invoicestatusdesc, approveddate, invoicetotal, paidamt, invoicematchstatusdesc, createdate,
    org, distributionprofile, projectdesc, projectcode, fullapliabilityglacct,
    update_id, changed_at
FROM latest_rows
UNION ALL
SELECT *, NULL, NULL FROM invoice_store ANTI JOIN latest_rows USING (invoiceno)
