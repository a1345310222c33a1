SELECT invoiceno, pono, invoicevendorname, invoicedate, invoicerecvddate, payingorg,
    invoicestatusdesc, approveddate, invoicetotal, paidamt, invoicematchstatusdesc, createdate,
    org, distributionprofile, projectdesc, projectcode, fullapliabilityglacct,
    if(invoiceno IN (SELECT invoiceno FROM invoice_store), 'replaced', 'inserted') AS outcome
FROM latest_rows
UNION ALL
SELECT *, 'kept' FROM invoice_store ANTI JOIN latest_rows USING (invoiceno)
