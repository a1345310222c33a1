SELECT invoiceno, pono, invoicevendorname, invoicedate, invoicerecvddate, payingorg,
    invoicestatusdesc, approveddate, invoicetotal, paidamt, invoicematchstatusdesc, createdate,
    org, distributionprofile, projectdesc, projectcode, fullapliabilityglacct
FROM judged_rows
WHERE above
