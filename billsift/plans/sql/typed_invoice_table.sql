SELECT invoiceno, pono, invoicevendorname, invoiced AS invoicedate, received AS invoicerecvddate,
    payingorg, invoicestatusdesc, approved AS approveddate, invoicetotal, paidamt,
    invoicematchstatusdesc, created AS createdate, org, distributionprofile, projectdesc,
    projectcode, fullapliabilityglacct, year(invoiced)::INT AS invoice_year
FROM export_rows
