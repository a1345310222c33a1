SELECT invoiceno, invoicevendorname, invoicestatusdesc, invoicetotal, paidamt,
    CASE WHEN invoicestatusdesc IN ('Rejected', 'Cancelled') AND paid <> 0
            THEN 'paid_though_refused'
        WHEN abs(paid) > abs(total) THEN 'overpaid'
        WHEN invoicestatusdesc = 'Paid-in-Full' AND paid <> total THEN 'underpaid' END AS kind,
    round(paid - total, 2)::DOUBLE AS difference
FROM export_rows
WHERE total IS NOT NULL AND paid IS NOT NULL AND kind IS NOT NULL
