SELECT invoicevendorname,
    round(sum(if(invoicestatusdesc = 'Paid-in-Full', effect, 0)), 2)::DOUBLE AS paid_total,
    round(sum(if(invoicestatusdesc = 'Paid-in-Full', 0, -effect)), 2)::DOUBLE AS deducted_total,
    round(sum(effect), 2)::DOUBLE AS turnover,
    row_number() OVER (ORDER BY round(sum(effect), 2) DESC, invoicevendorname) AS vendor_rank
FROM export_rows
WHERE invoicevendorname IS NOT NULL AND effect IS NOT NULL
GROUP BY invoicevendorname
