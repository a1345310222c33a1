SELECT (3 - bit_count(grouping(payingorg, org, projectcode)))::INT AS depth,
    payingorg, org, projectcode, count(*) AS row_count,
    count(DISTINCT invoicevendorname) AS vendor_count,
    round(coalesce(sum(total), 0), 2)::DOUBLE AS billed,
    round(coalesce(sum(paid), 0), 2)::DOUBLE AS paid,
    round(coalesce(sum(effect), 0), 2)::DOUBLE AS turnover
FROM export_rows
GROUP BY ROLLUP (payingorg, org, projectcode)
HAVING count(*) > 0
