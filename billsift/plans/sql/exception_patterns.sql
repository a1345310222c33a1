WITH decided AS (
    SELECT *, invoicestatusdesc <> 'Paid-in-Full' AS failed
    FROM invoices
    WHERE invoicestatusdesc IN ('Paid-in-Full', 'Rejected', 'Exception')
),
patterns AS (
    SELECT invoicevendorname, payingorg, org, distributionprofile, invoicematchstatusdesc,
        count(*) AS decided_rows, count(*) FILTER (failed) AS failed_rows,
        5 - bit_count(
            grouping(invoicevendorname, payingorg, org, distributionprofile, invoicematchstatusdesc)
        ) AS fixed,
        failed_rows * (SELECT count(*) FROM decided) AS observed,
        decided_rows * (SELECT count(*) FROM decided WHERE failed) AS expected
    FROM decided
    GROUP BY CUBE (invoicevendorname, payingorg, org, distributionprofile, invoicematchstatusdesc)
)
SELECT * EXCLUDE (fixed, observed, expected), observed / expected AS lift
FROM patterns
WHERE fixed BETWEEN 1 AND 3 AND decided_rows >= 20 AND failed_rows > 0 AND observed >= 2 * expected
    AND fixed = list_count(
        [invoicevendorname, payingorg, org, distributionprofile, invoicematchstatusdesc]
    )
