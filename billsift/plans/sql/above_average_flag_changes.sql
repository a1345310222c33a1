WITH afterwards AS (
    SELECT invoiceno, invoicevendorname, total
    FROM export_rows ANTI JOIN latest_rows USING (invoiceno)
    UNION ALL
    SELECT invoiceno, invoicevendorname, total FROM latest_rows
),
flagged AS (
    SELECT invoiceno, 'cleared' AS flag_change FROM judged_rows WHERE above
    UNION
    SELECT invoiceno, 'raised' FROM afterwards
    WHERE invoicevendorname IS NOT NULL
    WINDOW vendor AS (PARTITION BY invoicevendorname)
    QUALIFY total * count(total) OVER vendor > sum(total) OVER vendor
)
SELECT invoiceno, min(flag_change) AS flag_change,
    invoiceno IN (SELECT invoiceno FROM latest_rows) AS updated
FROM flagged
WHERE invoiceno IS NOT NULL
GROUP BY invoiceno
HAVING count(*) = 1
