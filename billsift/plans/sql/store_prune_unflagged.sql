SELECT invoiceno,
    CASE WHEN count(above) = 0 THEN 'absent' WHEN bool_or(above OR late) THEN 'flagged'
        ELSE 'deleted' END AS outcome
FROM invoice_store LEFT JOIN judged_rows USING (invoiceno)
GROUP BY invoiceno
