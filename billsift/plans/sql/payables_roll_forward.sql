WITH versions AS (
    SELECT invoiceno, payingorg, changed_at, update_id,
        coalesce(date_trunc('month', changed_at)::DATE, '-infinity') AS month,
        round(coalesce(total, 0), 2) AS billed,
        round(coalesce(paidamt::VARCHAR::DECIMAL(28, 10), 0), 2) AS settled,
        if(invoicestatusdesc IN ('Rejected', 'Cancelled'), 0, billed - settled) AS owed
    FROM (FROM update_rows UNION ALL BY NAME FROM store_rows)
    WHERE invoiceno IS NOT NULL
),
steps AS (
    SELECT *, lag({payer: payingorg, settled: settled, owed: owed}) OVER history AS earlier,
        coalesce(lead(month) OVER history, 'infinity') AS until
    FROM versions
    WINDOW history AS (PARTITION BY invoiceno ORDER BY changed_at NULLS FIRST, update_id)
),
sums AS (
    SELECT closing_month, payer,
        sum(if(own AND month < closing_month AND closing_month <= until, owed, 0)) AS opening,
        sum(if(own AND month = closing_month AND earlier IS NULL, billed, 0)) AS billed,
        sum(if(own AND month = closing_month, settled - coalesce(earlier.settled, 0), 0)) AS paid,
        sum(if(month = closing_month, coalesce(earlier.owed, 0), 0) * (own::INT - former::INT))
            AS transferred,
        sum(if(own AND month <= closing_month AND closing_month < until, owed, 0)) AS closing
    FROM (
        SELECT *, payingorg IS NOT DISTINCT FROM payers.payer AS own,
            earlier.payer IS NOT DISTINCT FROM payers.payer AS former
        FROM steps,
            (SELECT DISTINCT payingorg AS payer FROM versions) AS payers,
            (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS closing_month FROM update_rows)
    )
    GROUP BY ALL
)
SELECT closing_month, payer AS payingorg, opening::DOUBLE AS opening, billed::DOUBLE AS billed,
    paid::DOUBLE AS paid, transferred::DOUBLE AS transferred,
    (closing - opening - billed - transferred + paid)::DOUBLE AS adjusted, closing::DOUBLE AS closing
FROM sums
