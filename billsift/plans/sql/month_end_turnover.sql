WITH changes AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS since
    FROM update_rows
),
versions AS (
    SELECT invoiceno, payingorg, effect, changed_at, update_id, since FROM changes
    UNION ALL BY NAME
    SELECT invoiceno, payingorg, effect, DATE '0001-01-01' AS since FROM store_rows
),
standing AS (
    SELECT closing_month, payingorg, effect
    FROM (SELECT DISTINCT since AS closing_month FROM changes)
    JOIN versions ON since <= closing_month
    WHERE invoiceno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY closing_month, invoiceno ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT closing_month, payingorg, count(*) AS invoice_count,
    round(coalesce(sum(effect), 0), 2)::DOUBLE AS turnover
FROM standing
GROUP BY ALL
