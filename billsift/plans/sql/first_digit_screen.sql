WITH vendors AS (
    SELECT invoicevendorname, list(left(total::VARCHAR, 1)::INT) AS leading_digits
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND total >= 1
    GROUP BY ALL
    HAVING count(*) >= 50
),
digits AS (
    SELECT invoicevendorname, digit, len(leading_digits) AS tested_rows,
        len([d FOR d IN leading_digits IF d = digit]) AS observed,
        tested_rows * log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM vendors)
)
SELECT invoicevendorname, tested_rows, sum((observed - expected) ** 2 / expected) AS chi_square,
    first(digit ORDER BY observed - expected DESC, digit)::INT AS excess_digit
FROM digits
GROUP BY ALL
