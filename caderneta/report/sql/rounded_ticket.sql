-- The mean ticket rounded to cents, halves away from zero, in whole-number arithmetic.
WITH totals AS (SELECT (100 * sum(valor_faturamento))::HUGEINT AS cents, count(*) AS sales FROM stg_vendas)
SELECT ((sign(cents) * ((2 * abs(cents) + sales) // (2 * sales)))::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS ticket
FROM totals
