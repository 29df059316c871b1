-- Every cohort in every month since its first purchase.
WITH members AS (SELECT cliente_id, min(month) AS cohort_month FROM past_purchases GROUP BY ALL),
grid AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month FROM members
),
spent AS (SELECT cliente_id, month, sum(valor_faturamento) AS spend FROM past_purchases GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    count(*) AS cohort_size,
    count(spend) AS active_clients,
    count(spend) / count(*) AS retention,
    ifnull(sum(spend), 0) AS revenue
FROM grid LEFT JOIN spent USING (cliente_id, month)
GROUP BY ALL
