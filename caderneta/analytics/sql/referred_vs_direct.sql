-- Referred and other clients by the month of their first registration.
WITH registered AS (
    SELECT
        cliente_id,
        date_trunc('month', min(signup_time))::DATE AS signup_month,
        count(*) FILTER (tel_indicacao NOT IN ('', cliente_id)) > 0 AS is_referred
    FROM timed_registrations GROUP BY cliente_id
),
bought AS (
    SELECT cliente_id, count(DISTINCT data_venda::DATE) AS days, sum(valor_faturamento) AS spend
    FROM stg_vendas GROUP BY ALL
)
SELECT
    signup_month,
    is_referred,
    count(*) AS clients,
    count(spend) AS buyers,
    count(*) FILTER (days >= 2) AS repeat_buyers,
    ifnull(sum(spend), 0) AS revenue,
    revenue::DOUBLE / clients AS revenue_per_client
FROM registered LEFT JOIN bought USING (cliente_id)
GROUP BY signup_month, is_referred
