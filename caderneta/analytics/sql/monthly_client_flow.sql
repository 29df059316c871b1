-- Every buyer's state in every month since the first purchase.
WITH buyers AS (
    SELECT list(DISTINCT month) AS months, min(month) AS first_month FROM past_purchases GROUP BY cliente_id
),
grid AS (
    SELECT *, unnest(generate_series(first_month, DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start FROM buyers
),
states AS (
    SELECT
        month_start,
        month_start = first_month AS is_new,
        list_contains(months, month_start) AS is_active,
        list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM grid
)
SELECT
    month_start,
    count(*) FILTER (is_active) AS active_clients,
    count(*) FILTER (is_new) AS new_clients,
    count(*) FILTER (is_active AND was_active) AS retained_clients,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_clients,
    count(*) FILTER (was_active AND NOT is_active) AS lost_clients
FROM states
GROUP BY month_start
