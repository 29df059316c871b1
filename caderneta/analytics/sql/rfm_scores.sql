-- Scores by the share of buyers who do strictly worse.
WITH habits AS (
    SELECT
        cliente_id,
        DATE '2026-06-17' - max(day) AS recency_days,
        count(DISTINCT day) AS visit_days,
        sum(valor_faturamento) AS spend
    FROM past_purchases GROUP BY cliente_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM habits
