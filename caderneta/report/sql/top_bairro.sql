-- The neighbourhood with the greatest lifetime value, or a placeholder.
WITH best AS (
    SELECT bairro, sum(total_gasto_ltv) AS total
    FROM mart_dashboard GROUP BY ALL HAVING bairro IS NOT NULL ORDER BY total DESC, bairro LIMIT 1
)
SELECT ifnull(max(bairro), 'Indefinido') AS top_bairro, max(total) AS total FROM best
