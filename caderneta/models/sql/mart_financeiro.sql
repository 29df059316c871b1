-- Totals of all priced sales; a tie for the best-selling service goes to the lowest name.
WITH best_seller AS (
    SELECT servico FROM stg_vendas WHERE servico IS NOT NULL GROUP BY servico ORDER BY count(*) DESC, servico LIMIT 1
),
totals AS (SELECT sum(valor_faturamento) AS revenue, count(*) AS sales FROM stg_vendas)
SELECT
    revenue AS faturamento_total,
    revenue::DOUBLE / sales AS ticket_medio,
    (SELECT servico FROM best_seller) AS servico_mais_vendido,
    sales AS total_vendas
FROM totals
