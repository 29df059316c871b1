-- Registered phones whose latest sale is over 30 days old.
WITH names AS (SELECT cliente_id, max(nome) AS nome FROM stg_clientes GROUP BY ALL),
visits AS (SELECT cliente_id, max(data_venda)::DATE AS last_visit FROM cleaned_sales GROUP BY ALL),
usual AS (
    SELECT cliente_id, servico FROM cleaned_sales WHERE servico IS NOT NULL GROUP BY cliente_id, servico
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY count(*) DESC, servico) = 1
)
SELECT cliente_id, nome, last_visit, DATE '2026-06-17' - last_visit AS days_away, spend, servico AS usual_service
FROM names JOIN visits USING (cliente_id) JOIN phone_spend USING (cliente_id) LEFT JOIN usual USING (cliente_id)
WHERE days_away > 30
