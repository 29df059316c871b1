-- A visit starts with every sale that is over 30 minutes after its phone's sale before.
WITH marked AS (
    SELECT
        *,
        data_venda > lag(data_venda) OVER (PARTITION BY cliente_id ORDER BY venda_id) + INTERVAL 30 MINUTE AS starts
    FROM stg_vendas WHERE cliente_id <> '' AND data_venda IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cliente_id ORDER BY venda_id) AS visit FROM marked)
SELECT
    cliente_id,
    min(data_venda) AS visit_start,
    max(data_venda) AS visit_end,
    count(*) AS qtd,
    sum(valor_faturamento) AS revenue
FROM numbered
GROUP BY cliente_id, visit
