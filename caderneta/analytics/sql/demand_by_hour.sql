-- The dated sales in each of the week's 168 hours.
WITH dated AS (
    SELECT *, 24 * dayofweek(data_venda) + hour(data_venda) AS slot FROM stg_vendas WHERE data_venda IS NOT NULL
)
SELECT
    ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][slot // 24 + 1] AS dia_da_semana,
    slot % 24 AS hora_do_dia,
    count(venda_id) AS qtd,
    ifnull(sum(valor_faturamento), 0) AS revenue,
    count(DISTINCT nullif(cliente_id, '')) AS clients,
    qtd / (SELECT nullif(count(*), 0) FROM dated) AS share
FROM range(168) AS slots (slot) LEFT JOIN dated USING (slot)
GROUP BY slot
