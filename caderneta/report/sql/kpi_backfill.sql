-- For every day, the figures of the sales dated before it.
WITH sold AS (
    SELECT data_venda::DATE AS day, data_venda = day AS at_midnight, count(*) AS qtd, sum(valor_faturamento) AS valor
    FROM stg_vendas WHERE data_venda IS NOT NULL GROUP BY ALL
),
mornings AS (SELECT unnest(generate_series(min(day), DATE '2026-06-17', INTERVAL 1 DAY))::DATE AS morning FROM sold)
SELECT
    morning AS data_referencia,
    sum(valor)::DOUBLE / sum(qtd) AS ticket_medio,
    ifnull(sum(valor) FILTER (day = morning - 1 AND at_midnight), 0) AS valor_ontem,
    ifnull(sum(qtd) FILTER (day = morning - 1 AND at_midnight), 0)::BIGINT AS qtd_ontem,
    ifnull(sum(valor) FILTER (day = morning - 1), 0) AS valor_dia_anterior,
    ifnull(sum(qtd) FILTER (day = morning - 1), 0)::BIGINT AS qtd_dia_anterior,
    ifnull(sum(valor) FILTER (day >= date_trunc('week', morning)), 0) AS valor_semana,
    ifnull(sum(qtd) FILTER (day >= date_trunc('week', morning)), 0)::BIGINT AS qtd_semana,
    ifnull(sum(valor) FILTER (day >= date_trunc('month', morning)), 0) AS valor_mes,
    ifnull(sum(qtd) FILTER (day >= date_trunc('month', morning)), 0)::BIGINT AS qtd_mes
FROM mornings LEFT JOIN sold ON day < morning
GROUP BY morning
