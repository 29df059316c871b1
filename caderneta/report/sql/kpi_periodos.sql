-- The mean ticket and three periods. "Yesterday" is the instant of its midnight only.
WITH flagged AS (
    SELECT
        valor_faturamento AS valor,
        data_venda = TIMESTAMP '2026-06-16 00:00:00' AS yesterday,
        data_venda::DATE BETWEEN DATE '2026-06-15' AND DATE '2026-06-21' AS this_week,
        data_venda::DATE BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AS this_month
    FROM stg_vendas
)
SELECT
    sum(valor)::DOUBLE / count(*) AS ticket_medio,
    sum(if(yesterday, valor, 0)) AS valor_ontem,
    count(*) FILTER (yesterday) AS qtd_ontem,
    sum(if(this_week, valor, 0)) AS valor_semana,
    count(*) FILTER (this_week) AS qtd_semana,
    sum(if(this_month, valor, 0)) AS valor_mes,
    count(*) FILTER (this_month) AS qtd_mes
FROM flagged
