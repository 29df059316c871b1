-- Each month's revenue against its goal, and the first day on which it was reached.
WITH days AS (
    SELECT data_venda::DATE AS day, year(day)::INT AS ano, month(day)::INT AS mes, sum(valor_faturamento) AS valor
    FROM stg_vendas WHERE data_venda IS NOT NULL GROUP BY ALL
),
running AS (SELECT *, sum(valor) OVER (PARTITION BY ano, mes ORDER BY day) AS so_far FROM days)
SELECT
    ano,
    mes,
    meta,
    ifnull(sum(valor), 0) AS revenue,
    (100 * revenue)::DOUBLE / meta::DOUBLE AS percentual,
    if(meta IS NULL, NULL, greatest(meta - revenue, 0)) AS falta_valor,
    min(day) FILTER (so_far >= meta) AS reached_on
FROM running FULL JOIN month_goals USING (ano, mes)
GROUP BY ano, mes, meta
