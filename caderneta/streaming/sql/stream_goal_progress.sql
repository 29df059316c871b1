-- Each month with sales against its goal.
WITH months AS (
    SELECT year(data_venda)::INT AS ano, month(data_venda)::INT AS mes, sum(valor_faturamento) AS revenue
    FROM stg_vendas WHERE data_venda IS NOT NULL GROUP BY ALL
)
SELECT *, (100 * revenue)::DOUBLE / meta::DOUBLE AS percentual, if(revenue >= meta, 1, 0)::BIGINT AS alerts
FROM months LEFT JOIN month_goals USING (ano, mes)
