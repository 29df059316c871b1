-- Totals of the sale lines at four levels.
WITH lines AS (SELECT *, date_trunc('month', data_venda)::DATE AS month_start FROM mart_vendas_analitica)
SELECT
    (3 - grouping(month_start) - grouping(bairro_cliente) - grouping(servico))::INT AS level,
    month_start,
    bairro_cliente,
    servico,
    count(*) AS line_count,
    count(DISTINCT venda_id) AS distinct_sales,
    ifnull(sum(valor_faturamento), 0) AS revenue
FROM lines
GROUP BY ROLLUP (month_start, bairro_cliente, servico)
