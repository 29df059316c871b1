-- Each month's rows and revenue in the raw sales, the priced sales and the sale lines.
WITH layers AS (
    SELECT 'raw' AS layer, data_venda, NULL AS valor FROM cleaned_sales
    UNION ALL SELECT 'priced', data_venda, valor_faturamento FROM stg_vendas
    UNION ALL SELECT 'mart', data_venda, valor_faturamento FROM mart_vendas_analitica
    UNION ALL SELECT 'unmatched', data_venda, valor_faturamento
    FROM stg_vendas ANTI JOIN stg_clientes USING (cliente_id)
)
SELECT
    date_trunc('month', data_venda)::DATE AS month_start,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'priced') AS priced_rows,
    sum(valor) FILTER (layer = 'priced') AS priced_revenue,
    count(*) FILTER (layer = 'mart') AS mart_rows,
    sum(valor) FILTER (layer = 'mart') AS mart_revenue,
    ifnull(sum(valor) FILTER (layer = 'unmatched'), 0) AS unmatched_revenue
FROM layers
GROUP BY month_start
