-- Each service's month, against the other services and against its month before.
WITH months AS (
    SELECT
        date_trunc('month', data_venda)::DATE AS month_start,
        servico,
        count(*) AS qtd,
        sum(valor_faturamento) AS revenue
    FROM stg_vendas WHERE data_venda IS NOT NULL AND servico IS NOT NULL GROUP BY ALL
)
SELECT
    now.*,
    now.revenue::DOUBLE / nullif(sum(now.revenue) OVER (PARTITION BY now.month_start), 0)::DOUBLE AS revenue_share,
    rank() OVER (PARTITION BY now.month_start ORDER BY now.qtd DESC) AS sales_rank,
    now.revenue - ifnull(earlier.revenue, 0) AS revenue_change
FROM months AS now
LEFT JOIN months AS earlier
    ON earlier.servico = now.servico AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
