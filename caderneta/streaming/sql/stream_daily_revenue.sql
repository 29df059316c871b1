-- Priced sales per day and period of day.
SELECT
    data_venda::DATE AS sale_date,
    if(hour(data_venda) < 12, 'Manhã', if(hour(data_venda) < 18, 'Tarde', 'Noite')) AS periodo_dia,
    count(*) AS qtd,
    sum(valor_faturamento) AS revenue
FROM stg_vendas
GROUP BY ALL
