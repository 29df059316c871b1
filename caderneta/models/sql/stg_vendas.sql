-- Each sale once per price row of its service, numbered in time order.
WITH priced AS (
    SELECT cleaned_sales.*, ifnull(valor, 0)::DECIMAL(10, 2) AS valor_faturamento
    FROM cleaned_sales LEFT JOIN stg_precos USING (servico)
)
SELECT row_number() OVER (ORDER BY data_venda, cliente_id, servico, valor_faturamento) AS venda_id, *
FROM priced
