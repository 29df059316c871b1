-- Buying phones without a registration, and the lowest registered one with the same last eleven digits.
WITH strangers AS (
    SELECT
        cliente_id,
        count(*) AS qtd,
        sum(valor_faturamento) AS revenue,
        min(data_venda) AS first_sale,
        max(data_venda) AS last_sale
    FROM stg_vendas ANTI JOIN stg_clientes USING (cliente_id) WHERE cliente_id <> '' GROUP BY ALL
),
endings AS (
    SELECT right(cliente_id, 11) AS ending, min(cliente_id) AS suggested_id
    FROM stg_clientes WHERE length(cliente_id) >= 11 GROUP BY ALL
)
SELECT strangers.*, suggested_id FROM strangers LEFT JOIN endings ON right(cliente_id, 11) = ending
