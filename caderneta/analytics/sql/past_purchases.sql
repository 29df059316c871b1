-- The priced sales of phones with digits, dated up to the report date.
SELECT cliente_id, data_venda::DATE AS day, date_trunc('month', day)::DATE AS month, servico, valor_faturamento
FROM stg_vendas
WHERE cliente_id <> '' AND day <= DATE '2026-06-17'
