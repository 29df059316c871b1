-- Each sale at the latest usable price set on or before its date.
WITH usable AS (
    SELECT servico, data_criacao, max(valor) AS valor FROM stg_precos WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT sale.*, data_criacao AS price_date, ifnull(valor, 0)::DECIMAL(10, 2) AS valor_faturamento
FROM cleaned_sales AS sale
ASOF LEFT JOIN usable ON sale.servico = usable.servico AND data_venda::DATE >= data_criacao
