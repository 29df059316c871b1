-- Totals of every non-null phone key.
SELECT
    cliente_id,
    count(*) AS frequencia_visitas,
    sum(valor_faturamento) AS total_gasto_ltv,
    min(data_venda) AS primeira_visita,
    max(data_venda) AS ultima_visita,
    if(DATE '2026-06-17' - ultima_visita::DATE > 30, 'Sumido', 'Ativo') AS status
FROM stg_vendas
WHERE cliente_id IS NOT NULL
GROUP BY cliente_id
