-- The rows and amounts of the eight models.
SELECT 'stg_clientes' AS model, count(*) AS row_count, NULL::DECIMAL(38, 2) AS amount_total FROM stg_clientes
UNION ALL SELECT 'stg_precos', count(*), sum(valor) FROM stg_precos
UNION ALL SELECT 'stg_metas', count(*), sum(meta) FROM stg_metas
UNION ALL SELECT 'stg_vendas', count(*), sum(valor_faturamento) FROM stg_vendas
UNION ALL SELECT 'mart_dashboard', count(*), sum(total_gasto_ltv) FROM mart_dashboard
UNION ALL SELECT 'mart_financeiro', count(*), sum(faturamento_total) FROM mart_financeiro
UNION ALL SELECT 'mart_indicacoes', count(*), sum(valor_gerado_pelos_indicados) FROM mart_indicacoes
UNION ALL SELECT 'mart_vendas_analitica', count(*), sum(valor_faturamento) FROM mart_vendas_analitica
