-- The five most valuable rows of the client mart in each neighbourhood.
SELECT
    bairro,
    (row_number() OVER (PARTITION BY bairro ORDER BY total_gasto_ltv DESC, cliente_id, nome))::INT AS posicao,
    cliente_id,
    nome,
    total_gasto_ltv,
    total_gasto_ltv::DOUBLE / nullif(sum(total_gasto_ltv) OVER (PARTITION BY bairro), 0)::DOUBLE AS share,
    if(dias_desde_ultima_visita > 30, 'Sumido', 'Ativo') AS status
FROM mart_dashboard
WHERE bairro IS NOT NULL AND total_gasto_ltv IS NOT NULL
QUALIFY posicao <= 5
