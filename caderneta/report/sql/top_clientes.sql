-- The five most valuable rows of the client mart.
SELECT
    (row_number() OVER (ORDER BY total_gasto_ltv DESC, cliente_id, nome))::INT AS posicao,
    cliente_id,
    nome,
    total_gasto_ltv,
    dias_desde_ultima_visita,
    if(dias_desde_ultima_visita > 30, 'Sumido', 'Ativo') AS status
FROM mart_dashboard
QUALIFY posicao <= 5
