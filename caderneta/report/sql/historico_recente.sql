-- The three latest rows of the log.
SELECT
    (row_number() OVER (ORDER BY data_referencia DESC, criado_em DESC, insight_gerado))::INT AS posicao,
    data_referencia,
    insight_gerado
FROM historico_ia
QUALIFY posicao <= 3
