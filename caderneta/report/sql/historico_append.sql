-- The log with the day's row added.
SELECT data_referencia, insight_gerado, metricas_json, criado_em FROM historico_ia
UNION ALL
SELECT data_referencia, 'IA indisponível.', today.metricas_json, TIMESTAMP '2026-06-17 11:00:00'
FROM metricas_json AS today
