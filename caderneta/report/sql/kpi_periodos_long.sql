-- The three periods as labelled rows.
SELECT
    unnest(['Ontem', 'Semana Atual', 'Mês Atual']) AS periodo,
    unnest([1, 2, 3]) AS posicao,
    unnest([valor_ontem, valor_semana, valor_mes]) AS valor,
    unnest([qtd_ontem, qtd_semana, qtd_mes]) AS qtd
FROM kpi_periodos
