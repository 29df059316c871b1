-- The weekday and period with the most sale lines, or a placeholder. Undated lines have a null label.
WITH best AS (
    SELECT dia_da_semana || ' - ' || periodo_dia AS slot, count(*) AS lines
    FROM mart_vendas_analitica GROUP BY ALL ORDER BY lines DESC, slot LIMIT 1
)
SELECT if(count(*) = 0, 'Sem dados', max(slot)) AS top_horario, ifnull(max(lines), 0) AS qtd FROM best
