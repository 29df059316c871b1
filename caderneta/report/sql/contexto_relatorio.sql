-- The briefing, line by line. The percentage is rounded in whole-number arithmetic.
WITH goal AS (
    SELECT
        *,
        (100 * faturamento_mes)::HUGEINT AS cents,
        nullif((100 * meta)::HUGEINT, 0) AS goal_cents,
        (sign(cents) * ((2000 * abs(cents) + goal_cents) // (2 * goal_cents)))::DECIMAL(30, 0) * 0.1 AS shown_percent
    FROM meta_atingimento
)
SELECT posicao AS line_no, printf('- %s: R$ %s (%d vendas)', periodo, ifnull(valor::VARCHAR, 'nan'), qtd) AS line
FROM kpi_periodos_long
UNION ALL SELECT 4, 'Ticket Médio: R$ ' || ifnull(ticket::VARCHAR, 'nan') FROM rounded_ticket
UNION ALL SELECT 5, 'Top Bairro: ' || top_bairro.top_bairro FROM top_bairro
UNION ALL SELECT 6, 'Melhor Horário: ' || ifnull(top_horario.top_horario, 'None') FROM top_horario
UNION ALL SELECT 7, 'Top Indicador: ' || top_indicador.top_indicador FROM top_indicador
UNION ALL SELECT 8, CASE status
    WHEN 'ok' THEN concat(
        'Meta: R$ ', meta, ' | Atingido: ', shown_percent,
        '% | Falta: R$ ', falta_valor, ' (~', cortes_restantes, ' cortes)'
    )
    WHEN 'undefined' THEN 'Meta não definida para este mês.'
    ELSE 'Erro ao calcular meta'
END FROM goal
UNION ALL SELECT 8 + posicao, '- ' || ifnull(insight_gerado, 'None') FROM historico_recente
