-- The one-row parts of the report, side by side.
SELECT
    DATE '2026-06-17' AS data_referencia,
    ticket AS ticket_medio,
    kpi_periodos.* EXCLUDE (ticket_medio),
    top_bairro.top_bairro,
    top_horario.top_horario,
    top_indicador.top_indicador,
    meta,
    percentual,
    falta_valor,
    cortes_restantes,
    (SELECT sum(total_gasto_ltv) FROM top_clientes) AS vip_total,
    (SELECT count(*) FROM top_clientes AS vip WHERE vip.status = 'Sumido') AS vips_sumidos,
    (SELECT count(*) + 1 FROM historico_ia) AS history_rows
FROM kpi_periodos
POSITIONAL JOIN rounded_ticket
POSITIONAL JOIN top_bairro
POSITIONAL JOIN top_horario
POSITIONAL JOIN top_indicador
POSITIONAL JOIN meta_atingimento
