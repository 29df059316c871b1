-- The day's metrics as JSON text, with amounts as strings and ASCII escapes.
WITH periods AS (
    SELECT string_agg(
        printf('"%s": {"valor": "%s", "qtd": %d}', replace(periodo, 'ê', '\u00ea'), ifnull(valor::VARCHAR, 'nan'), qtd),
        ', ' ORDER BY posicao
    ) AS members
    FROM kpi_periodos_long
)
SELECT
    DATE '2026-06-17' AS data_referencia,
    printf('{"ticket_medio": "%s", "periodos": {%s}}', ifnull(ticket::VARCHAR, 'nan'), members) AS metricas_json
FROM periods POSITIONAL JOIN rounded_ticket
