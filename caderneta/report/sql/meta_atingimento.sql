-- Progress toward the greatest goal of the report's month.
WITH goal AS (
    SELECT
        CASE
            WHEN count(*) > 0 AND count(meta) = 0 THEN 'error'
            WHEN max(meta) > 0 THEN 'ok'
            ELSE 'undefined'
        END AS status,
        max(meta) AS meta,
        (SELECT ifnull(valor_mes, 0) FROM kpi_periodos) AS faturamento_mes,
        (SELECT (100 * ticket)::BIGINT FROM rounded_ticket) AS ticket_cents
    FROM stg_metas WHERE mes = 6 AND ano = 2026
)
SELECT
    status,
    meta,
    faturamento_mes,
    if(status = 'ok', (100 * faturamento_mes)::DOUBLE / meta::DOUBLE, NULL) AS percentual,
    if(status = 'ok', greatest(meta - faturamento_mes, 0), NULL) AS falta_valor,
    if(status = 'ok', if(ticket_cents > 0, (100 * falta_valor)::BIGINT // ticket_cents, 0), NULL) AS cortes_restantes,
    if(status = 'ok', least(percentual, 100), NULL) AS largura_barra,
    if(status = 'ok', if(faturamento_mes >= meta, '#4caf50', '#ff9800'), NULL) AS cor_barra
FROM goal
