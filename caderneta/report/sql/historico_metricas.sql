-- The JSON of each logged run as typed columns, beside the same figures recomputed from today's sales.
WITH logged AS (SELECT *, try(metricas_json::JSON) AS metrics FROM historico_ia),
instants AS (SELECT data_venda AS start, sum(valor_faturamento) AS valor, count(*) AS qtd FROM stg_vendas GROUP BY 1),
weeks AS (SELECT date_trunc('week', start) AS start, sum(valor) AS valor, sum(qtd) AS qtd FROM instants GROUP BY 1),
months AS (SELECT date_trunc('month', start) AS start, sum(valor) AS valor, sum(qtd) AS qtd FROM instants GROUP BY 1)
SELECT
    data_referencia,
    criado_em,
    try((metrics ->> '/ticket_medio')::DECIMAL(38, 2)) AS ticket_medio,
    try((metrics ->> '/periodos/Ontem/valor')::DECIMAL(38, 2)) AS valor_ontem,
    try((metrics ->> '/periodos/Ontem/qtd')::BIGINT) AS qtd_ontem,
    try((metrics ->> '/periodos/Semana Atual/valor')::DECIMAL(38, 2)) AS valor_semana,
    try((metrics ->> '/periodos/Semana Atual/qtd')::BIGINT) AS qtd_semana,
    try((metrics ->> '/periodos/Mês Atual/valor')::DECIMAL(38, 2)) AS valor_mes,
    try((metrics ->> '/periodos/Mês Atual/qtd')::BIGINT) AS qtd_mes,
    ifnull(instants.valor, 0) AS restated_valor_ontem,
    ifnull(instants.qtd, 0) AS restated_qtd_ontem,
    ifnull(weeks.valor, 0) AS restated_valor_semana,
    ifnull(weeks.qtd, 0)::BIGINT AS restated_qtd_semana,
    ifnull(months.valor, 0) AS restated_valor_mes,
    ifnull(months.qtd, 0)::BIGINT AS restated_qtd_mes
FROM logged
LEFT JOIN instants ON instants.start = data_referencia - INTERVAL 1 DAY
LEFT JOIN weeks ON weeks.start = date_trunc('week', data_referencia)
LEFT JOIN months ON months.start = date_trunc('month', data_referencia)
