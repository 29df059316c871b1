-- Each priced sale once per registration of its phone, with its time of day.
SELECT
    venda_id,
    data_venda,
    ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(data_venda) + 1] AS dia_da_semana,
    hour(data_venda) AS hora_do_dia,
    if(hora_do_dia < 12, 'Manhã', if(hora_do_dia < 18, 'Tarde', 'Noite')) AS periodo_dia,
    servico,
    valor_faturamento,
    nome AS nome_cliente,
    bairro AS bairro_cliente,
    indicacao AS veio_por_indicacao
FROM stg_vendas LEFT JOIN stg_clientes USING (cliente_id)
