-- One unpriced row per sale. An unreadable time is an error.
SELECT
    regexp_replace(telefone, '\D', '', 'g') AS cliente_id,
    strptime(data_hora, '%d/%m/%Y %H:%M:%S') AS data_venda,
    lower(regexp_replace(servico, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS servico
FROM raw_vendas
