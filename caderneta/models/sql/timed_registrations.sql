-- Registrations of phones with digits, with their time where it is readable.
SELECT
    regexp_replace(telefone, '\D', '', 'g') AS cliente_id,
    try_strptime(data_hora, '%d/%m/%Y %H:%M:%S') AS signup_time,
    upper(regexp_replace(nome, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS nome,
    upper(regexp_replace(bairro, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS bairro,
    regexp_replace(tel_indicacao, '\D', '', 'g') AS tel_indicacao
FROM raw_clientes
WHERE regexp_matches(telefone, '\d')
