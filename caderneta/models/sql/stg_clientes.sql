-- Registrations with digit keys, trimmed upper-case text and a day-first birth date.
SELECT
    regexp_replace(telefone, '\D', '', 'g') AS cliente_id,
    upper(regexp_replace(nome, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS nome,
    CASE
        WHEN regexp_full_match(data_nascimento, '[[:space:]]*\d\d?/\d\d?/\d{1,4}[[:space:]]*')
        THEN CAST(try_strptime(data_nascimento, '%d/%m/%Y') AS DATE)
    END AS data_nascimento,
    upper(regexp_replace(bairro, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS bairro,
    upper(regexp_replace(indicacao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS indicacao,
    regexp_replace(tel_indicacao, '\D', '', 'g') AS tel_indicacao
FROM raw_clientes
