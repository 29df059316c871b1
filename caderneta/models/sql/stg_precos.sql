-- The price list with normalised names; a comma is a decimal mark.
SELECT
    lower(regexp_replace(servico, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS servico,
    CASE
        WHEN regexp_full_match(data_criacao, '[[:space:]]*\d\d?/\d\d?/\d{1,4}[[:space:]]*')
        THEN CAST(try_strptime(data_criacao, '%d/%m/%Y') AS DATE)
    END AS data_criacao,
    try(translate(valor, ',', '.')::DECIMAL(10, 2)) AS valor
FROM raw_precos
