-- Each distinct profile with its age band.
SELECT DISTINCT
    cliente_id,
    nome,
    bairro,
    data_nascimento,
    2026 - year(data_nascimento) AS idade,
    CASE
        WHEN idade < 18 THEN 'Jovem'
        WHEN idade BETWEEN 18 AND 25 THEN 'Jovem Adulto'
        WHEN idade BETWEEN 26 AND 40 THEN 'Adulto'
        WHEN idade > 40 THEN 'Senior'
    END AS faixa_etaria
FROM stg_clientes
