-- Profiles, their mean age and commonest band, and the registrations with a birthday.
WITH commonest AS (
    SELECT faixa_etaria FROM segmento_idade WHERE idade IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT
    count(*) AS total_clientes,
    avg(idade) AS idade_media,
    (SELECT faixa_etaria FROM commonest) AS faixa_principal,
    (SELECT count(*) FROM aniversariantes WHERE is_aniversariante_mes) AS aniversariantes
FROM segmento_idade
