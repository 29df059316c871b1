-- Per referrer, all pairs of a referred registration and a client mart row of its phone.
WITH brought AS (
    SELECT tel_indicacao AS phone, count(frequencia_visitas) AS pairs, sum(total_gasto_ltv) AS spend
    FROM stg_clientes LEFT JOIN mart_dashboard USING (cliente_id)
    WHERE tel_indicacao <> ''
    GROUP BY phone
),
names AS (SELECT cliente_id AS phone, max(nome) AS nome FROM stg_clientes GROUP BY phone)
SELECT
    phone AS telefone_padrinho,
    ifnull(nome, 'Desconhecido') AS nome_padrinho,
    pairs AS total_indicados,
    spend AS valor_gerado_pelos_indicados
FROM brought LEFT JOIN names USING (phone)
