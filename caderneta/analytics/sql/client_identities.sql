-- Each phone with every phone that links of equal name and birth date lead to.
WITH RECURSIVE registered AS (
    SELECT DISTINCT cliente_id, nome, data_nascimento FROM stg_clientes WHERE cliente_id <> ''
),
links AS (
    SELECT DISTINCT a.cliente_id AS one, b.cliente_id AS other
    FROM registered AS a JOIN registered AS b USING (nome, data_nascimento) WHERE nome <> ''
),
reached (cliente_id, phone) AS (
    SELECT cliente_id, cliente_id FROM registered
    UNION
    SELECT cliente_id, other FROM reached JOIN links ON phone = one
)
SELECT reached.cliente_id, min(phone) AS person_id, count(*) AS phones, ifnull(sum(spend), 0) AS person_spend
FROM reached LEFT JOIN phone_spend ON phone = phone_spend.cliente_id
GROUP BY reached.cliente_id
