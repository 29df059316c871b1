-- Chains walked down from their roots; a client that is never reached hangs on a ring.
WITH RECURSIVE parents AS (SELECT client, min(referrer) AS parent FROM referral_pairs GROUP BY client),
registered AS (SELECT DISTINCT cliente_id AS client FROM stg_clientes WHERE cliente_id <> ''),
phones AS (SELECT client FROM registered UNION SELECT parent FROM parents),
reached (client, root, depth) AS (
    SELECT client, client, 0::BIGINT FROM phones ANTI JOIN parents USING (client)
    UNION ALL
    SELECT parents.client, root, depth + 1 FROM reached JOIN parents ON parent = reached.client
)
SELECT client AS cliente_id, parent AS parent_id, root AS root_id, depth, root IS NULL AS is_circular
FROM registered LEFT JOIN parents USING (client) LEFT JOIN reached USING (client)
