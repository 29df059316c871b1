-- Distinct pairs of a client and another phone that referred it.
SELECT DISTINCT cliente_id AS client, tel_indicacao AS referrer
FROM stg_clientes
WHERE client <> '' AND referrer <> '' AND client <> referrer
