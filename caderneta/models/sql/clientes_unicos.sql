-- The greatest registration of each phone, with its numbers of rows and profiles.
SELECT
    *,
    count(*) OVER phone AS registrations,
    count(DISTINCT (nome, bairro, data_nascimento)) OVER phone AS variants
FROM stg_clientes
WINDOW phone AS (PARTITION BY cliente_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY cliente_id ORDER BY nome DESC, data_nascimento DESC, bairro DESC, indicacao DESC, tel_indicacao DESC
)
