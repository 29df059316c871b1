-- Runs of equal name and neighbourhood in each phone's registrations.
WITH states AS (
    SELECT * FROM timed_registrations WHERE signup_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cliente_id, signup_time ORDER BY nome DESC, bairro DESC) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY [nome, bairro] IS DISTINCT FROM lag([nome, bairro]) OVER (PARTITION BY cliente_id ORDER BY signup_time)
)
SELECT
    cliente_id,
    (row_number() OVER timeline)::INT AS version_no,
    nome,
    bairro,
    signup_time AS valid_from,
    lead(signup_time) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY cliente_id ORDER BY signup_time)
