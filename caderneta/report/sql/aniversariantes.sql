-- Each registration, flagged for a birthday in June.
SELECT cliente_id, nome, data_nascimento, month(data_nascimento) = 6 AS is_aniversariante_mes
FROM stg_clientes
