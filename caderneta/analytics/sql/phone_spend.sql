-- All revenue of each phone with digits.
SELECT cliente_id, sum(valor_faturamento) AS spend FROM stg_vendas WHERE cliente_id <> '' GROUP BY cliente_id
