-- The sale lines without their numbers.
SELECT * EXCLUDE (venda_id) FROM mart_vendas_analitica
