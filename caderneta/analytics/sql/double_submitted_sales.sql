-- Sales at most two minutes after the one before of the same phone and service.
SELECT
    cliente_id,
    servico,
    data_venda,
    date_diff('second', lag(data_venda) OVER timeline, data_venda) AS seconds_after
FROM cleaned_sales
WHERE cliente_id <> '' AND servico IS NOT NULL AND data_venda IS NOT NULL
WINDOW timeline AS (PARTITION BY cliente_id, servico ORDER BY data_venda)
QUALIFY seconds_after <= 120
