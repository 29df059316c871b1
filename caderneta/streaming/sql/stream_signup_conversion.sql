-- Each distinct registration with the sales of its phone in the seven days from it.
WITH signups AS (SELECT DISTINCT cliente_id, signup_time FROM timed_registrations WHERE signup_time IS NOT NULL)
SELECT signups.*, count(data_venda) AS qtd, min(data_venda) AS first_sale
FROM signups
LEFT JOIN cleaned_sales AS sale
    ON sale.cliente_id = signups.cliente_id AND data_venda >= signup_time AND data_venda < signup_time + INTERVAL 7 DAY
GROUP BY ALL
