-- Pairs of services in the baskets of one phone and day.
WITH items AS (
    SELECT DISTINCT cliente_id, data_venda::DATE AS day, servico
    FROM cleaned_sales WHERE cliente_id <> '' AND servico <> '' AND data_venda IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY servico) AS baskets FROM items)
SELECT
    a.servico AS servico_a,
    b.servico AS servico_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (cliente_id, day)) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b USING (cliente_id, day)
WHERE a.servico < b.servico
GROUP BY a.servico, b.servico, a.baskets, b.baskets
