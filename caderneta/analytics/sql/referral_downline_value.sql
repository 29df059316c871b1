-- A breadth-first search from every referrer.
WITH RECURSIVE reached (top, client, steps) USING KEY (top, client) AS (
    SELECT referrer, client, 1::BIGINT FROM referral_pairs
    UNION ALL
    SELECT DISTINCT front.top, link.client, front.steps + 1
    FROM reached AS front
    JOIN referral_pairs AS link ON link.referrer = front.client
    ANTI JOIN recurring.reached AS seen ON seen.top = front.top AND seen.client = link.client
    WHERE link.client <> front.top
)
SELECT
    top AS telefone_padrinho,
    count(*) FILTER (steps = 1) AS direct_clients,
    count(*) AS downline_clients,
    max(steps) AS levels,
    ifnull(sum(spend), 0) AS downline_revenue
FROM reached LEFT JOIN phone_spend ON client = cliente_id
GROUP BY top
