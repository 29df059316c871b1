-- Buyers from the most valuable down, with running totals.
SELECT
    cliente_id,
    row_number() OVER ranking AS posicao,
    spend,
    sum(spend) OVER ranking AS running_spend,
    running_spend::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS running_share
FROM phone_spend
WINDOW ranking AS (ORDER BY spend DESC, cliente_id)
