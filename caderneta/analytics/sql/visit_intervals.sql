-- The gaps between each returning client's visit days.
WITH gaps AS (
    SELECT cliente_id, day, day - lag(day) OVER (PARTITION BY cliente_id ORDER BY day) AS gap
    FROM past_purchases GROUP BY cliente_id, day
)
SELECT
    cliente_id,
    count(*) AS visits,
    avg(gap) AS mean_gap,
    median(gap) AS median_gap,
    max(gap) AS max_gap,
    max(day) + ceil(median(gap))::INT AS next_due
FROM gaps
GROUP BY cliente_id
HAVING visits >= 2
