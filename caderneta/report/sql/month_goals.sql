-- The greatest positive goal of each real calendar month.
SELECT ano, mes, max(meta) AS meta
FROM stg_metas
WHERE mes BETWEEN 1 AND 12 AND ano BETWEEN 1 AND 9999 AND meta > 0
GROUP BY ano, mes
