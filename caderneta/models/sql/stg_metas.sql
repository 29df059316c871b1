-- Monthly goals as numbers; an unreadable cell is null.
SELECT try(mes::INT) AS mes, try(ano::INT) AS ano, try(meta::DECIMAL(10, 2)) AS meta
FROM raw_metas
