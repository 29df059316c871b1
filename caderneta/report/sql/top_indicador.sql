-- The referrer with the most referrals, or a placeholder.
WITH best AS (SELECT * FROM mart_indicacoes ORDER BY total_indicados DESC, nome_padrinho, telefone_padrinho LIMIT 1)
SELECT
    ifnull(max(nome_padrinho || ' (' || total_indicados || ' inds)'), 'Nenhum') AS top_indicador,
    max(telefone_padrinho) AS telefone_padrinho,
    max(total_indicados) AS total_indicados
FROM best
