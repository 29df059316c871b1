-- Gaps, double runs and flawed hints in each business's log.
WITH judged AS (
    SELECT
        *,
        ifnull(insight_gerado, '') IN ('', 'IA indisponível.', 'Sem análise disponível hoje.', 'Dica não gerada.')
            AS is_missing,
        len(list_filter(string_split(insight_gerado, chr(10)), lambda line: line <> '')) > 3 AS is_long,
        list_contains(list(insight_gerado) OVER older, insight_gerado) AS is_repeated
    FROM historico_empresas
    WINDOW older AS (
        PARTITION BY empresa_id ORDER BY data_referencia DESC, criado_em DESC, insight_gerado
        ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING
    )
)
SELECT
    empresa_id,
    count(*) AS runs,
    min(data_referencia) AS first_date,
    max(data_referencia) AS last_date,
    greatest(DATE '2026-06-17' - first_date, 0)
        - count(DISTINCT data_referencia) FILTER (data_referencia < DATE '2026-06-17') AS missed_days,
    runs - count(DISTINCT data_referencia) AS extra_runs,
    count(*) FILTER (is_missing) AS missing_hints,
    count(*) FILTER (is_long AND NOT is_missing) AS long_hints,
    count(*) FILTER (is_repeated AND NOT is_missing) AS repeated_hints
FROM judged
GROUP BY empresa_id
