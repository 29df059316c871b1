-- Per checked column: all cells, those that are filled, and those that are still filled after cleaning.
WITH clients AS (
    SELECT [count(nullif(cliente_id, '')), count(nullif(tel_indicacao, '')), count(data_nascimento)] FROM stg_clientes
),
sales AS (
    SELECT [count(*) FILTER (regexp_matches(telefone, '\d')), count(try_strptime(data_hora, '%d/%m/%Y %H:%M:%S'))]
    FROM raw_vendas
),
prices AS (SELECT [count(data_criacao), count(valor)] FROM stg_precos),
goals AS (SELECT [count(mes), count(ano), count(meta)] FROM stg_metas),
counts (table_name, row_count, names, filled, readable) AS (
    SELECT 'raw_clientes', count(*), ['telefone', 'tel_indicacao', 'data_nascimento'],
        [count(telefone), count(tel_indicacao), count(data_nascimento)], (FROM clients) FROM raw_clientes
    UNION ALL SELECT 'raw_vendas', count(*), ['telefone', 'data_hora'],
        [count(telefone), count(data_hora)], (FROM sales) FROM raw_vendas
    UNION ALL SELECT 'raw_precos', count(*), ['data_criacao', 'valor'],
        [count(data_criacao), count(valor)], (FROM prices) FROM raw_precos
    UNION ALL SELECT 'raw_metas', count(*), ['mes', 'ano', 'meta'],
        [count(mes), count(ano), count(meta)], (FROM goals) FROM raw_metas
)
SELECT
    table_name,
    unnest(names) AS column_name,
    row_count,
    row_count - unnest(filled) AS null_count,
    unnest(filled) - unnest(readable) AS invalid_count
FROM counts
