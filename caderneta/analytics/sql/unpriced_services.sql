-- Sold names without a price. DuckDB counts edits in bytes, so each pair is first spelled with one byte per character.
WITH priced AS (SELECT DISTINCT servico AS name FROM stg_precos WHERE valor IS NOT NULL),
missing AS (
    SELECT servico, count(*) AS qtd
    FROM cleaned_sales ANTI JOIN priced ON servico = name WHERE servico IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT
        servico,
        name,
        array_to_string(list_sort(list_distinct(string_split(servico || name, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(servico, letters, bytes), translate(name, letters, bytes))::INT AS edits
    FROM missing JOIN priced ON abs(length(servico) - length(name)) <= 3
),
nearest AS (
    SELECT * FROM pairs WHERE edits <= 3 QUALIFY row_number() OVER (PARTITION BY servico ORDER BY edits, name) = 1
)
SELECT
    servico,
    if(servico IN (SELECT servico FROM stg_precos), 'bad_price', 'not_listed') AS reason,
    qtd,
    name AS suggestion,
    edits
FROM missing LEFT JOIN nearest USING (servico)
