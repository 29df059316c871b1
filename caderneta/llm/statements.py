"""Reference DuckDB SQL defining the expected results of the exact corpus queries. Not optimised for scale."""

from caderneta.llm.queries import URL_RULES

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT
    query.vec_id AS query_id,
    row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id)::INTEGER AS rank,
    other.vec_id,
    score
FROM vectors AS query, vectors AS other, (SELECT list_inner_product(query.weights, other.weights)::BIGINT AS score)
WHERE query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
    SELECT
        page_id,
        translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, ifnull(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_TOKENIZE_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [concat_ws(' ', three[1], three[2], three[3]) FOR three IN list_zip(words, words[2:], words[3:])]
        [:greatest(len(words) - 2, 1)]
    ) AS shingles
    FROM ({_TOKENIZE_SQL})
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(doc_id, source) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(source) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

# Every column of the language model query except the model score. Folds are assigned by a bitwise CRC-32.
TOKEN_COUNT_SCORES_SQL = f"""
WITH folds AS (
    SELECT doc_id, words, xor(4294967295, list_reduce(
        flatten([[((ascii(digit) >> n) & 1)::BIGINT FOR n IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda sum, bit: xor(sum >> 1, xor(sum & 1, bit) * 3988292384),
        4294967295
    )) % 5 = 1 AS held_out
    FROM ({_TOKENIZE_SQL})
),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM folds),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT ifnull(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((ifnull(uses, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
