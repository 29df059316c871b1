"""Test corpus queries on the sample tables, against reference SQL or by accuracy on held-out documents."""

import duckdb
import pytest
from pyspark.sql import functions as F

from caderneta.llm import queries, statements
from tests.support import assert_same_rows, rows

QUERY_SQL_PAIRS = [
    (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    (queries.url_verdicts, statements.URL_VERDICTS_SQL),
    (queries.duplicate_components, statements.DUPLICATE_COMPONENTS_SQL),
    (queries.language_model_scores, statements.TOKEN_COUNT_SCORES_SQL),
]


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(statement)
    assert_same_rows(
        rows(query(spark, sample_dir), *expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize(
    "query, table, is_right, least",
    [
        (queries.document_languages, "documents", "lang = lang_pred", 0.98),
        (queries.toxicity_scores, "labels", "toxic = predicted", 0.92),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, table, is_right, least
):
    held_out = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(queries.read(spark, sample_dir, table), "doc_id")
    )
    assert held_out.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= least
