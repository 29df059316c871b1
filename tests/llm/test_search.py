"""Test top-k vector search against brute-force pairwise scoring."""

from math import floor, isfinite
from random import Random

import pytest

from caderneta.llm import search
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_dataframe, rows


def build_quantised_vectors(spark, records):
    return search.quantise(
        add_conflicting_columns(
            create_dataframe(spark, "vec_id long, embedding array<float>", records)
        )
    )


@pytest.mark.parametrize("block_rows", [17, 8192])
def test_top_k_matches_brute_force(spark, block_rows):
    rng = Random(1)
    records = [
        (n, rng.choices([0, 0, -0.5, 0.25, 1 / 1024, -1 / 1024], k=rng.randint(0, 5)))
        for n in range(120)
    ]
    records += [
        (200, None),
        (205, [None, 1.0]),
        (210, [float("nan")]),
        (215, [-float("inf")]),
    ]
    records += [records[5], (None, [9.0])]
    valid_vectors = [
        (n, [floor(256 * x) for x in vector])
        for n, vector in records
        if n is not None
        and vector is not None
        and all(x is not None and isfinite(x) for x in vector)
    ]
    expected = []
    for query_id, query in dict(valid_vectors).items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in valid_vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranked[:5], 1)
            if query_id % 5 == 0
        ]
    vectors = build_quantised_vectors(spark, records)
    assert_same_rows(
        rows(search.top_k(vectors.filter("vec_id % 5 = 0"), vectors, 5, block_rows)),
        expected,
    )


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors = build_quantised_vectors(spark, [(1, [1.0]), (2, [-1.0])])
    assert rows(search.top_k(vectors, vectors, 5)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert (
        rows(search.top_k(vectors, vectors.limit(0), 5))
        == rows(search.top_k(vectors.limit(0), vectors, 5))
        == []
    )


def test_raises_when_scores_may_overflow(spark):
    vectors = build_quantised_vectors(spark, [(1, [1e12]), (2, [1e12])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        rows(search.top_k(vectors, vectors, 1))
