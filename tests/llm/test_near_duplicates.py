"""Test near-duplicate components against brute-force shingle comparison, and check HyperMinHash accuracy."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from caderneta.llm import hyperminhash, near_duplicates
from caderneta.llm.linking import find_spanning_links
from caderneta.llm.near_duplicates import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    find_connected_components,
    reference_tokenize,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, rows


def find_duplicates_brute_force(
    records: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = reference_tokenize(text)
        width = similarity.words
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }

    shingles_by_id = {
        doc_id: extract_shingles(text) for doc_id, text in records if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, left_shingles), (right_id, right_shingles) in combinations(
            shingles_by_id.items(), 2
        )
        if left_shingles
        and 100 * len(left_shingles & right_shingles)
        >= similarity.percent * len(left_shingles | right_shingles)
    ]
    component_ids = find_connected_components(shingles_by_id, edges)
    return [
        (
            n,
            len(extract_shingles(text)),
            component_ids.get(n),
            component_ids.get(n) == n,
        )
        for n, text in records
    ]


def build_corpus() -> list[tuple]:
    """Build a corpus of variously edited copies, a chain of edits, a shared passage, and near-threshold pairs."""
    rng = Random(1)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 150)]
    long_text = generate_text(rng, 30_000)
    texts = [
        replace_words(rng, base_text, generate_text(rng, n % 9).split())
        for n in range(90)
    ]
    for _ in range(25):
        edit_chain.append(replace_words(rng, edit_chain[-1], ["new", "word"]))
    texts += [
        *edit_chain,
        *(f"{passage} {generate_text(rng, 6 + n)}" for n in range(25)),
    ]
    texts += [long_text, long_text + " end", "A b", "a\tB", "É", "é"]
    numbers = [str(number) for number in range(400)]
    texts += [
        " ".join(numbers[start:end])
        for start, end in ((0, 102), (0, 87), (200, 302), (200, 286))
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 85, 8, 1500)],
    ids=["whole", "in blocks"],
)
def test_components_match_brute_force(spark, similarity):
    result = near_duplicates.find_duplicate_components(
        documents(spark, build_corpus()), similarity
    )
    assert_same_rows(
        rows(result), find_duplicates_brute_force(build_corpus(), similarity)
    )


def test_deduplicate_handles_empty_input(spark):
    deduplicated = near_duplicates.deduplicate(documents(spark, []))
    assert (
        deduplicated.columns == documents(spark, []).columns and deduplicated.isEmpty()
    )


def test_large_cluster_needs_one_edge_per_duplicate_and_is_split_into_tiles(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def build_nonzero_node_matcher(table):
        assert np.unique(table["tile"], return_counts=True)[1].max() < 200
        rows_processed.add(len(table))
        nodes = table["node"].to_numpy()
        return lambda row, candidates: (nodes[candidates] > 0) & (nodes[row] > 0)

    members = spark.range(5000).selectExpr("0L AS group", "id AS node", "50L AS blocks")
    edges = rows(
        find_spanning_links(members, build_nonzero_node_matcher), "node", "other"
    )
    assert find_connected_components(range(5000), edges) == {
        node: min(node, 1) for node in range(5000)
    }
    assert len(edges) == 4998 and rows_processed.value < 4 * 5000


@pytest.mark.parametrize("size", [20, 500, 20_000])
def test_jaccard_estimate_is_unbiased_and_similar_sets_share_an_lsh_band(size):
    rng = np.random.default_rng(size)
    width = hyperminhash.band_width(0.8)
    estimates = []
    for _ in range(100):
        union = rng.integers(0, 2**64, size, np.uint64)
        left_sketch = hyperminhash.build_sketch(union[size // 10 :])
        right_sketch = hyperminhash.build_sketch(union[: -size // 10])
        estimates += hyperminhash.estimate_jaccard(
            left_sketch, size, right_sketch[None], np.array([size])
        ).tolist()
        assert (
            (left_sketch == right_sketch)[: 256 // width * width]
            .reshape(-1, width)
            .all(axis=1)
            .any()
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01) and min(
        estimates
    ) > hyperminhash.estimate_lower_bound(0.8)


def test_jaccard_estimate_corrects_for_random_collisions():
    rng = np.random.default_rng(1)
    sketches = np.array(
        [
            hyperminhash.build_sketch(rng.integers(0, 2**64, 300, np.uint64))
            for _ in range(400)
        ]
    )
    estimates = [
        hyperminhash.estimate_jaccard(sketches[n], 300, sketches[:n], np.full(n, 300))
        for n in range(1, 400)
    ]
    assert abs(np.concatenate(estimates).mean()) < 0.1 * 0.17 / 1024
