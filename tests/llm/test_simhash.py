"""Test SimHash fingerprints against a pure-Python reference, and neighbour search against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from caderneta.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe, get_physical_plan, rows

SPARK_SEED = 42


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def voted(text: str | None) -> int:
    bit_weights = [0] * 64
    for word, frequency in Counter((text or "").lower().encode().split()).items():
        length = min(len(word.decode()), simhash.MAX_LENGTH)
        term = (xxh64_intdigest(word, SPARK_SEED) * 16 + length) % 2**64
        term_hash = xxh64_intdigest(term.to_bytes(8, "little"), SPARK_SEED)
        for bit in range(64):
            bit_weights[bit] += (
                length
                * min(frequency, simhash.MAX_USES)
                * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference(spark):
    rng = Random(1)
    records = [
        *EDGE_CASE_ROWS,
        (1, "ab cd"),
        (1, "same id"),
        (2, generate_text(rng, 50_000)),
        (3, "Word " * 9 + "x" * 9999),
    ]
    result = simhash.compute_fingerprints(documents(spark, records))
    assert_same_rows(
        rows(result), [(doc_id, voted(text)) for doc_id, text in set(records)]
    )
    assert "Python" not in get_physical_plan(result)


def test_hamming_distance_is_small_for_minor_edits_and_large_for_unrelated_texts():
    rng = Random(2)
    texts = [generate_text(rng, 500) for _ in range(20)]
    assert (
        sum(
            distance(voted(text), voted(replace_words(rng, text, ["other"])))
            for text in texts
        )
        <= 2 * 20
    )
    assert (
        min(distance(left, right) for left, right in combinations(map(voted, texts), 2))
        > 12
    )


@pytest.mark.parametrize("radius, blocks", [(3, 5), (5, 7)])
def test_neighbours_match_brute_force(shuffling_spark, radius, blocks):
    rng = Random(radius)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(240)
    ]
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    df = create_dataframe(
        shuffling_spark, "fingerprint long", zip([*fingerprints, None])
    )
    actual = [
        (fingerprint, neighbour)
        for fingerprint, neighbours in rows(
            simhash.find_neighbours(df, radius, blocks, 6)
        )
        for neighbour in neighbours
    ]
    assert_same_rows(
        actual,
        [
            (a, b)
            for a in set(fingerprints)
            for b in set(fingerprints)
            if 0 < distance(a, b) <= radius
        ],
    )


def test_computes_class_ids_link_counts_and_near_pairs(spark):
    records = [(1, 0), (2, 0), (3, 7), (4, 15), (5, -1), (6, None)]
    df = add_conflicting_columns(
        create_dataframe(spark, "doc_id long, fingerprint long", records)
    )
    assert rows(simhash.with_links(df), "doc_id", "class_id", "n_links") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 2),
        (4, 4, 1),
        (5, 5, 0),
        (6, None, None),
    ]
    assert rows(simhash.find_near_pairs(df)) == [(0, 7, 3), (7, 15, 1)]
    assert simhash.with_links(
        simhash.compute_fingerprints(documents(spark, []))
    ).isEmpty()
