"""Test document chunking against the reference tokenizer, and bin packing against an exhaustive search."""

from collections import defaultdict
from functools import cache
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from caderneta.llm import bins, packing
from caderneta.llm.queries import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe, rows


def find_min_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def search(index: int, loads: tuple[int, ...]) -> int:
        if index == len(sizes):
            return len(loads)
        options = [
            (*loads[:n], load + sizes[index], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            search(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


@settings(max_examples=600, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.integers(7, 20) | strategies.integers(1, 40), max_size=9
    )
)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining_sizes = bins.reduce_instance(sizes, 40)
    assert len(fixed_bins) + find_min_bin_count(
        remaining_sizes, 40
    ) == find_min_bin_count(sizes, 40)
    packed = bins.pack_sizes(sizes, 40)
    assert sorted(size for items in packed for size in items) == sorted(sizes)
    assert all(sum(items) <= 40 for items in packed)


def test_reduction_finds_singles_pairs_and_triples():
    assert bins.reduce_instance([99, 70, 30, 40, 29, 28], 100) == (
        [[99], [70, 30], [40, 29, 28]],
        [],
    )


def test_best_fit_selects_the_fullest_bin():
    assert bins.best_fit([7, 4, 4, 2], 10) == [[7], [4, 4, 2]]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    expected = []
    records = [
        *EDGE_CASE_ROWS,
        (1, generate_text(Random(1), 20_000)),
        (2, "a " * 4095),
        (3, "It's <|endoftext|>  \u0301 42\n"),
    ]
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    assert_same_rows(
        rows(
            packing.tokenize_and_split(
                documents(spark, records), tokenizer_file(vocabulary), 1
            )
        ),
        expected,
    )


def test_sequences_are_contiguous_and_nearly_full(spark):
    rng = Random(2)
    records = [(n, 0, min(100, ceil(rng.expovariate(0.03)))) for n in range(3000)] + [
        (None, 0, 7)
    ] * 50
    records.append((1, None, None))
    chunks = add_conflicting_columns(
        create_dataframe(spark, "doc_id long, piece int, length long", records)
    )
    chunks = chunks.selectExpr("*", "'old' AS offset")
    packed = packing.pack(chunks, 100, pieces_per_instance=800)
    sequence_lengths = defaultdict(int)
    actual = rows(
        packed, "sequence_id", "offset", "doc_id", "piece", "length", "instance"
    )
    for sequence_id, offset, _, _, length, passthrough in actual:
        assert (offset, passthrough) == (sequence_lengths[sequence_id], "clash")
        sequence_lengths[sequence_id] += length or 0
    assert_same_rows([row[2:5] for row in actual], records)
    assert (
        max(sequence_lengths.values()) == 100
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 100 + 4
    )


def test_assembles_packed_chunks_into_training_sequences(spark):
    def build_sequences(records: list[tuple]) -> list[tuple]:
        chunks = packing.tokenize_and_split(
            documents(spark, records), tokenizer_file("word_bpe_49k.json"), 1, length=4
        )
        sequences = rows(
            packing.assemble_sequences(packing.pack(chunks, 4)), "ids", "offsets"
        )
        return [
            (np.frombuffer(ids, "<u4").tolist(), offsets) for ids, offsets in sequences
        ]

    assert build_sequences([(1, "a b"), (2, None)]) == [([320, 321, 1, 1], [0, 3])]
    assert build_sequences([]) == []
