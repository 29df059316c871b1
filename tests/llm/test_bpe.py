"""Test that the SQL BPE encoder matches tiktoken and that decoding round-trips exactly."""

import unicodedata
from base64 import b64decode
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken

from caderneta.llm import bpe
from caderneta.llm.queries import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_dataframe, get_physical_plan, rows

TEXT_FRAGMENTS = [
    *"aab '  \n\t\r1.=-",
    "'s",
    "'ll",
    "é",
    "日",
    "💈",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2003",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(
    spark, vocabulary, reference_encoder, records: list[tuple]
) -> None:
    encoded = bpe.encode(documents(spark, records), vocabulary, round_trip=True)
    actual = encoded.select("text", "ids", "n_tokens", "decoded").collect()
    assert len(actual) == len(records) and "Exchange" not in get_physical_plan(encoded)
    for text, ids, count, decoded in actual:
        expected = np.array(reference_encoder.encode_ordinary(text or ""), "<u4")
        matches_expected = (ids, count, decoded) == (
            expected.tobytes(),
            len(expected),
            (text or "").encode(),
        )
        assert matches_expected, ascii(text[:80])


def test_round_trips_prose_and_edge_cases(spark, vocabulary, library):
    rng = Random(1)
    texts = [
        generate_text(rng, 30_000, "de"),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(1000)),
    ]
    assert_round_trip(spark, vocabulary, library, [*EDGE_CASE_ROWS, *enumerate(texts)])
    assert_round_trip(spark, vocabulary, library, [(1, None)])
    assert_round_trip(spark, vocabulary, library, [])


def test_round_trips_every_vocabulary_token(spark, vocabulary, library):
    tokens = [token.decode(errors="ignore") for token in library.token_byte_values()]
    assert_round_trip(
        spark, vocabulary, library, [(n, "\n".join(tokens[n::50])) for n in range(50)]
    )


def test_pretokenization_matches_tiktoken_across_unicode_scripts(
    spark, vocabulary, library
):
    code_points = [
        cp for cp in range(0x20000) if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    assert_round_trip(spark, vocabulary, library, list(enumerate(texts)))


def test_round_trips_very_long_words(spark, vocabulary, library):
    rng = Random(2)
    texts = [
        "a" * 100_001,
        "=" * 999,
        " " * 777 + "x",
        "ha" * 333,
        "0" * 1001,
        "".join(rng.choices("ACGT", k=5000)),
    ]
    assert_round_trip(
        spark,
        vocabulary,
        library,
        list(enumerate([*texts, generate_text(rng, 60).replace(" ", "")])),
    )


def test_decodes_stored_token_ids(spark, vocabulary):
    records = [
        (1, np.array([15496, 995], "<u4").tobytes()),
        (2, None),
        (3, np.array([50256], "<u4").tobytes()),
    ]
    result = bpe.decode(
        create_dataframe(spark, "doc_id long, ids binary", records), vocabulary
    )
    assert rows(result, "doc_id", "decoded") == [
        (1, b"Hello world"),
        (2, b""),
        (3, "\ufffd".encode()),
    ]
