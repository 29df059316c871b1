"""End-to-end pipeline tests on a corpus seeded with known cases. The credential and insults are synthetic."""

from random import Random
from unittest.mock import patch

from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm.corpus import (
    INSULTS,
    generate_text,
    replace_words,
    add_conflicting_columns,
)
from tests.support import create_dataframe, rows


def run_pipeline(
    spark, folder, texts: list[tuple], labels: list[tuple]
) -> tuple[list[list[tuple]], DataFrame]:
    """Run the pipeline and return each stage's input rows along with the final output."""
    records = [
        (n, text, "en" if text and text.isascii() else None, None, len(text or ""))
        for n, text in texts
    ]
    source_df = add_conflicting_columns(
        create_dataframe(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            records,
        )
    )
    source_df.coalesce(2).write.parquet(str(folder / "documents.parquet"))
    create_dataframe(spark, "doc_id long, toxic int", labels).coalesce(1).write.parquet(
        str(folder / "labels.parquet")
    )
    inputs = []

    def capture_input(stage):
        def run(session, docs, data_dir):
            assert docs.dtypes == source_df.dtypes
            inputs.append(rows(docs, "doc_id", "text", "n_chars", "score"))
            return stage(session, docs, data_dir)

        return run

    with patch.object(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    ):
        return inputs, corpus_pipeline.run(spark, str(folder))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    texts = [
        (
            n,
            replace_words(
                rng, generate_text(rng, 150), rng.choices(INSULTS, k=3 * (n >= 100))
            ),
        )
        for n in range(140)
    ]
    secret_template = generate_text(rng, 30) + " password={}"
    texts += [
        (200, None),
        (201, ""),
        (202, "1 2 3"),
        (203, "это совсем другой язык"),
        texts[0],
    ]
    texts += [
        (210, texts[1][1]),
        (211, texts[2][1] + " the"),
        (220, secret_template.format("4be81f0c92d7a3e65b")),
    ]
    texts += [(230, generate_text(rng, 5000)), (None, generate_text(rng, 20))]
    inputs, packed = run_pipeline(
        spark, tmp_path, texts, [(n, int(n >= 100)) for n in range(135)]
    )

    ids = [{row[0] for row in stage_input} for stage_input in inputs]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [{200, 201, 202, 203}, set(range(100, 140)), {210, 211}, set()]
    masked = secret_template.format("[SECRET]")
    assert set(inputs[4]) - set(inputs[0]) == {
        (220, masked, len(masked), "clash")
    } and len(inputs[4]) == len(ids[4])
    assert rows(packed.filter("piece = 0"), "doc_id") == [row[:1] for row in inputs[4]]
    assert set(rows(packed.filter("piece > 0"), "doc_id")) == {(230,)}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], [])[1].isEmpty()
