"""Training data pipeline: language and toxicity filtering, near-deduplication, secret redaction, sequence packing.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema.
Stages handle nulls, empty texts, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.llm import language, near_duplicates, queries, secret_scan, toxicity
from caderneta.llm.starter_findings import starter_forest
from caderneta.operators.lineage import releasing_shuffles, scratch_path, scratch_scope

# Minimum fraction of a document's words that must be in languages the model was trained on.
MIN_KNOWN_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly in languages absent from the training labels."""
    profiles = language.train(
        queries.read(spark, sf_dir, "documents").filter(~queries.held_out())
    )
    known_languages = F.filter(
        "languages", lambda x: x["lang"] != language.UNDETERMINED
    )
    known_share = F.aggregate(
        known_languages, F.lit(0.0), lambda acc, x: acc + x["share"]
    )
    return _restore_columns(
        language.identify_languages(_stash_columns(docs), profiles).filter(
            known_share >= MIN_KNOWN_SHARE
        ),
        docs,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic sentence. Null and empty texts are retained."""
    scored = toxicity.score(_stash_columns(docs), queries.toxicity_model(spark, sf_dir))
    return _restore_columns(scored.filter("predicted = 0"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ID per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_duplicates.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    scanned = secret_scan.scan(
        _stash_columns(docs, "source", "n_chars"), starter_forest(spark)
    )
    length = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    return _restore_columns(scanned, docs, text=F.col("redacted"), n_chars=length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the packed 4,096-token sequences."""
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _stash_columns(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs plus all columns under positional aliases, so its output cannot overwrite them."""
    aliased_columns = (
        docs[index].alias(f"column_{index}") for index in range(len(docs.columns))
    )
    return docs.select("text", *input_columns, *aliased_columns)


def _restore_columns(
    result: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Select the stashed columns under their original names, applying any overrides."""
    columns = (
        overrides.get(name, F.col(f"column_{index}"))
        for index, name in enumerate(docs.columns)
    )
    return result.select(*columns).toDF(*docs.columns)
