"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.llm import (
    bpe,
    language,
    language_model,
    near_duplicates,
    packing,
    search,
    secret_scan,
    toxicity,
    urls,
)
from caderneta.llm.starter_findings import starter_forest

# Crawl filter rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)

END_OF_DOCUMENT = 1

FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(fold: int = 0) -> Column:
    """Flag documents in the 20% evaluation fold, which must be excluded from training. False for null IDs."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token IDs."""
    pieces = packing.tokenize_and_split(
        documents, tokenizer_file("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible to minimise padding during training."""
    return packing_plan(read(spark, data_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions with a model fitted on the training split."""
    documents = read(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.train(documents.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "languages")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th vector, as ground truth for evaluating approximate indexes."""
    vectors = search.quantise(read(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each crawled page."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("host", "path", "verdict")
    )
    return urls.apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(
        read(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% three-word shingle similarity and select one document to keep per cluster."""
    similarity = near_duplicates.SimilarityConfig(words=3, percent=85)
    return near_duplicates.find_duplicate_components(
        read(spark, data_dir, "documents"), similarity
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected credential spans and redacted text of each document."""
    scanned = secret_scan.scan(
        read(spark, data_dir, "documents"), starter_forest(spark)
    )
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in the training split."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train_on_documents(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to contain an insult, including obfuscated ones."""
    scored = toxicity.score(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihood under a trigram model of the corpus; junk and foreign text score low per token."""
    documents = read(spark, data_dir, "documents")
    model = language_model.train(documents.filter(~held_out(1)))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = language_model.score(documents, model)
    return scored.select(
        "doc_id",
        held_out(1),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
