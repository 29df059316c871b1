"""Score texts with a smoothed trigram model of the whole corpus, stored as a sharded Elias-Fano trie.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens are
identified by their 64-bit hashes. N-grams are built from symbols, one per distinct token: frequent
tokens use their frequency rank, which is cheaper to shuffle, and all others use their hash.
All n-grams are counted, with no pruning.

The model grows with the corpus and is never collected on a single node. Each context belongs to one
shard. Training and scoring shuffle each trigram window to that shard, and only per-text totals are
shuffled back.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.llm import blocks, ngram_trie
from caderneta.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    sum_by_key,
    sum_by_row,
)
from caderneta.llm.columns import text_or_empty
from caderneta.llm.ngram_trie import Smoothing, Trie, is_rare
from caderneta.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    runs,
    split_text_batches,
)
from caderneta.llm.words import Words
from caderneta.operators.frames import get_shuffle_partitions, union_all
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, releasing_shuffles, scratch_path
from caderneta.storage import Folder

# Additive smoothing pseudocount for every token, including the unknown token.
PRIOR_COUNT = 0.5

# Hash of the end token. Must not collide with a frequency rank.
_END_TOKEN = -1

# Fixed-point unit for log probabilities. Summing integers makes the result independent of row order.
_LOG_UNIT = 2.0**-16

# Number of keys a task aggregates in memory before flushing its partial totals.
_MAX_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SymbolTable:
    """The frequent-token vocabulary broadcast to every task. The last shard range holds all rare tokens."""

    frequent: np.ndarray
    frequent_symbols: np.ndarray
    masses: np.ndarray
    total_mass: float
    first_shards: np.ndarray
    shard_counts: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its symbol: its rank if it is frequent, otherwise its hash."""
        if not len(self.frequent):
            return tokens
        indices = np.minimum(
            np.searchsorted(self.frequent, tokens), len(self.frequent) - 1
        )
        return np.where(
            self.frequent[indices] == tokens, self.frequent_symbols[indices], tokens
        )

    def shards(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's first shard and shard count. Only very frequent symbols span multiple shards."""
        rare_mask = is_rare(symbols, len(self.frequent))
        indices = np.where(rare_mask, len(self.frequent), symbols)
        first_shards = self.first_shards[indices]
        shard_counts = self.shard_counts[indices]
        first_shards[rare_mask] += _hash_to_bucket(
            symbols[rare_mask], self.shard_counts[-1]
        )
        shard_counts[rare_mask] = 1
        return first_shards, shard_counts

    def shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the shard of each symbol pair by hashing ``second`` into the shard range of ``first``."""
        first_shards, shard_counts = self.shards(first)
        return first_shards + _hash_to_bucket(second, shard_counts)


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in a shared ``folder`` as a token count table and one trie file per shard."""

    folder: str
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    symbols: Broadcast

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``train``."""
        root = Folder(spark.sparkContext, folder)
        own_symbols, shard_tokens = map(int, root.read_text("layout").split())
        counts_df = spark.read.schema("token long, count long").parquet(
            f"{folder}/counts"
        )
        # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct count values.
        histogram = (
            counts_df.groupBy("count")
            .agg(F.count("*"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        freqs, num_tokens = (column.to_numpy() for column in histogram.columns)
        rare_mask = np.cumsum(num_tokens) > own_symbols
        train_tokens = int(freqs @ num_tokens)
        distinct_tokens = int(num_tokens.sum())
        frequent_df = counts_df.filter(
            F.col("count") > int(freqs[rare_mask].max(initial=0))
        )
        symbols = spark.sparkContext.broadcast(
            _symbols(frequent_df, train_tokens, distinct_tokens, shard_tokens)
        )
        return cls(
            root.absolute_path(), counts_df, train_tokens, distinct_tokens, symbols
        )


def train(
    documents: DataFrame,
    folder: str | None = None,
    smoothing: Smoothing = Smoothing(),
    own_symbols: int = 1 << 19,
    shard_tokens: int = 1_000_000,
) -> LanguageModel:
    """Train on each row's full ``text`` and write the model to a new shared ``folder`` (a scratch path by default).

    Null texts are treated as empty, and rows are not deduplicated. Up to ``own_symbols`` tokens are
    ranked in a broadcast table, which reduces shuffle size without affecting the counts. The memory needed
    to build a shard grows with ``shard_tokens``. On a large corpus, set it as high as memory allows,
    since fewer shards mean more rows per shuffled block.
    """
    spark = documents.sparkSession
    texts_df = documents.select(text_or_empty())
    folder = folder or scratch_path(spark, "language-model")
    with releasing_shuffles(spark):
        counts_df = map_batches(texts_df, _count_tokens, "token long, count long")
        counts_df.groupBy("token").agg(F.sum("count").alias("count")).write.parquet(
            f"{folder}/counts"
        )
        Folder(spark.sparkContext, folder).create_text(
            "layout", f"{own_symbols} {shard_tokens}"
        )
        model = LanguageModel.open(spark, folder)
        symbols = model.symbols
        bigrams_df, trigrams_df = (
            map_batches(
                texts_df,
                partial(_count_ngrams, symbols=symbols, order=order),
                blocks.SCHEMA,
            )
            for order in (2, 3)
        )
        bigrams_df = map_groups(
            bigrams_df,
            "shard",
            partial(_replicate_bigrams, symbols=symbols),
            blocks.SCHEMA,
        )
        bigrams_df, trigrams_df = bigrams_df.withColumn(
            "is_pair", F.lit(True)
        ), trigrams_df.withColumn("is_pair", F.lit(False))
        shards_df = spark.range(
            int((symbols.value.first_shards + symbols.value.shard_counts).max())
        ).toDF("shard")
        build_fn = partial(
            _build_shard, symbols=symbols, smoothing=smoothing, folder=model.folder
        )
        stats_df = map_groups(
            union_all(bigrams_df, trigrams_df, shards_df),
            "shard",
            build_fn,
            "shard long, ngrams long, bytes long",
        )
        stats_df.write.parquet(f"{folder}/shards")
    return model


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (log10 probability of the full ``text``) per row.

    ``base_score`` is the unigram log10 probability with add-0.5 smoothing. A null or empty text is scored
    as just the end token. Rows with null or duplicate ids are each scored on their own text. A model trained
    on an empty corpus has only the unknown token, so all its scores are 0. Other columns are ignored.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    texts_df = texts_df.withColumn("key", F.xxhash64("doc_id", "text"))
    with releasing_shuffles(documents.sparkSession):
        schema = "doc_id long, key long, n_tokens long, frequent_log double, rare array<long>"
        unigram_stats_df = materialize(
            map_batches(
                texts_df, partial(_summarize_unigrams, symbols=model.symbols), schema
            )
        )
        # Use per-token means, which are unaffected when duplicate rows share a key.
        rare_df = lookup_join(
            unigram_stats_df.select("key", F.explode("rare").alias("token")),
            model.counts,
            ["token"],
        )
        rare_df = rare_df.groupBy("key").agg(
            F.avg(F.log10(F.zeroifnull("count") + PRIOR_COUNT)).alias("rare_log"),
            F.avg(F.col("count").isNull().cast("int")).alias("unknown"),
        )
        unigram_stats_df = materialize(
            unigram_stats_df.withColumn("rare", F.size("rare")).join(
                rare_df, "key", "left"
            )
        )
        context_scores_df = materialize(_compute_mean_context_scores(texts_df, model))
    num_tokens = F.col("n_tokens")
    log_count_sum = F.col("frequent_log") + F.zeroifnull(
        F.col("rare") * F.col("rare_log")
    )
    base_score = log_count_sum - num_tokens * log10(model.symbols.value.total_mass)
    return unigram_stats_df.join(context_scores_df, "key").select(
        "doc_id",
        num_tokens,
        (
            num_tokens
            - F.zeroifnull(F.round(F.col("rare") * F.col("unknown")).cast("long"))
        ).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + num_tokens * F.col("window_log")).alias("score"),
    )


def _symbols(
    frequent_df: DataFrame, train_tokens: int, distinct_tokens: int, shard_tokens: int
) -> SymbolTable:
    ranked = frequent_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    freqs = ranked["count"].to_numpy()
    order = np.argsort(ranked["token"].to_numpy())
    first_shards = np.append(
        sizes_to_offsets(freqs)[:-1] // shard_tokens,
        np.ceil(freqs.sum() / shard_tokens),
    )
    shard_counts = np.append(
        np.rint(freqs / shard_tokens),
        np.ceil((train_tokens - freqs.sum()) / shard_tokens),
    )
    return SymbolTable(
        ranked["token"].to_numpy()[order],
        order.astype(np.int32),
        freqs + PRIOR_COUNT,
        train_tokens + PRIOR_COUNT * (distinct_tokens + 1),
        first_shards.astype(np.int32),
        np.maximum(shard_counts, 1).astype(np.int32),
    )


def _hash_to_bucket(symbols: np.ndarray, num_buckets: np.ndarray) -> np.ndarray:
    return (mix64(symbols) >> 33).view(np.int64) % num_buckets


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, the texts encoded as indices into them, and the text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return (
        np.append(words.hashes().view(np.int64), _END_TOKEN),
        codes,
        sizes_to_offsets(words.sizes + 1),
    )


def _build_trigram_windows(
    texts: pa.Array, symbols: SymbolTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(prev1, prev2, target)`` symbol columns and the text offsets. Texts are left-padded with end tokens."""
    tokens, codes, offsets = _tokenize(texts)
    target = symbols.of(tokens)[codes]
    prev1 = np.roll(target, 1)
    prev2 = np.roll(target, 2)
    prev2[offsets[:-1]] = target[-1]
    return np.stack([prev1, prev2, target]), offsets


def _count_tokens(batches: Batches) -> Batches:
    tokenized = (_tokenize(batch["text"]) for batch in split_text_batches(batches))
    counts = (np.stack([tokens, np.bincount(codes)]) for tokens, codes, _ in tokenized)
    return (
        pa.record_batch(list(totals), ["token", "count"])
        for totals in blocks.sum_chunks_by_key(counts, _MAX_KEYS_PER_TASK)
    )


def _count_ngrams(batches: Batches, symbols: Broadcast, order: int) -> Batches:
    for batch in split_text_batches(batches):
        (prev1, prev2, target), _ = _build_trigram_windows(batch["text"], symbols.value)
        ngrams = (prev1, prev2, target) if order == 3 else (target, prev1)
        ngram_counts = sum_by_row(np.stack([*ngrams, np.ones_like(prev1)]), order)
        yield blocks.encode_by_shard(
            symbols.value.shard(*ngram_counts[:2]), *ngram_counts
        )


def _replicate_bigrams(_: int, batches: Batches, symbols: Broadcast) -> Batches:
    """Aggregate bigram counts and replicate them to every shard of their first token, for trigram backoff.

    All bigrams ending in the same rare token are in one group, so their counts sum to its unigram count,
    which is attached to each of them.
    """
    for target, prev1, counts in blocks.sum_chunks_by_key(
        blocks.read(batches), width=2
    ):
        starts = run_starts(target)
        unigram_counts = np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(counts))
        )
        unigram_counts *= is_rare(target, len(symbols.value.frequent))
        first_shards, replicas = symbols.value.shards(prev1)
        yield blocks.encode_by_shard(
            concat_ranges(first_shards, replicas),
            *(
                np.repeat(col, replicas)
                for col in (prev1, target, counts, unigram_counts)
            ),
        )


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/trie/{shard // 1000}/{shard}.arrow"


def _build_shard(
    shard: int, batches: Batches, symbols: Broadcast, smoothing: Smoothing, folder: str
) -> Batches:
    bigram_batches = []

    def iter_trigram_batches() -> Batches:
        for batch in batches:
            bigram_batches.append(batch.filter(batch["is_pair"]))
            yield batch.filter(pc.invert(batch["is_pair"]))

    empty = np.zeros((4, 0), np.int64)
    total_mass = symbols.value.total_mass
    trigrams = next(
        blocks.sum_chunks_by_key(blocks.read(iter_trigram_batches()), width=3), empty
    )
    *bigrams, unigram_counts = sum_by_row(
        np.hstack([empty, *blocks.read(bigram_batches)]), 2
    )
    levels = ngram_trie.build(
        (*bigrams, (unigram_counts + PRIOR_COUNT) / total_mass),
        trigrams,
        symbols.value.masses / total_mass,
        smoothing,
    )
    ngram_trie.save(levels, _shard_file(folder, shard))
    yield pa.record_batch(
        {
            "shard": [shard],
            "ngrams": [len(unigram_counts) + trigrams.shape[1]],
            "bytes": [levels.nbytes],
        }
    )


def _summarize_unigrams(batches: Batches, symbols: Broadcast) -> Batches:
    """For each text, sum the log counts of its frequent tokens and list its rare tokens."""
    log_counts = np.append(np.log10(symbols.value.masses), 0)
    for batch in split_text_batches(batches):
        tokens, codes, offsets = _tokenize(batch["text"])
        token_symbols = symbols.value.of(tokens)[codes]
        rare_mask = is_rare(token_symbols, len(symbols.value.frequent))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_tokens": np.diff(offsets),
                "frequent_log": np.add.reduceat(
                    log_counts[np.where(rare_mask, -1, token_symbols)], offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(rare_mask)[offsets], tokens[codes[rare_mask]]
                ),
            }
        )


def _compute_mean_context_scores(
    texts_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Compute the mean per-token log probability gain over the unigram model for each ``key``."""
    lookups_df = map_batches(
        texts_df, partial(_emit_lookups, symbols=model.symbols), blocks.SCHEMA
    )
    # Any task can memory-map any shard, so Spark is free to split the skewed partition of a hot shard.
    rebalanced_df = lookups_df.hint(
        "rebalance", get_shuffle_partitions(texts_df), F.col("shard")
    ).sortWithinPartitions("shard")
    score_fn = partial(
        _score_lookups,
        symbols=model.symbols,
        folder=model.folder,
        buckets=4 * get_shuffle_partitions(texts_df),
    )
    return map_groups(
        map_batches(rebalanced_df, score_fn, blocks.SCHEMA),
        "shard",
        _average_scores,
        "key long, window_log double",
    )


def _emit_lookups(batches: Batches, symbols: Broadcast) -> Batches:
    for batch in split_text_batches(batches):
        windows, offsets = _build_trigram_windows(batch["text"], symbols.value)
        doc_keys = np.repeat(batch["key"].to_numpy(), np.diff(offsets))
        yield blocks.encode_by_shard(
            symbols.value.shard(*windows[:2]), *windows, doc_keys
        )


def _score_lookups(
    batches: Batches, symbols: Broadcast, folder: str, buckets: int
) -> Batches:
    unigram_probs = symbols.value.masses / symbols.value.total_mass

    def iter_partial_sums() -> Iterator[np.ndarray]:
        for shard, lookup_batches in runs(batches, "shard"):
            trie = Trie(_shard_file(folder, shard), unigram_probs)
            for lookups in blocks.coalesce_chunks(blocks.read(lookup_batches), 100_000):
                scaled_gains = np.rint(trie.log_gains(lookups[:3]) / _LOG_UNIT).astype(
                    np.int64
                )
                doc_keys = lookups[3]
                yield np.stack(
                    sum_by_key(doc_keys, scaled_gains, np.ones_like(doc_keys))
                )

    return (
        blocks.encode_by_shard(totals[0] % buckets, *totals)
        for totals in blocks.sum_chunks_by_key(iter_partial_sums(), _MAX_KEYS_PER_TASK)
    )


def _average_scores(_: int, batches: Batches) -> Batches:
    for doc_keys, scaled_gains, num_tokens in blocks.sum_chunks_by_key(
        blocks.read(batches)
    ):
        yield pa.record_batch(
            {"key": doc_keys, "window_log": _LOG_UNIT * scaled_gains / num_tokens}
        )
