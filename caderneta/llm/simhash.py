"""SimHash fingerprinting (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007).

Implemented entirely with built-in Spark functions.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.columns import number_array
from caderneta.operators.frames import select_with_barrier, union_all
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize

BITS = 64

# A term's weight is its length times its frequency, since longer words tend to be rarer. Both
# factors are capped so that a language's common words do not dominate the fingerprint.
MAX_LENGTH = 15
MAX_USES = 2


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and a 64-bit ``fingerprint`` computed solely from each row's full ``text``.

    Text is lowercased and split into terms on ASCII whitespace. Each term adds its weight to the bits
    set in its hash and subtracts it from the rest; a fingerprint bit is set if its sum is positive, so
    ties give 0. Null or blank text has fingerprint 0. Rows are deduplicated on keys and text,
    including null keys. Other columns are ignored. Weights are aggregated map-side, so only one row
    per document is shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    terms = F.transform(F.split(F.lower(text), r"\s+"), _encode_term)
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    key_columns = (F.col(key).alias(name) for key, name in zip(keys, key_aliases))
    terms_df = select_with_barrier(
        documents,
        *key_columns,
        F.xxhash64(text).alias("text"),
        F.sort_array(terms).alias("terms"),
    )
    capped_terms = F.filter(
        "terms", lambda term, index: ~term.eqNullSafe(F.get("terms", index - MAX_USES))
    )
    weights_df = terms_df.select(
        *key_aliases, "text", F.explode(capped_terms).alias("term")
    ).select(
        *key_aliases,
        "text",
        F.xxhash64("term").alias("hash"),
        F.col("term").bitwiseAND(MAX_LENGTH).alias("weight"),
    )
    bit_sums_df = weights_df.groupBy(*key_aliases, "text").agg(
        *(
            F.expr(
                f"sum(weight * (2 * (shiftright(hash, {bit}) & 1) - 1)) AS bit_{bit}"
            )
            for bit in range(BITS)
        )
    )
    fingerprint = F.expr(
        " | ".join(
            f"shiftleft(CAST(bit_{bit} > 0 AS BIGINT), {bit})" for bit in range(BITS)
        )
    )
    return bit_sums_df.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def _encode_term(word: Column) -> Column:
    """Encode a word as its hash with its capped length in the low bits. Sorting makes repeats adjacent."""
    return F.shiftleft(F.xxhash64(word), MAX_LENGTH.bit_length()) + F.least(
        F.length(word), F.lit(MAX_LENGTH)
    )


def distance(fingerprint: Column, other: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(fingerprint.bitwiseXOR(other))


def hamming_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(fingerprint, other) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_neighbours(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 5, chunk_size: int = 512
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``near``, an array of other fingerprints within ``radius`` bits.

    A fingerprint may have several rows; each neighbour appears in exactly one. Null fingerprints
    and those without neighbours are omitted.

    When split into ``num_blocks`` blocks, neighbours match in at least ``num_blocks - radius`` of them.
    Each combination of that many blocks is the key of one permutation table, and only fingerprints in
    the same bucket are compared. More blocks give more tables and longer keys. To handle skew, large
    buckets are split into chunks of about ``chunk_size``, and each pair of chunks is a unit of work.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            "the number of blocks must exceed the radius and be at most 64"
        )
    masks = number_array(_table_masks(radius, num_blocks), "long")
    fingerprint = F.col("fingerprint")
    entries_df = materialize(fingerprints.select(fingerprint).dropna().distinct())
    entries_df = entries_df.select(
        fingerprint, F.posexplode(masks).alias("table", "mask")
    )
    entries_df = entries_df.select(
        fingerprint, "table", fingerprint.bitwiseAND(F.col("mask")).alias("key")
    )
    bucket_sizes_df = entries_df.groupBy("table", "key").count().filter("count > 1")
    buckets_df = materialize(
        bucket_sizes_df.select(
            "table", "key", F.ceil(F.col("count") / chunk_size).alias("pieces")
        )
    )
    chunks_df = materialize(
        lookup_join(entries_df, buckets_df, ["table", "key"], "inner")
        .groupBy(
            "table",
            "key",
            "pieces",
            F.pmod(F.xxhash64(fingerprint), F.col("pieces")).alias("piece"),
        )
        .agg(F.collect_list(fingerprint).alias("members"))
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    left_df = chunks_df.select(
        "table", "key", "piece", chunk_ids.alias("other_piece"), "members"
    )
    right_df = left_df.toDF("table", "key", "other_piece", "piece", "others")
    chunk_pairs_df = left_df.join(right_df, ["table", "key", "piece", "other_piece"])

    def is_new_neighbour(other: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(other)
        earlier_masks = F.slice(masks, 1, F.col("table"))
        is_first_match = F.forall(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0
        )
        return F.bit_count(diff_bits).between(1, radius) & is_first_match

    candidates_df = chunk_pairs_df.select(
        "table", "others", F.explode("members").alias("fingerprint")
    )
    return select_with_barrier(
        candidates_df, fingerprint, F.filter("others", is_new_neighbour).alias("near")
    ).filter(F.size("near") > 0)


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 5
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` once: ``fingerprint``, ``other``, ``distance``."""
    fingerprint = F.col("fingerprint")
    other = F.col("other")
    pairs_df = find_neighbours(fingerprints, radius, num_blocks).select(
        fingerprint, F.explode("near").alias("other")
    )
    return pairs_df.filter(fingerprint < other).withColumn(
        "distance", distance(fingerprint, other)
    )


def with_links(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 5
) -> DataFrame:
    """Add ``class_id`` (minimum ``doc_id`` per fingerprint) and ``n_links`` (number of other classes within ``radius``).

    Existing columns with those names are replaced. Both are null for a null fingerprint.
    """
    df = fingerprints.drop("class_id", "n_links")
    link_counts_df = find_neighbours(df, radius, num_blocks).select(
        "fingerprint", F.size("near").alias("links")
    )
    classes_df = (
        union_all(df.select("fingerprint", "doc_id"), link_counts_df)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.zeroifnull(F.sum("links")).alias("n_links"),
        )
    )
    return lookup_join(df, materialize(classes_df), ["fingerprint"])


def _table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed integer.

    Masking gives the same buckets as permuting the key bits to the front.
    """
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations(
            [(1 << end) - (1 << start) for start, end in pairwise(bounds)],
            num_blocks - radius,
        ),
    )
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]
