"""Near-duplicate detection by the Jaccard similarity of word shingles, using HyperMinHash.

1. Build a 512-byte sketch of each text and collapse documents with identical shingle sets into one.
2. Group sketches that share a band of registers into a locality-sensitive hashing (LSH) bucket.
3. Within each bucket, use the collision-corrected estimate to link candidates that could meet the threshold.
4. Join only the resulting candidate clusters back to their texts, and recompute every link from the
   exact similarity of the full shingle sets.

Shingles are compared by their 64-bit hashes. The false negative rate is below 1 in 100,000 for a
pair exactly at the threshold, and far lower for more similar pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from caderneta.llm import hyperminhash
from caderneta.llm.arrays import (
    distinct,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from caderneta.llm.columns import text_or_empty
from caderneta.llm.linking import find_spanning_links
from caderneta.llm.tasks import Batches, map_batches, split_text_batches
from caderneta.llm.words import Words
from caderneta.operators.graphs import connected_components
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, releasing_shuffles


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``words`` is the shingle length and ``percent`` is the minimum Jaccard similarity.

    The block sizes limit memory use per task and do not affect the result.
    """

    words: int = 5
    percent: int = 80
    sketches_per_block: int = 4096
    shingles_per_block: int = 1_000_000


def find_duplicate_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept`` per row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle length is
    a single shingle. Texts that are null or have no words are never linked, nor are rows with a null
    id, whose component is null; both are kept. Rows that share an id are treated as one document with
    the union of their links. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    with releasing_shuffles(documents.sparkSession):
        sketches_df = materialize(
            map_batches(
                texts_df, partial(_sketch_batches, width=similarity.words), schema
            )
        )
        unique_sets_df = materialize(
            sketches_df.dropna()
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        candidate_links_df = find_spanning_links(
            _bucket_members(unique_sets_df, similarity),
            partial(_make_sketch_predicate, similarity=similarity),
        )
        clusters_df = materialize(
            connected_components(candidate_links_df.select("node", "other").distinct())
        )
        members_df = _cluster_members(clusters_df, unique_sets_df, texts_df, similarity)
        links_df = find_spanning_links(
            members_df, partial(_make_exact_predicate, similarity=similarity)
        )
        roots_df = connected_components(links_df.filter("split").drop("split")).union(
            links_df.filter("NOT split").drop("split")
        )
        duplicates_df = unique_sets_df.join(roots_df, "node", "left").filter(
            (F.col("copies") > 1) | F.col("component").isNotNull()
        )
        labels_df = materialize(
            duplicates_df.groupBy("digest").agg(
                F.min(F.coalesce("component", "node")).alias("component")
            )
        )
    component = F.coalesce("component", "doc_id")
    return lookup_join(sketches_df.drop("registers"), labels_df, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def deduplicate(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_duplicate_components``, with all columns and one row per id and text."""
    keep_flags_df = (
        find_duplicate_components(documents, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    duplicate_ids_df = keep_flags_df.filter("NOT kept").select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    retained_df = documents.join(materialize(duplicate_ids_df), "doc_id", "left_anti")
    return retained_df.dropDuplicates(["doc_id", "text"]).to(documents.schema)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    # Pad each text so that one with fewer than ``width`` words still produces a full shingle.
    starts = words.offsets + width * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.hashes()[words.codes]
    shingles = padded
    for step in range(1, width):
        shingles = mix64(shingles[:-1]) + padded[step:]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _sketch_batches(batches: Batches, width: int) -> Batches:
    for batch in split_text_batches(batches):
        doc_shingles = shingle_sets(batch["text"], width)
        valid_sets = [
            s if len(s) and has_id else None
            for s, has_id in zip(doc_shingles, batch["doc_id"].is_valid().to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
                "digest": pa.array(
                    [s if s is None else xxh3_128_digest(s) for s in valid_sets],
                    pa.binary(),
                ),
                "registers": pa.array(
                    [
                        s if s is None else hyperminhash.build_sketch(s).tobytes()
                        for s in valid_sets
                    ],
                    pa.binary(),
                ),
            }
        )


def _bucket_members(
    unique_sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sketches in each LSH bucket with multiple members. Buckets with identical members form one group."""
    width = hyperminhash.band_width(similarity.percent / 100)
    band_bytes = width * hyperminhash.REGISTER.itemsize
    exploded_df = unique_sets_df.withColumn(
        "number",
        F.explode(F.sequence(F.lit(0), F.lit(hyperminhash.BUCKETS // width - 1))),
    )
    band_hash = F.xxhash64(
        "number", F.substring("registers", F.col("number") * band_bytes + 1, band_bytes)
    )
    bands_df = exploded_df.select("node", band_hash.alias("band"))
    buckets_df = (
        bands_df.groupBy("band")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("lowest"),
            F.bit_xor(F.xxhash64("node")).alias("nodes"),
        )
        .filter(F.col("size") > 1)
        .select(
            "band",
            F.xxhash64("size", "lowest", "nodes").alias("group"),
            F.ceil(F.col("size") / similarity.sketches_per_block).alias("blocks"),
        )
    )
    members_df = lookup_join(bands_df, materialize(buckets_df), ["band"], "inner")
    groups_df = members_df.groupBy("node").agg(
        F.collect_set(F.struct("group", "blocks")).alias("groups")
    )
    return groups_df.join(unique_sets_df, "node").select(
        "node", "n_shingles", "registers", F.inline("groups")
    )


def _cluster_members(
    clusters_df: DataFrame,
    unique_sets_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Join the members of each candidate duplicate cluster to their texts."""
    roots_df = clusters_df.select("component", "component").distinct()
    members_df = (
        clusters_df.union(roots_df)
        .toDF("node", "group")
        .join(unique_sets_df.select("node", "n_shingles"), "node")
    )
    members_df = materialize(members_df)
    num_blocks = F.least(
        F.ceil(F.sum("n_shingles") / similarity.shingles_per_block), F.count("*") - 1
    )
    with_blocks_df = lookup_join(
        members_df,
        materialize(members_df.groupBy("group").agg(num_blocks.alias("blocks"))),
        ["group"],
    )
    with_texts_df = with_blocks_df.join(
        texts_df.withColumnRenamed("doc_id", "node"), "node"
    )
    return with_texts_df.select("node", "group", "blocks", "text").distinct()


def _make_sketch_predicate(
    rows: pa.Table, similarity: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    registers, _ = from_binary(
        rows["registers"].combine_chunks(), hyperminhash.REGISTER
    )
    registers, sizes = registers.reshape(len(rows), -1), rows["n_shingles"].to_numpy()
    threshold = hyperminhash.estimate_lower_bound(similarity.percent / 100)

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        return (
            hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            >= threshold
        )

    return is_match


def _make_exact_predicate(
    rows: pa.Table, similarity: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    batches = split_text_batches(rows.to_batches())
    doc_shingles = [
        shingles
        for batch in batches
        for shingles in shingle_sets(batch["text"], similarity.words)
    ]
    sizes = np.fromiter(map(len, doc_shingles), np.int64)
    offsets = sizes_to_offsets(sizes)
    codes = (
        pa.array(np.concatenate(doc_shingles)).dictionary_encode().indices.to_numpy()
    )
    shingle_mask = np.zeros(len(codes), bool)

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = True
        hit_positions = np.flatnonzero(
            shingle_mask[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        )
        shingle_mask[row_codes] = False
        intersection = np.diff(
            np.searchsorted(hit_positions, sizes_to_offsets(sizes[candidates]))
        )
        return (intersection > 0) & (
            100 * intersection
            >= similarity.percent * (sizes[row] + sizes[candidates] - intersection)
        )

    return is_match
