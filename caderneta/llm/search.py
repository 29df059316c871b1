"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries and candidates are partitioned into blocks. Each block pair (tile) is one unit of work, so neither
side is broadcast or held fully in memory. Each tile builds an inverted index of its candidates.
Each query scatter-adds its terms' weighted postings into a dense score array and selects its top k
with a partial sort; the per-tile results are then merged.
"""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import sizes_to_offsets, sizes_to_sequence_ids, run_starts
from caderneta.llm.tasks import Batches, map_groups
from caderneta.operators.ordering import top_n_per_group


def quantise(
    vectors: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Quantise dense vectors to sparse rows: ``vec_id`` and ``terms``, the non-zero ``floor(scale * x)`` by index.

    Drops rows with a null ID, a null vector, or a null, NaN or infinite component.
    """
    components = F.col(column).cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    terms = F.transform(
        components,
        lambda x, i: F.struct(i.alias("term"), F.floor(x * scale).alias("weight")),
    )
    return vectors.filter(is_valid).select(
        "vec_id", F.filter(terms, lambda term: term["weight"] != 0).alias("terms")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs require ``vec_id`` and ``terms``, an array of integer ``(term, weight)``. Rows where either
    is null are dropped, and other columns are ignored. Candidates with the query's own ID are excluded.
    Ties go to the smaller ID. Pairs with no common term score 0. Duplicate candidates are ranked
    separately; queries are deduplicated by ID, keeping the ``terms`` value that sorts first.
    Returns no rows if either input is empty. Raises an error if a score could overflow 64 bits.
    """
    queries, candidates = (
        df.select(F.col("vec_id").cast("long"), "terms").dropna()
        for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = (
        max(1, ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def assign_tiles(
        df: DataFrame, is_query: bool, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        blocks = df.select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        )
        tile = F.col("row").cast("long") * candidate_blocks + F.col("column")
        return blocks.select(
            tile.alias("tile"), F.lit(is_query).alias("is_query"), *df.columns
        )

    queries = queries.groupBy("vec_id").agg(F.min("terms").alias("terms"))
    tiles = assign_tiles(
        queries, True, _hash_to_block(query_blocks), _explode_blocks(candidate_blocks)
    ).unionByName(
        assign_tiles(
            candidates,
            False,
            _explode_blocks(query_blocks),
            _hash_to_block(candidate_blocks),
        )
    )
    tile_results = map_groups(
        tiles,
        "tile",
        partial(_search_tile, k=k),
        "query_id long, vec_id long, score long",
    )
    merged = top_n_per_group(
        tile_results, [F.desc("score"), "vec_id"], k, within=["query_id"]
    )
    return merged.select("query_id", F.col("posicao").alias("rank"), "vec_id", "score")


def _hash_to_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _unpack_sparse_rows(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector IDs, per-row term counts, and flattened terms and weights."""
    term_lists = rows["terms"].combine_chunks()
    terms, weights = (
        field.fill_null(0).to_numpy().astype(np.int64)
        for field in term_lists.flatten().flatten()
    )
    return (
        rows["vec_id"].to_numpy(),
        term_lists.value_lengths().to_numpy(),
        terms,
        weights,
    )


def _build_postings(
    sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index mapping each term to its row indices and weights."""
    order = np.argsort(terms, kind="stable")
    terms, rows, weights = (
        terms[order],
        sizes_to_sequence_ids(sizes)[order],
        weights[order],
    )
    return {
        int(terms[a]): (rows[a:b], weights[a:b])
        for a, b in pairwise([*run_starts(terms), len(terms)])
    }


def _search_tile(_: int, batches: Batches, k: int) -> Batches:
    tile = pa.Table.from_batches(batches).sort_by("vec_id")
    ids, sizes, terms, weights = _unpack_sparse_rows(
        tile.filter(pc.invert(tile["is_query"]))
    )
    postings = _build_postings(sizes, terms, weights)
    max_abs_weight = np.abs(weights.astype(float)).max(initial=0)
    query_ids, sizes, terms, weights = _unpack_sparse_rows(
        tile.filter(tile["is_query"])
    )
    results = []
    for query_id, (start, end) in zip(query_ids, pairwise(sizes_to_offsets(sizes))):
        if max_abs_weight * np.abs(weights[start:end].astype(float)).sum() >= 2**63:
            raise OverflowError(
                f"the scores of query {query_id} may not fit 64 bits; use a smaller scale"
            )
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end]):
            if term in postings:
                rows, row_weights = postings[term]
                np.add.at(scores, rows, weight * row_weights)
        eligible_indices = np.flatnonzero(ids != query_id)
        top_indices = eligible_indices[_top_k_indices(scores[eligible_indices], k)]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    if results:
        yield pa.record_batch(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
