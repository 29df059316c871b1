"""Find connected components within candidate groups using a pairwise predicate, without materializing all pairs.

Each task tracks a component label per row and only compares rows whose labels still differ, so it
emits at most one link per member. A group too large for one task is split into blocks, which are
first connected internally. A few representatives of the largest component are then replicated to every
block, and everything linked to them forms the group's core, so a large cluster of near duplicates takes
linear work. Only members outside the core are still compared against every block, so no link is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.tasks import Batches, repartition_by_key, map_batches, rebatch_by_key
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, materialize_measured
from caderneta.operators.ordering import first_row_per_group, top_n_per_group

# Takes a table and returns a function that maps a row index and candidate indices to a boolean match mask.
PairPredicate = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

NUM_REPRESENTATIVES = 16

# Sentinel label lower than any node id, so it propagates to every row connected to a representative.
_REACHED = -(2**63)


def find_spanning_links(members_df: DataFrame, pair_test: PairPredicate) -> DataFrame:
    """Return links ``(node, other)``, with ``node > other``, spanning each group's components under ``pair_test``.

    ``members_df`` must contain ``group``, ``node``, ``blocks`` (how many to split the group into) and any
    columns the predicate reads. In groups that were not ``split``, ``other`` is the component's lowest node.
    """
    node = F.col("node")
    label = F.col("label")
    is_split = F.col("blocks") > 1
    blocked_df = members_df.withColumns(
        {
            "label": node,
            "block": F.pmod(F.xxhash64(node), F.col("blocks")),
            "asks": F.lit(True),
            "answers": F.lit(True),
        }
    )
    intra_block_df = _connect_tiles(blocked_df, ["block"], pair_test).filter(
        (label != node) | is_split
    )
    intra_block_df, any_split = materialize_measured(
        intra_block_df, F.bool_or(is_split)
    )
    links_df = intra_block_df.select(node, label, is_split.alias("split"))
    if any_split:
        links_df = links_df.union(
            _find_cross_block_links(
                intra_block_df.filter(is_split), pair_test
            ).withColumn("split", F.lit(True))
        )
    endpoints = F.greatest(node, label).alias("node"), F.least(node, label).alias(
        "other"
    )
    return links_df.filter(label != node).select(*endpoints, "split")


def _find_cross_block_links(df: DataFrame, pair_test: PairPredicate) -> DataFrame:
    """Return pairs of component labels to merge across blocks."""
    label = F.col("label")
    core = F.col("core")
    num_sides = F.col("sides")
    all_blocks = F.explode(_index_range(F.col("blocks")))
    is_non_core = label != core
    cores_df = first_row_per_group(
        df.groupBy("group", label.alias("core")).count(),
        [F.desc("count"), "core"],
        ["group"],
    )
    df = lookup_join(df, materialize(cores_df.drop("count")), ["group"]).withColumn(
        "before", label
    )
    representatives_df = top_n_per_group(
        df.filter(~is_non_core),
        [F.hash("node"), "node"],
        NUM_REPRESENTATIVES,
        ["group"],
    ).select(*df.columns)
    relabelled_df = _connect_bipartite(
        representatives_df.withColumns({"label": F.lit(_REACHED), "block": all_blocks}),
        df,
        ["block"],
        pair_test,
    )
    relabelled_df = relabelled_df.filter("answers").withColumn(
        "label", F.when(label == _REACHED, core).otherwise(label)
    )
    df, any_non_core = materialize_measured(relabelled_df, F.bool_or(is_non_core))
    links_df = df.select("before", label)
    if any_non_core:
        # Hash non-core rows into ``sides`` partitions, each roughly the size of a block.
        side_counts_df = df.groupBy("group").agg(
            F.ceil(F.avg(is_non_core.cast("int") * F.col("blocks"))).alias("sides")
        )
        df = lookup_join(
            df, materialize(side_counts_df.filter(num_sides > 0)), ["group"], "inner"
        ).withColumn("before", label)
        probe_df = df.filter(is_non_core).withColumns(
            {"side": F.pmod(F.xxhash64("node"), num_sides), "block": all_blocks}
        )
        connected_df = _connect_bipartite(
            probe_df,
            df.withColumn("side", F.explode(_index_range(num_sides))),
            ["side", "block"],
            pair_test,
        )
        links_df = links_df.union(connected_df.select("before", label))
    return materialize(links_df.filter(F.col("before") != label).distinct())


def _connect_bipartite(
    probe_df: DataFrame,
    candidate_df: DataFrame,
    tile_cols: list[str],
    pair_test: PairPredicate,
) -> DataFrame:
    """Run ``_connect_tiles``, comparing only probe rows (``asks``) against candidate rows (``answers``)."""
    combined_df = probe_df.withColumn("asks", F.lit(True)).unionByName(
        candidate_df.withColumn("asks", F.lit(False))
    )
    return _connect_tiles(
        combined_df.withColumn("answers", ~F.col("asks")), tile_cols, pair_test
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _connect_tiles(
    df: DataFrame, tile_cols: list[str], pair_test: PairPredicate
) -> DataFrame:
    """Set each row's ``label`` to the lowest in its component, within tiles keyed by ``group`` and ``tile_cols``."""
    tiled_df = df.withColumn("tile", F.xxhash64("group", *tile_cols))
    return map_batches(
        repartition_by_key(tiled_df, "tile"),
        partial(_connect_batches, pair_test=pair_test),
        tiled_df.schema,
    ).drop("tile")


def _connect_batches(batches: Batches, pair_test: PairPredicate) -> Batches:
    for table in rebatch_by_key(batches, "tile"):
        table = table.sort_by(
            [("tile", "ascending"), ("answers", "ascending"), ("label", "ascending")]
        )
        tiles, is_probe, is_candidate = (
            table[name].to_numpy() for name in ("tile", "asks", "answers")
        )
        starts = np.searchsorted(tiles, tiles, "left")
        ends = np.searchsorted(tiles, tiles, "right")
        labels = table["label"].to_numpy().copy()
        is_match = pair_test(table)
        for row in np.flatnonzero(
            is_probe & (np.arange(len(table)) + 1 < ends)
        ).tolist():
            remaining = slice(row + 1, ends[row])
            candidates = (
                row
                + 1
                + np.flatnonzero(
                    is_candidate[remaining] & (labels[remaining] != labels[row])
                )
            )
            if len(candidates) and len(
                matches := candidates[is_match(row, candidates)]
            ):
                labels_to_merge = np.append(labels[matches], labels[row])
                tile_labels = labels[starts[row] : ends[row]]
                tile_labels[np.isin(tile_labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
        yield from table.set_column(
            table.column_names.index("label"), "label", [labels]
        ).to_batches()
