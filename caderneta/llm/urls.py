"""URL allow/block filtering by host and path, using a sort-merge range join that scales to any number of rules.

Host labels are reversed, so ``example.com`` and ``/en/`` become the key ``com.example//en/``, and
the rule covers the interval of keys with that prefix. Each URL generates one probe per parent
domain. Rules and probes are sorted together; any two intervals are either disjoint or nested, so
the sweep only needs a stack of open intervals.
"""

from bisect import bisect_right
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.columns import unused_name, with_struct_fields
from caderneta.llm.tasks import Batches, map_batches, runs
from caderneta.operators.frames import get_shuffle_partitions, union_all
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# This byte never occurs in UTF-8, so appending it to a key gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"

_SAMPLES_PER_RANGE = 20

# A key prefix is enough to define a range boundary, and keeps the list of boundaries small.
_BOUND_BYTES = 256


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's. The longest rule takes precedence; ties go to the longer host, and
    conflicting rules resolve to block. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    The host follows the first ``://`` and is lowercased (ASCII only). A URL that is null or has no
    ``://`` gets an empty host and path. Rules missing a host or verdict are ignored, a null path matches
    every path, and rules are deduplicated. All page rows are preserved, including duplicates. Existing
    columns with the four output names are replaced.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = with_struct_fields(
        pages, F.struct(_lowercase_host(host).alias("host"), path.alias("path"))
    )

    intervals_df, depths = materialize_measured(
        _build_rule_intervals(rules), F.collect_set("depth")
    )
    probes_df = materialize(
        _build_probe_keys(parsed_df.select("host", "path").distinct(), depths)
    )
    matches_df = _sweep_join(intervals_df.drop("depth"), probes_df)

    best_rule_col = unused_name(parsed_df, "winner")
    best_rules_df = materialize(
        matches_df.groupBy("host", "path").agg(F.max("rule").alias(best_rule_col))
    )
    output_columns = {
        "rule": F.col(best_rule_col)["name"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    return (
        lookup_join(parsed_df, best_rules_df, ["host", "path"])
        .withColumns(output_columns)
        .drop(best_rule_col)
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_sort_key(labels: Column, path: Column) -> Column:
    return (
        F.concat(F.array_join(labels, "."), F.lit("/"), path)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per key, with a ``rule`` struct that sorts in ascending order of precedence."""
    host = _lowercase_host(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    rule = F.struct(
        F.length(name).alias("length"),
        F.length(host).alias("host"),
        name.alias("name"),
        "verdict",
    )
    valid_rules_df = rules.filter((host != "") & F.col("verdict").isNotNull())
    return valid_rules_df.groupBy(
        _build_sort_key(_reverse_host_labels(host), path),
        F.size(_reverse_host_labels(host)).alias("depth"),
    ).agg(F.max(rule).alias("rule"))


def _build_probe_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build each URL's probe keys: one per parent domain whose label count matches that of some rule's host."""
    labels = _reverse_host_labels(F.col("host"))
    exploded_df = urls.withColumn(
        "depth", F.explode(F.lit(list(depths)).cast("array<int>"))
    )
    key = _build_sort_key(F.slice(labels, 1, F.col("depth")), F.col("path"))
    return exploded_df.filter(F.col("depth") <= F.size(labels)).select(
        key, "host", "path"
    )


def _sweep_join(intervals: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the ``host`` and ``path`` of each matched probe, with the ``rule`` of its innermost enclosing interval."""
    events_df = union_all(intervals, probes)
    num_partitions = get_shuffle_partitions(probes)
    sample_size = _SAMPLES_PER_RANGE * num_partitions
    sample_df = events_df.filter(
        F.xxhash64("key", "host") % (events_df.count() // sample_size + 1) == 0
    ).limit(2 * sample_size)
    sampled_keys = sample_df.select(
        F.substring("key", 1, _BOUND_BYTES), F.xxhash64("host")
    ).collect()
    bounds = sorted((bytes(key), salt) for key, salt in sampled_keys)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    # Many subdomains probe the same key, so salt with the host hash to let a hot key span several ranges.
    events_df = events_df.withColumn("range", F.xxhash64("host"))
    assigned_df = map_batches(
        events_df, partial(_assign_key_ranges, bounds=bounds), events_df.schema
    )
    sorted_df = assigned_df.repartition(num_partitions, "range").sortWithinPartitions(
        "range", "key", F.col("rule").isNull()
    )
    return map_batches(
        sorted_df, _sweep_ranges, events_df.select("host", "path", "rule").schema
    )


def _assign_key_ranges(batches: Batches, bounds: list[tuple[bytes, int]]) -> Batches:
    """Assign each probe to its key range, and replicate each interval to every range it overlaps."""
    for batch in batches:
        row_indices, range_ids = [], []
        columns = batch["key"], batch["range"], batch["rule"].is_valid()
        for row_index, (key, salt, is_rule) in enumerate(
            zip(*(column.to_pylist() for column in columns))
        ):
            low, high = (
                ((key,), (key + _MAX_KEY_SENTINEL,)) if is_rule else ((key, salt),) * 2
            )
            for range_id in range(
                bisect_right(bounds, low), bisect_right(bounds, high) + 1
            ):
                row_indices.append(row_index)
                range_ids.append(range_id)
        replicated = batch.drop_columns("range").take(pa.array(row_indices, pa.int64()))
        yield replicated.append_column("range", pa.array(range_ids, pa.int64()))


def _sweep_ranges(batches: Batches) -> Batches:
    for _, range_batches in runs(batches, "range"):
        stack: list[tuple[bytes, dict]] = []
        for batch in range_batches:
            innermost_rules = []
            for key, rule in zip(batch["key"].to_pylist(), batch["rule"].to_pylist()):
                while stack and stack[-1][0] <= key:
                    stack.pop()
                if rule:
                    stack.append((key + _MAX_KEY_SENTINEL, rule))
                innermost_rules.append(stack[-1][1] if stack and not rule else None)
            matches = pa.array(innermost_rules, batch["rule"].type)
            yield batch.select(["host", "path"]).append_column("rule", matches).filter(
                matches.is_valid()
            )
