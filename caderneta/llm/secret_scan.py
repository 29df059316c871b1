"""Detect and redact credentials. Broad regexes extract candidates, and a random forest filters out false positives.

Uses only built-in Spark functions. The forest is fitted with Spark ML and compiled
to a single SQL expression, so a scan reads each text once and needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.columns import number_array
from caderneta.llm.columns import with_struct_fields, with_temp_column
from caderneta.operators.lineage import materialize_measured

MASK = "[SECRET]"

# Prefixes of well-known credential formats.
KNOWN_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
    "-----BEGIN",
)

# Context keywords that indicate a credential, a harmless identifier or a placeholder, respectively.
SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "key",
    "credential",
    "bearer",
    "auth",
)
HARMLESS_WORDS = (
    "commit",
    "sha1",
    "sha256",
    "md5",
    "hash",
    "checksum",
    "digest",
    "etag",
    "uuid",
    "id",
    "integrity",
)
PLACEHOLDER_WORDS = ("example", "sample", "dummy", "placeholder", "fake")

# Words that are common in identifiers and placeholders but rare in randomly generated credentials.
DICTIONARY = (
    *SECRET_WORDS,
    *PLACEHOLDER_WORDS,
    *"""
    abstract access account api app buffer build cache change class client code config connection context controller
    create data default delete element env error event factory false field file format get handler here http index
    input insert item list load manager message method model name none null number object option output page path
    private process provider public query read replace request required response result server service session set
    setting source state stream string system test text the this time true type update user value version view your
    """.split(),
)

_SAMPLE_PATH = r"(?i)(?<![a-z])(?:tests?|examples?|samples?|docs?|fixtures?|mocks?|lock|sum)(?![a-z])"
_SETTINGS_PATH = (
    r"(?i)(?<![a-z])(?:env|config|settings|secrets?|credentials|deploy)(?![a-z])"
)

_TOKEN_CHAR = "[A-Za-z0-9_+/-]"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[\s\S]{0,20000}?-----END [A-Z ]{0,40}-----|[A-Za-z0-9+/=\r\n]*+)"
)
_ASSIGNED_VALUE = r"""[^\s"',;]{6,}+"""
_URL_PASSWORD = r"[^\s/@]++(?=@)"
_LONG_TOKEN = (
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?=[A-Za-z_+/-]*+[0-9]|.[a-z_+/-]*+[A-Z])"
    rf"(?:eyJ[\w-]++\.[\w-]++\.)?{_TOKEN_CHAR}++(?:==?+(?![\w\"']))?"
)

# The prefix (head) before a value can be any length. The previous match may have consumed the keyword, and
# possibly the "=" or ":" too. The value can be on a later line, unless that line is itself an assignment.
_KEYWORD = f"(?i:{'|'.join(SECRET_WORDS)})"
_SETTING_PREFIX = (
    rf"""(?:(?<=\w)(?=["']?\s*+[=:])(?<={_KEYWORD})["']?\s*+[=:]|\G(?<={_KEYWORD}[=:]))"""
    r"""(?:[ \t]*+(?!\s)|\s++(?!["']?[\w.-]++["']?[ \t]*+[=:]))["']?"""
)
# A username can itself contain a candidate, in which case the prefix is the rest of the username after it.
_USERNAME_CHAR = rf"""(?!{_LONG_TOKEN}|["'=](?<={_KEYWORD}.))[^\s:/@]"""
_URL_PREFIX = rf"""(?::(?!{_LONG_TOKEN})//(?:{_USERNAME_CHAR})*+|\G(?!\A)(?:(?!["',;]){_USERNAME_CHAR})*+):(?={_URL_PASSWORD})"""

# The empty named groups record which prefix type matched.
CANDIDATE_PATTERN = (
    rf"((?:\G|(?!\w))(?:{_URL_PREFIX}(?<url>)|{_SETTING_PREFIX}(?<setting>))|(?<!{_TOKEN_CHAR}))"
    rf"({_PRIVATE_KEY}|\k<url>{_URL_PASSWORD}|\k<setting>{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)
_HEAD_GROUP, _VALUE_GROUP = 1, 4

# Size of the context window on each side of a candidate, limited to the same line.
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Forest:
    """A random forest as one SQL expression per tree, mapping a ``features`` array to 1 (secret) or 0."""

    trees: tuple[str, ...]


def train(
    findings: DataFrame,
    num_trees: int = 25,
    depth: int = 12,
    max_findings: int = 100_000,
) -> Forest:
    """Fit the forest on at most ``max_findings`` distinct labelled findings, sampled by hash.

    Expects the columns of ``extract_candidates`` plus a boolean ``secret``. Rows with no value or label are
    dropped, and other nulls become empty strings. With no findings, the forest accepts every candidate.
    """
    input_cols = ["value", "before", "after", "path"]
    labelled = (
        findings.select(*input_cols, "secret")
        .dropna(subset=["value", "secret"])
        .fillna("")
        .distinct()
    )
    sample = (
        labelled.filter(F.col("value") != "")
        .orderBy(F.xxhash64(*labelled.columns))
        .limit(max_findings)
    )
    train_df = sample.select(
        _build_features(*map(F.col, input_cols)).alias("features"),
        F.col("secret").cast("double").alias("label"),
    )
    train_df, count = materialize_measured(train_df, F.count("*"))
    if not count:
        return Forest(("1",))
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=depth,
        featureSubsetStrategy="0.5",
        maxBins=64,
        seed=1,
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    return Forest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the If, Else and Predict lines of a tree's debug string to nested SQL conditionals."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.removeprefix("Predict: "))))
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left}, {right})"


def extract_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidates for manual labelling: ``doc_id``, ``start``, ``value``, ``before``, ``after``, ``path``."""
    df, matches_col = _with_candidates(documents)
    return df.select(
        "doc_id",
        F.inline(F.col(matches_col)["found"]),
        _or_empty(path_col).alias("path"),
    )


def scan(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each ``text`` in full, adding ``n_candidates``, the detected ``secrets`` and the ``redacted`` text.

    Each secret has ``start`` (zero-based character offset), ``length`` and ``score``, the fraction of trees that
    vote for it. The threshold is inclusive. ``path_col`` names the column holding the document's source path.

    Null or empty text has no secrets and is returned unchanged; a null path is treated as empty. Rows are
    processed independently, including duplicates. Existing columns with the three output names are overwritten.
    """
    df, matches_col = _with_candidates(documents)
    candidates = F.col(matches_col)["found"]
    gaps = F.col(matches_col)["gaps"]
    df, features = with_temp_column(
        df,
        F.transform(
            candidates,
            lambda c: _build_features(
                c["value"], c["before"], c["after"], _or_empty(path_col)
            ),
        ),
    )
    score_sql = f"({' + '.join(forest.trees)}) / {len(forest.trees)}"
    df, scores = with_temp_column(
        df, F.expr(f"transform({features}, features -> {score_sql})")
    )
    masked = F.zip_with(
        candidates,
        scores,
        lambda c, score: F.when(score >= threshold, MASK).otherwise(c["value"]),
    )
    redacted = F.array_join(
        F.zip_with(gaps, masked, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
    result = F.struct(
        F.size(candidates).alias("n_candidates"),
        F.filter(
            F.zip_with(candidates, scores, _span),
            lambda span: span["score"] >= threshold,
        ).alias("secrets"),
        F.when(F.col("text").isNotNull(), redacted).alias("redacted"),
    )
    return with_struct_fields(df, result).drop(matches_col, features, scores)


def _span(found: Column, score: Column) -> Column:
    return F.struct(
        found["start"].alias("start"),
        F.length(found["value"]).alias("length"),
        score.alias("score"),
    )


def _or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _with_candidates(documents: DataFrame) -> tuple[DataFrame, str]:
    """Add a temporary struct column with the candidates (``found``) and the text around them (``gaps``)."""
    text = _or_empty("text")
    df, values = with_temp_column(
        documents, F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), _VALUE_GROUP)
    )
    has_matches = F.size(values) > 0
    all_prefixes = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), _HEAD_GROUP)
    df, prefixes = with_temp_column(
        df, F.when(has_matches, all_prefixes).otherwise(F.col(values))
    )
    df, unmatched = with_temp_column(
        df,
        F.when(has_matches, F.split(text, CANDIDATE_PATTERN)).otherwise(F.array(text)),
    )
    df, gaps = with_temp_column(
        df,
        F.zip_with(
            unmatched, prefixes, lambda gap, prefix: F.concat_ws("", gap, prefix)
        ),
    )
    segment_lengths = F.transform(
        values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
    )

    def build_candidate(end: Column, i: Column) -> Column:
        value = F.get(values, i)
        next_gap = F.get(gaps, i + 1)
        before = F.concat(
            F.get(unmatched, i), _shorten_prefix(F.get(prefixes, i), next_gap)
        )
        return F.struct(
            (end - F.length(value)).alias("start"),
            value.alias("value"),
            F.substring_index(F.right(before, F.lit(_CONTEXT_CHARS)), "\n", -1).alias(
                "before"
            ),
            F.substring_index(F.left(next_gap, F.lit(_CONTEXT_CHARS)), "\n", 1).alias(
                "after"
            ),
        )

    candidates = F.transform(_prefix_sums(segment_lengths), build_candidate)
    df, matches_col = with_temp_column(
        df, F.struct(candidates.alias("found"), F.col(gaps).alias("gaps"))
    )
    return df.drop(values, prefixes, unmatched, gaps), matches_col


def _shorten_prefix(prefix: Column, after_value: Column) -> Column:
    """Collapse whitespace or truncate a long username so the keyword or ``://`` stays within the context window."""
    url_prefix = F.concat(
        F.lit("://"),
        F.right(
            F.regexp_replace(prefix, "^://", ""), F.lit(_CONTEXT_CHARS - len("://"))
        ),
    )
    return F.when(
        prefix.endswith(":") & after_value.startswith("@"), url_prefix
    ).otherwise(F.regexp_replace(prefix, r"\s++", " "))


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one element at a time would take quadratic time."""

    def scan_step(totals: Column, stride: Column) -> Column:
        updated = F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )
        return F.when(stride < F.size(totals), updated).otherwise(totals)

    return F.aggregate(
        number_array((1 << power for power in range(31)), "int"), numbers, scan_step
    )


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a candidate's feature array from its value, source path and surrounding context."""
    length = F.length(value)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def any_of(words: tuple[str, ...]) -> str:
        return f"(?i:{'|'.join(sorted(words, key=len, reverse=True))})"

    value_features = [
        length,
        F.regexp_count(value, F.lit("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++")) / length,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(32)),
        match_ratio(any_of(DICTIONARY)),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio(r"[-_./<>{}\[\]()$*]"),
        value.rlike(f"^(?:{'|'.join(KNOWN_PREFIXES)})"),
    ]
    path_features = [path.rlike(_SAMPLE_PATH), path.rlike(_SETTINGS_PATH)]
    context_features = [
        before.rlike(rf"{any_of(SECRET_WORDS)}\W*+(?:\w++\W*+)?$|://\S*:$"),
        before.rlike(rf"(?<![A-Za-z]){any_of(HARMLESS_WORDS)}\W*+$"),
        before.rlike(r"""[=:] ?["']?$"""),
        F.concat(before, F.lit(" "), after).rlike(
            rf"(?<![\w.@-]){any_of(PLACEHOLDER_WORDS)}(?![\w.])"
        ),
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in (*value_features, *path_features, *context_features)
        )
    )
