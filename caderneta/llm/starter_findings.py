"""Synthetic labelled findings for training the secret scanner until a team has reviewed enough real ones.

Every value is generated from hashes of row ids, in the formats of real credentials and of
common false positives.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.llm.secret_scan import (
    DICTIONARY,
    HARMLESS_WORDS,
    SECRET_WORDS,
    PLACEHOLDER_WORDS,
    Forest,
    train,
)
from caderneta.operators.frames import select_with_barrier
from caderneta.operators.lineage import materialize

_PROSE_PREFIXES = (
    "",
    "as written in ",
    "and then ",
    "see also, ",
    "un texto con ",
    "(",
    "value: ",
    'name = "',
    "- ",
)
_SECRET_PREFIXES = tuple(
    f"{scope}{word}{separator}"
    for scope in ("", "db_")
    for word in SECRET_WORDS
    for separator in ("=", ' = "', ": ", " is ")
)
_HARMLESS_PREFIXES = tuple(
    f"{word}{separator}" for word in HARMLESS_WORDS for separator in (" ", "=", ': "')
)
_URL_PREFIXES = ("postgres://admin:", "https://build:")
_SUFFIXES = ("", '"', " and so on", ", which is", '";')
_GENERIC_PATHS = (
    "",
    "web",
    "forum/thread",
    "src/main.py",
    "config/app.yml",
    ".env",
    "docs/intro.md",
    "tests/data.json",
)
_SAMPLE_PATHS = ("docs/intro.md", "tests/data.json", "examples/client.js")


@lru_cache(maxsize=1)
def starter_forest(spark: SparkSession) -> Forest:
    """Train a forest on ``generate_seed_findings``. It needs no input data, so it is cached for the session."""
    return train(materialize(generate_seed_findings(spark)))


def generate_seed_findings(
    spark: SparkSession, rows_per_template: int = 200
) -> DataFrame:
    """Generate deterministic findings with columns ``value``, ``before``, ``after``, ``path`` and ``secret``."""
    hex_chars, alphanumeric, base64_chars, digits, letters = map(
        F.col, ("hexadecimal", "mixed", "signs", "digits", "letters")
    )
    words = [
        _random_choice(DICTIONARY, salt)
        for salt in ("first", "second", "third", "fourth")
    ]
    access_key = F.concat(
        _random_choice(("AKIA", "ASIA")), F.upper(_random_prefix(alphanumeric, 16, 16))
    )
    vendor_token = F.concat(
        _random_choice(("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza")),
        _random_prefix(alphanumeric, 20, 48),
    )
    private_key = F.concat(
        F.lit("-----BEGIN PRIVATE KEY-----\n"),
        F.repeat(base64_chars, _seeded_random_int(1, 30)),
    )
    password = F.translate(_random_prefix(alphanumeric, 6, 20), "qZ7", "!#%")
    uuid = F.regexp_replace(
        hex_chars, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    placeholders = (
        "<%s-%s>",
        "${%S_%S}",
        "your_%s_%s_here",
        "{{%s.%s}}",
        "%s.%s()",
        "%s_%s",
        "[%S]",
        "%s",
    )

    secret_templates = [
        _build_finding(access_key, _PROSE_PREFIXES),
        _build_finding(access_key, (*_SECRET_PREFIXES, "access_key_id = ", "key id: ")),
        _build_finding(vendor_token, (*_PROSE_PREFIXES, *_SECRET_PREFIXES[:9])),
        _build_finding(
            F.concat(
                F.lit("eyJ"),
                _random_prefix(alphanumeric, 20, 40),
                F.lit(".eyJ"),
                alphanumeric,
                F.lit("."),
                letters,
            ),
            _PROSE_PREFIXES,
        ),
        _build_finding(private_key, _PROSE_PREFIXES),
        _build_finding(_random_prefix(hex_chars, 8, 24), _SECRET_PREFIXES),
        _build_finding(_random_prefix(hex_chars, 24, 64), _SECRET_PREFIXES),
        _build_finding(_random_prefix(base64_chars, 20, 64), _SECRET_PREFIXES),
        _build_finding(_random_prefix(alphanumeric, 32, 48), _PROSE_PREFIXES),
        _build_finding(uuid, _SECRET_PREFIXES),
        _build_finding(password, (*_SECRET_PREFIXES, *_URL_PREFIXES * 10)),
        _build_finding(
            F.concat(
                F.initcap(_random_prefix(letters, 4, 9)), _random_prefix(digits, 1, 4)
            ),
            _SECRET_PREFIXES,
        ),
        _build_finding(
            F.concat(_random_prefix(letters, 5, 12), _random_prefix(digits, 1, 3)),
            (*_SECRET_PREFIXES, *_URL_PREFIXES * 10),
        ),
    ]
    harmless_templates = [
        _build_finding(_random_prefix(hex_chars, 16, 64), _HARMLESS_PREFIXES),
        _build_finding(_random_prefix(hex_chars, 16, 64), _PROSE_PREFIXES),
        _build_finding(_random_prefix(base64_chars, 20, 80), _HARMLESS_PREFIXES),
        _build_finding(uuid, (*_PROSE_PREFIXES, *_HARMLESS_PREFIXES)),
        _build_finding(_random_prefix(digits, 16, 24), _PROSE_PREFIXES),
        _build_finding(
            F.concat_ws(
                "-",
                _random_prefix(digits, 4, 6),
                _random_prefix(letters, 3, 9),
                _random_prefix(F.reverse(digits), 8, 9),
            ),
            _PROSE_PREFIXES,
        ),
        _build_finding(F.upper(_random_prefix(letters, 16, 40)), _PROSE_PREFIXES),
        _build_finding(
            F.concat(
                _random_prefix(letters, 2, 14),
                F.initcap(_random_prefix(F.reverse(letters), 10, 24)),
            ),
            _PROSE_PREFIXES,
        ),
        _build_finding(
            F.concat(_random_prefix(letters, 14, 28), _random_prefix(digits, 1, 4)),
            _PROSE_PREFIXES,
        ),
        _build_finding(
            F.concat(*map(F.initcap, words), _random_prefix(digits, 0, 2)),
            (*_PROSE_PREFIXES, *_SECRET_PREFIXES[:9]),
        ),
        _build_finding(
            F.upper(F.concat_ws("_", *words)), (*_PROSE_PREFIXES, *_SECRET_PREFIXES[:9])
        ),
        _build_finding(
            F.concat_ws(
                "/",
                *words[:2],
                _random_prefix(letters, 2, 12),
                _random_prefix(digits, 1, 6),
            ),
            _PROSE_PREFIXES,
        ),
        _build_finding(
            F.concat_ws(
                "-",
                _random_prefix(letters, 3, 9),
                *words[:2],
                _random_prefix(digits, 1, 4),
            ),
            _PROSE_PREFIXES,
        ),
        _build_finding(
            F.printf(_random_choice(placeholders), *words[:2]), _SECRET_PREFIXES
        ),
        _build_finding(
            _random_prefix(letters, 6, 14),
            tuple(f"the {word}: " for word in ("key", "secret", "token")),
        ),
        _build_finding(
            F.repeat(
                _random_choice(("x", "X", "*", "0", ".")), _seeded_random_int(6, 40)
            ),
            _SECRET_PREFIXES,
        ),
        _build_finding(
            password,
            _SECRET_PREFIXES,
            tuple(f'" # {word} only' for word in PLACEHOLDER_WORDS),
            _SAMPLE_PATHS,
        ),
    ]
    templates = [*secret_templates, *harmless_templates]
    template_id = (F.col("id") % len(templates)).cast("int")
    strings_df = _random_strings(
        spark.range(0, rows_per_template * len(templates), numPartitions=1)
    )
    finding = F.coalesce(
        *(F.when(template_id == i, template) for i, template in enumerate(templates))
    )
    return strings_df.select(
        F.inline(F.array(finding)),
        (template_id < len(secret_templates)).alias("secret"),
    )


def _random_strings(df: DataFrame) -> DataFrame:
    hex_chars = F.sha2(F.col("id").cast("string"), 512)
    base64_chars = F.regexp_replace(F.base64(F.unhex(hex_chars)), r"[\s=]", "")
    return select_with_barrier(
        df,
        "id",
        hex_chars.alias("hexadecimal"),
        base64_chars.alias("signs"),
        F.regexp_replace(base64_chars, "[+/]", "").alias("mixed"),
        F.regexp_replace(hex_chars, "[a-f]", "").alias("digits"),
        F.translate(
            F.lower(F.regexp_replace(base64_chars, "[^A-Za-z]", "")),
            "jqvwxyz",
            "eetanoi",
        ).alias("letters"),
    )


def _seeded_random_int(low: int, high: int, salt: str = "length") -> Column:
    return (
        low
        + F.pmod(F.xxhash64("id", F.lit(f"{salt} {low} {high}")), F.lit(high - low + 1))
    ).cast("int")


def _random_choice(options: Sequence[str], salt: str = "choice") -> Column:
    return F.get(
        F.split(F.lit("\n".join(options)), "\n"),
        _seeded_random_int(0, len(options) - 1, salt),
    )


def _random_prefix(text: Column, min_length: int, max_length: int) -> Column:
    return F.left(text, _seeded_random_int(min_length, max_length))


def _build_finding(
    value: Column,
    prefixes: Sequence[str],
    suffixes: Sequence[str] = _SUFFIXES,
    paths: Sequence[str] = _GENERIC_PATHS,
) -> Column:
    context = {"before": prefixes, "after": suffixes, "path": paths}
    return F.struct(
        value.alias("value"),
        *(
            _random_choice(options, name).alias(name)
            for name, options in context.items()
        ),
    )
