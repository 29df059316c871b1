"""Small test corpora. All text, insults and credentials are synthetic."""

from collections import defaultdict
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

SYLLABLES = {
    "en": "th er ing and the wh ly ed st ou ea sh".split(),
    "de": "sch ung ein keit ver zu ü ß pf ge lich ach".split(),
    "pt": "ção de lh nh qu mente os ar ã co pa ri".split(),
}

INSULTS = ("idiot", "pathetic", "worthless", "disgusting")

# Null, empty, whitespace only, single character, no letters, control characters, non-Latin scripts, duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "x"),
    (904, "12 34 !!"),
    (905, "a\0b \x07 \x1c\x85c\xa0d"),
    (906, "İß 日本語 💈 é\u0301"),
    (907, "said twice"),
    (907, "said twice"),
    (None, "no id"),
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "step",
    "_step",
    "row",
    "key",
    "key_0",
    "score",
    "ids",
    "node",
    "group",
    "tile",
    "terms",
    "term",
    "hash",
    "weight",
    "instance",
    "winner",
    "range",
    "features",
    "rank",
    "toxic",
    "count",
    "kept",
    "languages",
    "predicted",
    "secrets",
)


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(rng: Random, text: str, new_words: Iterable[str]) -> str:
    words = text.split(" ")
    for word in new_words:
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns that collide with the operators' column names."""
    return add_conflicting_columns(
        create_dataframe(spark, "doc_id long, text string", records).coalesce(2)
    )


def reference_tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(nodes):
        queue = [start]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = start
                queue += neighbours[node]
    return component_ids
