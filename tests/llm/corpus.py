"""Small corpora for testing the corpus operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "block",
    "rest",
    "node",
    "size",
    "group_key",
    "part",
    "serial",
    "row",
    "seed",
    "score",
    "w",
    "a.b",
)


def random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate random words. Different seeds are unlikely to share words unless the vocabulary is small."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


# Nulls in every column, empty and very long texts, a very long word, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None, "en"),
    (9002, "", None),
    (9003, " \t\r\n\v\f", "en"),
    (9004, random_text(9004, 120_000), "en"),
    (9005, "ab" * 3000, "en"),
    (9006, random_text(9006, 30), "en"),
    (9006, random_text(9006, 30), "en"),
    (9006, random_text(9007, 30), "en"),
    (None, random_text(9008, 30), "en"),
    (None, random_text(9006, 30), None),
    (None, None, None),
    (-5, "Ünï cödé \U0001f600 日本語 é \x00 \x1c İΣ it's 12", "en"),
]


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text, lang) DataFrame with extra columns that collide with the operators' internal names."""
    extra_cols = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(n_partitions)
        .selectExpr("*", *extra_cols)
    )


def collect_output(result_df: DataFrame, output_col: str) -> list:
    """Assert that the pass-through columns are preserved, then return each row's id, text and ``output_col``."""
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        *CONFLICTING_COLUMNS,
        output_col,
    ]
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row["doc_id"], row["text"], row[output_col]) for row in rows]


def last_if_null(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def brute_force_components(n_items: int, is_linked) -> list[int]:
    """Return each item's connected component label, computed by checking all pairs."""
    labels = list(range(n_items))
    for a in range(n_items):
        for b in range(a):
            if labels[a] != labels[b] and is_linked(a, b):
                labels = [
                    labels[b] if label == labels[a] else label for label in labels
                ]
    return labels
