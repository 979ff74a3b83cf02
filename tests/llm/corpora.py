"""Small synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re

# Null, empty, blank and short texts, plus whitespace-like characters that are not separators.
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "ONE", "É\u00a0é \x1c x\x0by", "a " * 50]
# Extra input columns whose names collide with columns that the operators create.
CONFLICTING_COLUMNS = [
    "id",
    "marks",
    "words",
    "lines",
    "score",
    "hash",
    "position",
    "keep_bitmap",
    "row",
]


def generate_words(seed, count, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def documents(spark, texts, duplicate_ids=()):
    """Build a documents DataFrame, using each text's index as its ``doc_id``.

    Adds a duplicate row for each entry in ``duplicate_ids`` and appends ``CONFLICTING_COLUMNS``.
    """
    rows = [*enumerate(texts), *((i, texts[i]) for i in duplicate_ids)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def compute_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels
