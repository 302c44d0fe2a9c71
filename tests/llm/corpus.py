"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa

DOCS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "key",
    "size",
    "copies",
    "index",
    "line",
    "keeper",
    "removed",
    "_salt",
    "odd.name",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, vocabulary=5000):
    """Generate ``n_words`` random words of about five letters each."""
    rng = random.Random(seed)
    word_ids = (str(1000 + rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "w" + word_id.translate(str.maketrans("0123456789", "aeioubdklm"))
        for word_id in word_ids
    )


def with_words_replaced(text, positions):
    return " ".join(
        f"other{position}" if position in positions else word
        for position, word in enumerate(words(text))
    )


def make_df(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *[f"'theirs' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def edge_case_documents():
    """Return documents with nulls in each column, blank and very long texts, a duplicate row and a duplicate id."""
    return [
        (1, "a", None),
        (2, "a", ""),
        (3, None, " \t\n"),
        (None, "b", random_text(1, 80)),
        (5, "b", random_text(2, 70)),
        (5, "b", random_text(2, 70)),
        (6, "a", random_text(3, 60)),
        (6, None, random_text(4, 60)),
        (7, "é", "Größe \u00a0 naïve 😀😀\r\n\x0b終 " + "x" * 3000),
        (8, "a", random_text(5, 60_000, vocabulary=10**6)),
    ]


def shingles(text, width=5):
    tokens = words((text or "").lower())
    return Counter(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    )


def jaccard_similarity(left, right):
    return sum((left & right).values()) / sum((left | right).values())


def brute_force_clusters(docs, shingle_fn, threshold=0.8):
    """Map each document id to the lowest id in its cluster, using all-pairs comparison."""
    doc_shingles = {doc_id: shingle_fn(text) for doc_id, _, text in docs}
    clusters = {doc_id: doc_id for doc_id in doc_shingles}
    for left in doc_shingles:
        for right in doc_shingles:
            if (
                clusters[left] < clusters[right]
                and jaccard_similarity(doc_shingles[left], doc_shingles[right])
                >= threshold
            ):
                low, high = clusters[left], clusters[right]
                clusters = {
                    doc_id: low if label == high else label
                    for doc_id, label in clusters.items()
                }
    return clusters


def near_duplicate_documents():
    """Return unrelated texts, exact duplicates, variants above and below 0.8 similarity, and a chain with dissimilar ends."""
    texts = [random_text(seed, 120) for seed in range(20)]
    texts += [texts[0]] * 3 + [texts[1].upper()]
    texts += [
        with_words_replaced(texts[2], range(start, 120, 60))
        for start in range(5, 45, 4)
    ]
    texts += [
        with_words_replaced(texts[3], range(start, 120, 40))
        for start in range(5, 35, 6)
    ]
    texts += [
        with_words_replaced(texts[4], range(5, end, 10)) for end in range(15, 120, 10)
    ]
    texts += [texts[5] + " " + texts[5], " ".join([texts[5]] * 3)]
    random.Random(0).shuffle(texts)
    return [(doc_id, "a", text) for doc_id, text in enumerate(texts)]
