"""Synthetic documents for tests."""

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "owner",
    "node",
    "root",
    "text_id",
    "doc",
    "variant",
    "start",
    "content",
    "marks",
    "cut",
    "size",
    "key",
    "lot",
    "weight",
    "target",
    "copies",
    "shard",
    "slot",
    "kept",
    "ratio",
    "words",
    "secrets",
    "score",
    "lang_pred",
    "label",
    "ids",
    "number",
    "vector",
    "_word",
    "_salt",
    "a.b",
    "whitened",
    "code",
    "error",
    "decoded",
    "packed",
)


def generate_text(seed, n_words, alphabet=ascii_lowercase):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_documents():
    """Return rows covering nulls, blank texts, a very long text, and duplicate rows and IDs."""
    duplicate_text = generate_text("twin", 60)
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "Ünï 漢字 😀 \x00 end\x00"),
        (905, generate_text("long", 30_000)),
        (906, duplicate_text),
        (906, duplicate_text),
        (906, generate_text("same id", 40)),
        (None, duplicate_text),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from tuples of `doc_id`, `text`, and optionally `lang` and `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    docs = spark.createDataFrame(table).repartition(n_partitions)
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def embeddings(spark, rows, n_partitions=3):
    """Create a DataFrame from tuples of `vec_id`, `embedding` and optionally `label`."""
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS.names, row)) for row in rows], EMBEDDINGS
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df):
    new_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(F.lit("theirs").alias(name) for name in new_columns))
