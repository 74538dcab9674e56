"""Synthetic documents and vectors for testing the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import length, lit

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node copy size start end spans score count draw rank data doc tag host path rule verdict fingerprint "
    "component component_id digest point cell shard owner floor gaps tail runs passes new_text length offset p s"
).split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [float("-inf"), 1.0],
]


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def documents(spark, records, n_partitions=3):
    """Build a DataFrame from ``doc_id, text[, lang, source]`` records, adding ``n_chars`` and conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records],
        DOCUMENT_SCHEMA,
    )
    df = spark.createDataFrame(table).repartition(n_partitions)
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("bigint"))
    )


def embeddings(spark, records, element_type=pa.float32()):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(element_type))])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def as_floats(rows):
    return np.asarray(rows, np.float32).tolist()


def generate_text(seed, n_words, syllables="ka lo mi ne su ta ri vo é ßa".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def min_reachable_ids(ids, adjacency):
    """Return the smallest non-null ID reachable from each node of an adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        reachable, next_reachable := reachable.astype(np.float32) @ reachable > 0
    ):
        reachable = next_reachable
    return [
        min((ids[j] for j in np.flatnonzero(row) if ids[j] is not None), default=None)
        for row in reachable
    ]
