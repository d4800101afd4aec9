"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu pra ste vo zu dé ör an in th wen".split()
# Names of the operators' output and intermediate columns, plus some that need special quoting.
CONFLICTING_COLUMNS = (
    "_lane _document _deleted _leaks _counts _rank _host _winners _extracted document fingerprint lines words "
    "count first root path host id toxic trials a.b"
).split()


def generate_sentence(seed, num_words):
    """Generate a sentence of ``num_words`` synthetic words. Different seeds share almost no bigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def table(spark, schema, rows):
    types = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return spark.createDataFrame(
        pa.table(
            {n: pa.array(c, types[dtype]) for (n, dtype), c in zip(fields, columns)}
        )
    )


def documents(spark, rows):
    """Build a DataFrame of documents from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_unchanged(df):
    for row in df.toArrow().to_pylist():
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
