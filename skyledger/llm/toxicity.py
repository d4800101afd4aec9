"""Score documents for toxicity with a factorization machine over hashed terms.

The terms of a text are its words and their stems, each hashed to 64 bits and counted once. Features are not
normalized by text length, since one slur makes a long document as unsuitable as a short one.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from skyledger.llm.batches import map_slices, offsets
from skyledger.llm.columns import text_or_empty
from skyledger.llm.factorization import FactorizationMachine, fit_factorization_machine
from skyledger.llm.words import WordSplitter
from skyledger.runtime.scratch import staging

STEM_LETTERS = (4, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` labelled documents are used, sampled by a hash of their id.

    Spark counts their terms and selects the ``max_terms`` most informative. Training then stores one bit per example
    and term: 13 MB by default. ``rank`` is the number of latent factors per term; 0 gives a linear model.
    """

    max_examples: int = 50_000
    max_terms: int = 2048
    rank: int = 8
    steps: int = 1500
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. ``terms`` holds the term hash for each feature of ``machine``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text is toxic.

        Null or empty text is scored as having no known terms. Duplicate texts get the same score.
        """
        score_batch = partial(self._scores, WordSplitter(), pd.Index(self.terms))
        return docs.withColumn(
            "score", map_slices(score_batch, text_or_empty(text_column), "double")
        )

    def _scores(
        self, splitter: WordSplitter, terms: pd.Index, texts: pa.Array
    ) -> pa.Array:
        return pa.array(
            self.machine.probabilities(
                *_lookup_known_terms(splitter, terms, texts), len(texts)
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``, using text features only.

    Labels with a null id or value, or with no matching document, are ignored. Duplicate labels and texts are
    deduplicated and count as toxic if any duplicate is. With no training examples, every score is 0.5.
    """
    splitter = WordSplitter()
    valid_labels = (
        labels.select(id_column, col(label_column).cast("int") == 1)
        .toDF("id", "toxic")
        .dropna()
    )
    sampled_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(
        xxhash64("id", lit(config.seed)), "id"
    ).limit(config.max_examples)
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    with staging(docs.sparkSession) as stage:
        examples = stage(
            texts.join(broadcast(sampled_labels), "id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        term_stats = _select_terms(examples, splitter, config.max_terms)
        terms = term_stats["term"].to_numpy()
        bitmap = map_slices(
            partial(_encode_feature_bitmaps, splitter, pd.Index(terms)),
            col("text"),
            "binary",
        )
        encoded = stage(
            examples.select(
                xxhash64("text").alias("digest"), "toxic", bitmap.alias("bitmap")
            )
        )
        sample = encoded.orderBy("digest").limit(config.max_examples).toArrow()

    bitmaps = np.frombuffer(b"".join(sample["bitmap"].to_pylist()), np.uint8).reshape(
        len(sample), -(-len(terms) // 8)
    )
    penalties = config.penalty * _term_penalties(term_stats, len(sample))
    targets = sample["toxic"].to_numpy().astype(np.float32)
    machine = fit_factorization_machine(
        bitmaps, targets, penalties, config.rank, config.steps, config.seed
    )
    used = machine.used()
    return ToxicityModel(
        terms[used],
        FactorizationMachine(
            machine.bias, machine.weights[used], machine.factors[used]
        ),
    )


def _select_terms(
    examples: DataFrame, splitter: WordSplitter, max_terms: int
) -> pa.Table:
    """Select the top terms by G statistic plus a document frequency bonus, among those in at least two examples.

    Frequent terms get a bonus because a term that is uninformative alone may still be predictive in an interaction.
    """
    total_toxic, total_texts = examples.agg(count_if("toxic"), count("*")).first()
    toxic_rate = (total_toxic + 1) / (total_texts + 2)
    terms = map_slices(partial(_distinct_terms, splitter), col("text"), "array<long>")
    toxic_count = col("toxic")
    text_count = col("texts")

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    return (
        examples.select("toxic", explode(terms).alias("term"))
        .groupBy("term")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("texts"))
        .where(text_count > 1)
        .withColumn(
            "evidence",
            g_contribution(toxic_count, toxic_rate * text_count)
            + g_contribution(text_count - toxic_count, (1 - toxic_rate) * text_count),
        )
        .orderBy(desc(col("evidence") + 100 * text_count / (total_texts + 1)), "term")
        .limit(max_terms)
        .toArrow()
    )


def _term_penalties(term_stats: pa.Table, num_examples: int) -> np.ndarray:
    """Return each term's regularization strength, which grows with gradient noise and shrinks with its G statistic."""
    return (
        np.sqrt(term_stats["texts"].to_numpy())
        / (1 + term_stats["evidence"].to_numpy())
        / max(num_examples, 1)
    )


def _hash_terms(
    splitter: WordSplitter, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems in text order, and the number of hashes per text."""
    words = splitter.split(texts)
    ends = np.stack(
        [
            words.ends,
            *(
                np.minimum(words.starts + stem_length, words.ends)
                for stem_length in STEM_LETTERS
            ),
        ]
    )
    return splitter.hashes(words, ends).view(np.int64).T.ravel(), len(ends) * np.diff(
        words.bounds
    )


def _distinct_terms(splitter: WordSplitter, texts: pa.Array) -> pa.Array:
    terms, counts = _hash_terms(splitter, texts)
    return pa.array(
        map(pd.unique, np.split(terms, offsets(counts)[1:-1])), pa.list_(pa.int64())
    )


def _lookup_known_terms(
    splitter: WordSplitter, known: pd.Index, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs for terms in the vocabulary ``known``, as two arrays."""
    terms, counts = _hash_terms(splitter, texts)
    term_indices = known.get_indexer(terms)
    packed_pairs = np.repeat(np.arange(len(texts)), counts) << 32 | term_indices
    return np.divmod(pd.unique(packed_pairs[term_indices >= 0]), 2**32)


def _encode_feature_bitmaps(
    splitter: WordSplitter, known: pd.Index, texts: pa.Array
) -> pa.Array:
    has_term = np.zeros((len(texts), len(known)), bool)
    has_term[_lookup_known_terms(splitter, known, texts)] = True
    return pa.array(map(bytes, np.packbits(has_term, axis=1)), pa.binary())
