"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints, using pigeonring filtering.

The principle is from Qin and Xiao, "Pigeonring" (2018). Split the bits into a ring of m segments. If two
fingerprints differ in at most d bits, there is a segment from which every chain of l consecutive segments has
at most l * d / m differing bits. With m = d + 1, a chain of length one must match exactly, so that segment serves
as a bucket key. Longer chains then prune a bucket's candidate pairs before all 64 bits are compared.

An oversized bucket is split instead of searched. Its members share the bucket's bits, so they can differ only in
the remaining bits, which form a new ring. This repeats until every bucket is small, without missing any match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from skyledger.llm.batches import map_slices, offsets
from skyledger.llm.columns import document_key, text_or_empty, unique_column_name
from skyledger.llm.salting import SaltedRows
from skyledger.operators.graph import connected_components
from skyledger.runtime.scratch import Materializer, materialize, staging

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: fingerprints use ``shingle_words``-word shingles and match within ``max_distance`` bits.

    Buckets with more than ``bucket_size`` fingerprints are split again, which affects performance but not the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise ValueError(
                "a shingle needs a word, and max_distance must be from 0 to 15"
            )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms one shingle.
    Null or blank text has fingerprint zero, which is matched like any other. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, so a tie gives 0. Duplicate rows are preserved. Null ids are kept,
    and ``component_id`` is null only for a group with no non-null ids.
    """
    grouped = _with_group_representative(docs, config, id_column, text_column)
    return grouped.select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each of the :func:`near_duplicate_groups`.

    Ties on id are broken by a hash of the text, then by a hash of the other columns.
    """
    key_column = unique_column_name(docs, "document")
    rank_column = unique_column_name(docs, "rank")
    grouped = _with_group_representative(docs, config, id_column, text_column)
    representatives = materialize(
        grouped.filter("document = first")
        .select(col("document").alias(key_column))
        .distinct()
    )
    tiebreaker = xxhash64(struct("*").dropFields(text_column).cast("string"))
    # With identical key types, the inner join reuses the window's partitioning, so the texts are shuffled only once.
    join_key = document_key(id_column, text_column).cast(
        representatives.schema[key_column].dataType
    )
    ranked = docs.withColumns({key_column: join_key, rank_column: tiebreaker})
    ranked = ranked.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(rank_column)),
    )
    return (
        ranked.filter(col(rank_column) == 1)
        .join(representatives, key_column)
        .drop(key_column, rank_column)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the SimHash of each UTF-8 encoded text as a signed 64-bit integer."""
    votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for row_votes, text in zip(votes, texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        for hashes in batched(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), 2**14 - 1
        ):
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            row_votes += 2 * bits.sum(axis=0, dtype=np.int16) - len(hashes)
    return pa.array(np.packbits(votes > 0).view("<i8"))


def _with_group_representative(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and its group's smallest key as ``first``.

    Fingerprints are deduplicated before the search.
    """
    text = text_or_empty(text_column).cast("binary")
    fingerprint = map_slices(
        partial(fingerprints, shingle_words=config.shingle_words), text, "long"
    )
    with staging(docs.sparkSession) as stage:
        fingerprinted = stage(
            docs.select(document_key(id_column, text_column), fingerprint).toDF(
                "document", "fingerprint"
            )
        )
        roots = connected_components(
            find_spanning_edges(
                fingerprinted.select("fingerprint").distinct(), config, stage
            )
        )
        salted = SaltedRows(fingerprinted, ["fingerprint"], ["document"])
        with_roots = salted.join(
            salted.groups().join(roots.toDF("fingerprint", "root"), "fingerprint"),
            "left",
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
    members = SaltedRows(with_roots, ["root"], ["document"])
    return members.join(members.groups(F.min("document").alias("first")))


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    config: SimHashConfig,
    stage: Materializer = materialize,
) -> DataFrame:
    """Return (later, earlier) edges with the same connected components as all matching ``fingerprint`` pairs.

    Each bucket emits fewer edges than it has members, however many of its pairs match.
    """
    buckets = reduce(
        DataFrame.union,
        _iter_small_buckets(stage(distinct_fingerprints), config, stage),
    )
    members = collect_list(struct("fingerprint", "rest", "width")).alias("members")
    candidate_buckets = (
        buckets.groupBy("bucket").agg(members).filter(size("members") > 1)
    )
    search = partial(_search_buckets, max_distance=config.max_distance)
    edges = map_slices(
        search, col("members"), "array<struct<later: long, earlier: long>>", size=2**14
    )
    return candidate_buckets.select(inline(edges))


def _iter_small_buckets(
    distinct_fingerprints: DataFrame, config: SimHashConfig, stage: Materializer
) -> Iterator[DataFrame]:
    """Yield the rows of the buckets that are small enough to search, one DataFrame per split level.

    Splitting also stops when fewer bits remain than there are segments, as so few bits allow few distinct values.
    """
    num_segments = config.max_distance + 1
    remaining_bits = FINGERPRINT_BITS
    df = distinct_fingerprints.withColumns(
        {"bucket": lit(0).cast("long"), "rest": col("fingerprint")}
    )
    while True:
        df = _bucket_by_each_segment(df, remaining_bits, num_segments)
        remaining_bits -= remaining_bits // num_segments
        salted = SaltedRows(df, ["bucket"], ["fingerprint"])
        oversized = stage(
            salted.groups(F.count("*").alias("size")).filter(
                col("size") > config.bucket_size
            )
        )
        if remaining_bits < num_segments or oversized.isEmpty():
            yield df
            return
        yield salted.join(oversized, "left_anti").select(df.columns)
        df = stage(salted.join(oversized, "left_semi"))


def _bucket_by_each_segment(
    df: DataFrame, remaining_bits: int, num_segments: int
) -> DataFrame:
    """Emit one row per segment of ``rest``, hashing it into ``bucket`` and repacking the others in ring order."""
    width = remaining_bits // num_segments

    def extract_bits(offset: int, count: int) -> Column:
        return shiftrightunsigned(
            shiftleft("rest", FINGERPRINT_BITS - offset - count),
            FINGERPRINT_BITS - count,
        )

    ring = [extract_bits(i * width, width) for i in range(num_segments)]
    remainder = (
        extract_bits(num_segments * width, remaining_bits % num_segments)
        if remaining_bits % num_segments
        else lit(0).cast("long")
    )

    def build_rotation(start: int) -> Column:
        other_segments = [*ring[start + 1 :], *ring[:start], remainder]
        rest = reduce(
            Column.bitwiseOR,
            (shiftleft(segment, i * width) for i, segment in enumerate(other_segments)),
        )
        return struct(
            xxhash64("bucket", lit(start), ring[start]).alias("bucket"),
            rest.alias("rest"),
        )

    rotations = inline(array(*map(build_rotation, range(num_segments))))
    return df.select("fingerprint", rotations, lit(width).alias("width"))


def _search_buckets(buckets: pa.Array, max_distance: int) -> pa.Array:
    """Return, for each bucket, edges to the smallest fingerprint of each component from its other members."""
    values, rest_bits, widths = (
        field.to_numpy() for field in buckets.flatten().flatten()
    )
    bucket_offsets = offsets(buckets.value_lengths().to_numpy())
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    matched_pairs = [np.empty((2, 0), np.int64)]
    indices = np.arange(len(values))
    for gap in range(1, np.diff(bucket_offsets).max()):
        indices = indices[indices + gap < bucket_ends[indices]]
        candidates = indices[
            within_chain_budgets(
                rest_bits[indices] ^ rest_bits[indices + gap],
                widths[indices],
                max_distance,
            )
        ]
        matches = candidates[
            np.bitwise_count(
                (values[candidates] ^ values[candidates + gap]).view(np.uint64)
            )
            <= max_distance
        ]
        matched_pairs.append(np.stack([matches, matches + gap]))
    min_values = _min_connected_values(values, *np.concatenate(matched_pairs, axis=1))
    source_indices = np.flatnonzero(min_values != values)
    edges = pa.StructArray.from_arrays(
        [values[source_indices], min_values[source_indices]], ["later", "earlier"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(source_indices, bucket_offsets).astype(np.int32), edges
    )


def within_chain_budgets(
    diff_bits: np.ndarray, widths: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs where every chain from the bucket segment is within its share of ``max_distance``.

    ``diff_bits`` holds the XOR of the segments after the bucket segment, with the nearest in the lowest bits.
    """
    num_segments = max_distance + 1
    candidates = np.arange(len(diff_bits))
    for length in range(2, num_segments):
        chain = (
            diff_bits[candidates]
            & (np.int64(1) << (length - 1) * widths[candidates].astype(np.int64)) - 1
        )
        candidates = candidates[
            np.bitwise_count(chain) <= length * max_distance // num_segments
        ]
    return candidates


def _min_connected_values(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of each value's connected component, given edges between indices ``left`` and ``right``."""
    roots = np.arange(len(values))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    min_values = values.copy()
    np.minimum.at(min_values, roots, values)
    return min_values[roots]
