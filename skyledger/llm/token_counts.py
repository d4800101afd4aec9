"""Compute exact token count statistics from a single histogram of tokenized document lengths.

A corpus of T tokens has fewer than sqrt(2 * T) distinct lengths, so the histogram stays small regardless of the
number of documents, and each task shuffles one row per length.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    lit,
)

from skyledger.llm.bpe import BaseTokenizer
from skyledger.runtime.scratch import materialize

_LENGTHS_PER_BLOCK = 2**16


def length_histogram(
    docs: DataFrame, tokenizer: BaseTokenizer, text_column: str = "text"
) -> DataFrame:
    """Return one row per tokenized length, with the columns described in :func:`with_suffix_sums`.

    Every row is counted on its full text, including duplicates. Null or empty text has length 0.
    """
    lengths = docs.select(tokenizer.length(text_column).alias("n_tokens"))
    return with_suffix_sums(
        materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to a table of distinct lengths ``n_tokens`` and their document counts ``n_docs``:

    - ``docs_at_least`` and ``tokens_at_least``: document and token counts for documents of at least this length;
    - ``total_docs`` and ``total_tokens``;
    - ``quantile``: the fraction of documents of at most this length;
    - ``truncated_tokens``: the total token count if every document is truncated to this length;
    - ``limit_from``: the next shorter length plus one. Each context limit from there up to this length keeps
      ``docs_at_least`` more tokens than the previous limit, so the rows cover every limit.

    Sums are computed per block of lengths first. Only the block totals, at most 32,768 rows, go to a single task.
    """
    blocks = counts.withColumns(
        {
            "block": floor(col("n_tokens") / _LENGTHS_PER_BLOCK),
            "tokens": col("n_tokens") * col("n_docs"),
        }
    )
    global_window = Window.partitionBy(isnull("block")).orderBy(desc("block"))
    preceding_window = global_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = blocks.groupBy("block").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    block_offsets = block_totals.select(
        "block",
        coalesce(F.sum("docs").over(preceding_window), lit(0)).alias("docs_above"),
        coalesce(F.sum("tokens").over(preceding_window), lit(0)).alias("tokens_above"),
        lead("longest", 1, -1).over(global_window).alias("longest_below"),
        F.sum("docs").over(unbounded_window).alias("total_docs"),
        F.sum("tokens").over(unbounded_window).alias("total_tokens"),
    )
    block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = blocks.join(block_offsets, "block").select(
        "n_tokens",
        "n_docs",
        (col("docs_above") + F.sum("n_docs").over(block_window)).alias("docs_at_least"),
        (col("tokens_above") + F.sum("tokens").over(block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
        (coalesce(lead("n_tokens").over(block_window), "longest_below") + 1).alias(
            "limit_from"
        ),
    )
    return suffix_sums.withColumns(
        {
            "quantile": expr("(total_docs - docs_at_least + n_docs) / total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_at_least + n_tokens * docs_at_least"
            ),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``cut_docs`` after truncating documents to each ``context_limit``."""
    is_longest = col("docs_at_least") == col("n_docs")
    matching_limits = F.filter(
        lit(sorted(set(limits))).cast("array<long>"),
        lambda limit: (limit >= col("limit_from"))
        & ((limit <= col("n_tokens")) | is_longest),
    )
    lost_tokens = expr(
        "greatest(tokens_at_least - least(context_limit, n_tokens) * docs_at_least, 0)"
    )
    return histogram.withColumn("context_limit", explode(matching_limits)).select(
        "context_limit",
        (col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        expr("docs_at_least - if(context_limit < n_tokens, 0, n_docs)").alias(
            "cut_docs"
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability ``share``, the smallest ``n_tokens`` covering at least that fraction of documents."""
    shorter_docs = col("total_docs") - col("docs_at_least")
    decimal_probabilities = array(
        *(lit(Decimal(str(p))) for p in sorted(set(probabilities)))
    ).cast("array<decimal(13, 12)>")
    matching_probabilities = F.filter(
        decimal_probabilities,
        lambda p: greatest(ceil(p * col("total_docs")), lit(1)).between(
            shorter_docs + 1, shorter_docs + col("n_docs")
        ),
    )
    return histogram.select(
        explode(matching_probabilities.cast("array<double>")).alias("share"), "n_tokens"
    )
