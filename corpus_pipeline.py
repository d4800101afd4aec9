"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skyledger.llm.bpe import BpeTokenizer
from skyledger.llm.columns import WORD_PATTERN, unique_column_name
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.line_dedup import deduplicate_line_runs
from skyledger.llm.quality import drop_rejected
from skyledger.llm.queries import encode_and_decode, read_corpus_table
from skyledger.llm.simhash import SimHashConfig, drop_near_duplicates
from skyledger.runtime.scratch import materialize, staging


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts fail as too short; duplicates are treated alike."""
    return drop_rejected(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. Unmodified documents are kept, even if their text is null or empty.
    """
    deleted_count_col = unique_column_name(docs, "deleted_lines")
    is_unchanged = col(deleted_count_col) == 0
    deduped_df = deduplicate_line_runs(docs, count_column=deleted_count_col).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.drop(deleted_count_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a decoded-text digest per row. Null text yields no tokens."""
    return encode_and_decode(docs, BpeTokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor never recomputes
    an earlier stage. Only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with staging(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
