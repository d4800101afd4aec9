"""Predefined jobs over the text tables in a data directory. Each takes ``(spark, data_dir)`` and reads full tables.

The tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Long outputs are reported as SHA-256 digests;
use the underlying operators to get the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    zeroifnull,
)

from skyledger.llm import quality
from skyledger.llm.bpe import BpeTokenizer
from skyledger.llm.decontamination import flag_contamination
from skyledger.llm.html_extraction import extract_main_text
from skyledger.llm.line_dedup import deduplicate_line_runs
from skyledger.llm.secret_scan import PLAIN_KINDS, scan_secrets
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.token_counts import length_histogram
from skyledger.llm.toxicity import fit_toxicity
from skyledger.sources.inputs import table_path

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and matches as ``item_id:start:end:edits``."""
    return flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        _format_structs(col("leaks"), "item_id", "start", "end", "edits").alias(
            "leaks"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five quality counts per document, plus ``base_failed`` (too short or too repetitive) and ``kept``."""
    measured = quality.measure(_read_documents(spark, data_dir), REPORTED_MEASURES)
    counts = {name: col(name) for name in REPORTED_MEASURES}
    base_failed = quality.RULES["too_short"](counts) | quality.RULES[
        "repeated_phrases"
    ](counts)
    evaluated = quality.apply_quality_rules(
        measured, quality.Cascade(quality.RULES, measured=REPORTED_MEASURES)
    )
    return evaluated.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate line runs removed, and the number of deleted lines and code points."""
    docs = _read_documents(spark, data_dir).withColumn("chars_before", length("text"))
    deleted_chars = (
        zeroifnull(col("chars_before") - length("text"))
        .cast("long")
        .alias("n_deleted_chars")
    )
    return deduplicate_line_runs(docs).select(
        "doc_id", "text", "n_deleted_lines", deleted_chars
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by plain kind, a digest of their spans, and all ``kind:start:end`` spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        sha2(
            _format_structs(filter_by_kind(*PLAIN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per token length, the document count, corpus totals, quantile, and tokens kept if truncating there."""
    return length_histogram(_read_documents(spark, data_dir), BpeTokenizer())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    encoded = encode_and_decode(_read_documents(spark, data_dir), BpeTokenizer())
    ids_digest = sha2(array_join(col("token_ids").cast("array<string>"), " "), 256)
    return encoded.select(
        "doc_id", "n_tokens", ids_digest.alias("ids_sha256"), "decoded_sha256"
    )


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded_sha256`` (the decoded text's digest) per row."""
    return tokenizer.round_trip(docs).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, joining each struct's ``fields`` with colons."""
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
