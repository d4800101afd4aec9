"""Run the built-in jobs on the sample tables and check each against independently computed results."""

import hashlib
import html
import os
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries, queries_sql
from skyledger.llm.bpe import DEFAULT_VOCABULARY
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.test_simhash import (
    find_close_pairs_brute_force,
    find_reference_components,
    plain_fingerprint,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize("job", [queries.quality_verdicts, queries.deduplicated_lines])
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(getattr(queries_sql, job.__name__.upper()))
    result = job(spark, sample_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_contamination_flags_all_exact_matches_and_no_unrelated_documents(
    spark, sample_dir, texts
):
    items = read_column_by_id(sample_dir, "benchmark", "text").values()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    flagged_ids = {doc_id for (doc_id,) in collect_sorted(contaminated_df, "doc_id")}
    assert exact_match_ids and exact_match_ids <= flagged_ids
    for doc_id in flagged_ids - exact_match_ids:
        assert any(
            item[i : i + 30] in texts[doc_id]
            for item in items
            for i in range(len(item) - 30)
        )


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    groups = find_reference_components(
        range(len(ids)), find_close_pairs_brute_force(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[i] % 2**64:016x}", ids[groups[i]])
        for i, doc_id in enumerate(ids)
    ]
    assert collect_sorted(queries.simhash_groups(spark, sample_dir)) == expected


def test_secret_findings_report_spans_counts_and_digests(spark, sample_dir, texts):
    rows = queries.secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{16,}", texts[row.doc_id])
        ]
        assert re.findall(r"hex:\d+:\d+", row.spans) == hex_spans and row.n_hex == len(
            hex_spans
        )
        assert (row.n_assign, row.n_access) == (
            row.spans.count("assign"),
            row.spans.count("access"),
        )
        assert row.base_sha256 == digest(row.spans)


def test_toxicity_model_meets_precision_and_recall_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fp, fn = (
        predictions_and_labels.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert tp / (tp + fp) > 0.9 and tp / (tp + fn) > 0.8


def test_token_digests_and_totals_match_reference_tokenizer(spark, sample_dir, texts):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encoded = [
        encoding.ids
        for encoding in reference.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    assert collect_sorted(queries.token_digests(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(texts, encoded)
    ]
    totals_df = (
        queries.token_length_histogram(spark, sample_dir)
        .select("total_docs", "total_tokens")
        .distinct()
    )
    assert collect_sorted(totals_df) == [(len(texts), sum(map(len, encoded)))]


def test_page_texts_match_sample_articles(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_column_by_id(sample_dir, "pages", "html")
    expected = [
        (page_id, extract_article_text(page), len(extract_article_text(page)))
        for page_id, page in pages.items()
    ]
    assert (
        collect_sorted(
            queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
