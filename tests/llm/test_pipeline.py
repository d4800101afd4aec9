import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from skyledger.llm.bpe import BpeTokenizer
from tests.compare import collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    add_conflicting_columns,
)

PASSAGE = generate_sentence("passage", 60)
ITEM = generate_sentence("item", 25)
ESSAY = generate_sentence("essay", 5000)
CORPUS = [
    (1, f"{generate_sentence(1, 60)}\n{PASSAGE}"),
    (2, f"{PASSAGE}\n{generate_sentence(2, 60)}"),
    (3, "Too short."),
    (4, None),
    (5, f"{generate_sentence(1, 60)}\n{PASSAGE}"),
    (6, ESSAY),
    (7, f"{ESSAY} postscript"),
    (8, f"{generate_sentence(8, 40)} {ITEM}"),
    (9, generate_sentence(9, 60)),
    (9, generate_sentence(9, 60)),
    (None, generate_sentence(10, 60)),
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs_df = add_conflicting_columns(documents(spark, CORPUS)).withColumns(
        {
            "n_chars": length("text").cast("long"),
            "n_deleted_lines": lit("mine"),
            "kept": lit("mine"),
        }
    )
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs_df, data_dir)
        assert result.dtypes == docs_df.dtypes
        result.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
        )
    assert doc_ids_per_stage == [
        [1, 2, 5, 6, 7, 8, 9, 9, None],
        [1, 2, 6, 7, 8, 9, 9, None],
        [1, 2, 6, 8, 9, None],
        [1, 2, 6, 9, None],
    ]
    assert collect_sorted(docs_df.filter("doc_id = 2"), "text", "n_chars") == [
        (generate_sentence(2, 60), len(generate_sentence(2, 60)))
    ]
    assert_conflicting_columns_unchanged(docs_df)


@pytest.mark.parametrize("rows", [CORPUS[:2], []], ids=["two documents", "none"])
def test_pipeline_tokenizes_cleaned_documents(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    expected = (
        BpeTokenizer()
        .ids(pa.array([CORPUS[0][1], generate_sentence(2, 60)]))
        .to_pylist()[: len(rows)]
    )
    assert collect_sorted(
        corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids"
    ) == list(enumerate(expected, 1))
