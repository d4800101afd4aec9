import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from skyledger.llm.batches import map_slices
from skyledger.llm.salting import SaltedRows
from skyledger.llm.words import WordSplitter
from tests.compare import settings, collect_sorted
from tests.llm.corpus import documents

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_salted_join_distributes_hot_key_without_replicating_rare_keys(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        salted = SaltedRows(skewed_df, ["key"], ["id"])
        counts_df = salted.groups(F.count("*").alias("size"))
        joined_df = salted.join(counts_df)
        assert collect_sorted(joined_df.groupBy("size").count()) == [
            (1, 900),
            (8100, 8100),
        ]
        assert (
            max(
                count
                for _, count in collect_sorted(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 8100 / 2
        )
        assert salted.copies(counts_df).count() == 900 + int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def test_slices_respect_size_limit_except_for_oversized_rows(spark):
    docs_df = documents(
        spark, enumerate(["aaaa", "bbbb", "cc", "d", "e" * 50, "", "f"])
    ).coalesce(1)
    rows_in_slice = map_slices(
        lambda batch: pa.array([len(batch)] * len(batch)), col("text"), "long", size=10
    )
    assert [size for _, size in collect_sorted(docs_df, "doc_id", rows_in_slice)] == [
        3,
        3,
        3,
        1,
        1,
        2,
        2,
    ]


def test_word_hashes_ignore_case_and_position():
    splitter = WordSplitter()
    words = splitter.split(pa.array(["Été, x2—ÉTÉ", "", "éte\0été"]))
    title_hash, other_hash, upper_hash, unaccented_hash, lower_hash = splitter.hashes(
        words
    )
    assert words.bounds.tolist() == [0, 3, 3, 5]
    assert (
        title_hash == upper_hash == lower_hash
        and len({title_hash, other_hash, unaccented_hash}) == 3
    )
