import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, collect_rows
from wardflow.llm.queries import shard_documents
from wardflow.llm.sharding import assign_shards, write_shards


def assert_balanced(
    rows: list[dict], num_shards: int, max_item_size: int | None = None
) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    mean = sizes.total() / num_shards
    tolerance = max(0.02 * mean, max_item_size or max(row["size"] for row in rows))
    assert set(sizes) <= set(range(num_shards))
    assert all(abs(sizes[shard] - mean) <= tolerance for shard in range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_shards_sample_documents_evenly_without_python_udfs(spark, small_data):
    result = shard_documents(spark, small_data)
    rows = collect_rows(result)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in corpus.read_table_rows(small_data, "documents")
    }
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert actual == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_balanced(rows, 16)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_splits_hot_key_across_shards_and_colocates_small_groups(spark):
    hot_text = prose(0, 20)
    rows = collect_rows(
        assign_shards(
            make_documents_df(
                spark, [hot_text] * 2000 + [prose(1 + n // 2, 20) for n in range(4000)]
            ),
            8,
        )
    )
    assert_balanced(rows, 8)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert len(shards_by_text.pop(hot_text)) >= 3
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_written_shards_follow_key_order_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs = make_documents_df(spark, [prose(n, 1 + n % 40) for n in range(900)])
    write_shards(assign_shards(docs, 5, key=F.col("doc_id")), str(tmp_path / "shards"))
    written_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    )
    assert [row["doc_id"] for row in written_rows] == list(range(900))
    assert written_rows == collect_rows(
        assign_shards(docs.repartition(7), 5, key=F.col("doc_id")).orderBy("doc_id")
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, "twice", "twice", "no id"]
    docs = make_documents_df(
        spark, texts, doc_id=[*range(len(texts) - 3), 99, 99, None]
    ).withColumn("SHARD", F.lit("old"))
    rows = collect_rows(assign_shards(corpus.with_conflicting_columns(docs), 4))
    assert Counter((r["text"], r["size"]) for r in rows) == Counter(
        (t, len((t or "").encode()) + 1) for t in texts
    )
    assert "SHARD" not in rows[0]
    assert_balanced(rows, 4)
    corpus.assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert collect_rows(assign_shards(make_documents_df(spark, []), 4)) == []
