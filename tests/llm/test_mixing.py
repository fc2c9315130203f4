from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_rows,
    words_of,
)
from wardflow.llm.mixing import Mixture, cyclic_weights, fixed_weights, split_quotas
from wardflow.llm.queries import mix_document_sources


def test_sample_sources_meet_target_sizes(spark, small_data):
    rows = collect_rows(mix_document_sources(spark, small_data))
    docs = corpus.read_table_rows(small_data, "documents")
    sizes = sorted((doc["doc_id"], len(words_of(doc["text"]))) for doc in docs)
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sizes
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(by_source))}
    for source, group in by_source.items():
        target = (
            sum(row["size"] for row in rows) * weights[source] / sum(weights.values())
        )
        assert (group[0]["source_size"], group[0]["target"]) == (
            sum(row["size"] for row in group),
            pytest.approx(target),
        )
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        epochs = {row["taken"] / row["size"] for row in group}
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_redistributes_excess_quota_and_produces_balanced_shuffled_shards(spark):
    # Source a is capped at 300 of the 10,000 words. Redistributing its excess raises b from 2,000 to above its cap of
    # 2,400, so the null source gets the remainder.
    sources = ["a"] * 10 + ["b"] * 80 + [None] * 810 + ["unlisted"] * 100
    docs = make_documents_df(spark, [prose(n, 10) for n in range(1000)], source=sources)
    weights = fixed_weights({"a": 5, "b": 2, None: 3})
    mixture = Mixture(docs, weights, shards=5, blocks_per_shard=20)
    targets = {row.source: row.target for row in mixture.sources.table.collect()}
    assert targets == pytest.approx({"a": 300, "b": 2400, None: 7300, "unlisted": 0})

    rows = collect_rows(mixture.draw())
    assert Counter(row["source"] for row in rows) == {"a": 30, "b": 240, None: 730}
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == 1000
    assert all(
        175 <= size <= 225 for size in Counter(row["shard"] for row in rows).values()
    )
    assert rows == sorted(rows, key=lambda row: (row["shard"], row["order"]))
    assert sum(a["source"] != b["source"] for a, b in zip(rows, rows[1:])) > 300
    assert rows == collect_rows(
        Mixture(docs.repartition(7), weights, shards=5, blocks_per_shard=20).draw()
    )


def test_split_quotas_preserves_totals_and_has_hypergeometric_variance(spark):
    quotas = {"a": 3000, "b": 1000, None: 1003}
    num_shards = 250
    leaves = collect_rows(
        split_quotas(
            spark.createDataFrame(list(quotas.items()), "source string, quota bigint"),
            num_shards,
        )
    )
    draws, totals = defaultdict(list), Counter()
    for leaf in leaves:
        draws[leaf["source"]] += range(
            leaf["first_draw"], leaf["first_draw"] + leaf["quota"]
        )
        totals[leaf["shard"]] += leaf["quota"]
    assert {source: sorted(indices) for source, indices in draws.items()} == {
        s: list(range(q)) for s, q in quotas.items()
    }
    assert (set(totals), set(totals.values())) == (set(range(num_shards)), {20, 21})
    variance = np.var([leaf["quota"] for leaf in leaves if leaf["source"] == "a"])
    assert variance == pytest.approx(20 * 0.6 * 0.4, rel=0.25)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), "twice", "twice", "no id"]
    sources = ["wordless"] * 3 + [None] * (len(texts) - 3)
    docs = make_documents_df(
        spark, texts, doc_id=[*range(len(texts) - 3), 99, 99, None], source=sources
    )
    rows = collect_rows(
        Mixture(
            corpus.with_conflicting_columns(docs),
            cyclic_weights([1, 2]),
            scale=2,
            shards=1,
        ).draw()
    )
    assert Counter(row["text"] for row in rows) == Counter(texts[3:] * 2)
    corpus.assert_conflicting_columns_preserved(rows)


def test_duplicate_rows_are_reported_separately_within_epoch_limit(spark, tmp_path):
    texts = ["twice over", "twice over", "no id", prose(0, 100)]
    docs = make_documents_df(
        spark, texts, doc_id=[1, 1, None, 2], source=["small", "small", "small", None]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(mix_document_sources(spark, str(tmp_path)))
    assert Counter((row["doc_id"], row["taken"]) for row in rows) == {
        (1, 6): 2,
        (None, 6): 1,
        (2, 100): 1,
    }


def test_handles_empty_input(spark):
    assert (
        collect_rows(Mixture(make_documents_df(spark, []), cyclic_weights([1])).draw())
        == []
    )
