"""Helpers for building small test corpora, and reference implementations shared by the operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "no break and wide\x1fspaces",
    "nul \x00 emoji 😀 CJK 日本語のテキスト mark ▁x é İ ΟΔΟΣ ß",
    "<s> </s> <unk> <0x41> it's.<|endoftext|>, <|ENDOFTEXT|> 1,234.5 a.'s",
    "same line\nsame line\n \n \nsame line\r\nsame line",
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    *"row id key tie range start rank cell block digest node name weight vector counts count keeper links".split(),
    *("_salt", "_slice", "a.b", "back`tick", "with space"),
]

_SYLLABLES = tuple("ba do ki lu me no pa ri so tu ve wa".split())


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and a single language and source, unless ``columns`` overrides them."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    return spark.createDataFrame(pa.table(defaults | columns, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Iterable[dict]) -> None:
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows} == {
        tuple(CONFLICTING_COLUMNS)
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))
