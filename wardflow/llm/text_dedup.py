"""Near-duplicate text detection using BagMinHash LSH, with candidates verified by exact weighted Jaccard similarity.

Exact duplicates are removed first. Texts that share an LSH bucket are then compared in two passes (see ``tiles``). The
first compares the texts in each chunk with each other and with their pivot (the ``home`` column), which clusters any
number of close duplicates in linear time. The second compares the remaining candidate pairs. Only texts that share a
bucket are ever shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrays import (
    to_list_array,
    find_connected_components,
    get_segment_ids,
    mix64,
)
from wardflow.llm.bagminhash import ShingleBags, build_shingle_bags, compute_signatures
from wardflow.llm.batches import map_groups, map_texts, sanitize_text
from wardflow.llm.columns import pack_rows, unpack_rows
from wardflow.llm.duplicates import (
    class_id,
    find_class_representatives,
    content_digest,
    deduplicate_by_digest,
    is_representative,
    content_key,
)
from wardflow.llm.tiles import assign_pivots, split_tile, assign_chunks, plan_tiles
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.sources.scratch import materialize, materialize_and_count


@dataclass(frozen=True)
class TextDeduplicator:
    """Groups rows into duplicate classes by ``text``, identifying each class by its smallest ``doc_id``.

    Two texts are linked if their multisets of ``shingle_words``-word shingles have a weighted Jaccard similarity of at
    least ``threshold``. Each connected component is a class. Links have no false positives. With the default bands, one
    in 20,000 pairs exactly at the threshold shares no bucket and may be missed; the rate is far lower above it. Each
    task holds two chunks of about ``chunk_texts`` texts or ``chunk_shingles`` shingles each; no data is truncated.

    A text shorter than one shingle matches only texts with the same words. Null, empty and blank texts form one class.
    Ties are broken by smallest id, nulls last, so a class id is null only if all ids in the class are null. Empty input
    produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    chunk_texts: int = 1000
    chunk_shingles: int = 500_000
    seed: int = 0

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` and ``kept`` columns to ``docs``. Rows with the same id and text get the same values."""
        return unpack_rows(
            self._classified(docs), class_id=class_id(), kept=is_representative()
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unmodified row per duplicate class."""
        rows = self._classified(docs)
        representatives = rows.where(F.col("keeper") == content_key()).dropDuplicates(
            ["digest"]
        )
        return unpack_rows(rows.where("keeper IS NULL").unionByName(representatives))

    def _classified(self, docs: DataFrame) -> DataFrame:
        text = sanitize_text("text")
        rows = pack_rows(
            docs,
            id=F.col("doc_id").cast("bigint"),
            text=text,
            digest=content_digest(text),
        )
        unique_docs = materialize(
            deduplicate_by_digest(rows.withColumn("signed", self._sign()), "signed")
        )
        representatives = find_class_representatives(
            unique_docs, self._links(rows, unique_docs)
        )
        return LookupTable(representatives, ["digest"]).join(rows, "left")

    def _links(self, rows: DataFrame, unique_docs: DataFrame) -> DataFrame:
        shared_buckets = self._shared_buckets(unique_docs)
        pivot_chunks = assign_chunks(materialize(assign_pivots(shared_buckets)), "home")
        candidates = LookupTable(
            pivot_chunks.join(unique_docs.select("node", "name"), "node"), ["name"]
        )
        texts = materialize(
            candidates.join(
                rows.select(content_key().alias("name"), "text")
            ).dropDuplicates(["name"])
        )

        pivot_links, unsettled_count = materialize_and_count(
            self._compare(_build_pivot_tiles(texts)), "NOT settled"
        )
        side = F.xxhash64("home", "settled").alias("side")
        sides = pivot_links.where("NOT is_guest").select(
            "node", "weight", "settled", side
        )
        if unsettled_count:
            sides = materialize(
                sides.join(
                    self._loners(shared_buckets, sides, texts), "node", "left_anti"
                )
            )
        tiles = lookup_join(plan_tiles(shared_buckets, sides), texts, ["node"])
        remaining_links = self._compare(tiles.withColumn("is_guest", F.lit(False)))
        return pivot_links.unionByName(remaining_links)

    def _sign(self) -> Column:
        shingle_words = self.shingle_words
        bands = self.bands
        band_slots = self.band_slots
        seed = self.seed

        def compute_lsh_buckets(texts: pa.Array) -> pa.StructArray:
            bags = build_shingle_bags(texts, shingle_words)
            slots = mix64(compute_signatures(bags, bands * band_slots, seed))
            buckets = slots.reshape(-1, band_slots).sum(axis=1).view(np.int64)
            buckets_per_text = to_list_array(buckets, bands * np.arange(len(texts) + 1))
            return pa.StructArray.from_arrays(
                [bags.sizes, buckets_per_text], ["size", "buckets"]
            )

        return map_texts(
            compute_lsh_buckets, "text", "size bigint, buckets array<bigint>"
        )

    def _shared_buckets(self, unique_docs: DataFrame) -> DataFrame:
        weight = F.expr(
            f"least(greatest(signed.size / {self.chunk_shingles}, 1 / {self.chunk_texts}), 1)"
        )
        memberships = unique_docs.select(
            "node", weight.alias("weight"), F.explode("signed.buckets").alias("bucket")
        )
        bucket_sizes = (
            memberships.groupBy("bucket")
            .agg(F.count("*").alias("members"))
            .where("members > 1")
        )
        return materialize(lookup_join(memberships, bucket_sizes, ["bucket"]))

    def _loners(
        self, shared_buckets: DataFrame, sides: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return unsettled nodes that cannot reach the threshold because too many shingles occur in no other candidate.

        A passage quoted by many unrelated texts creates a hot bucket. Pruning these nodes avoids comparing every pair.
        """
        shingle_words = self.shingle_words

        def extract_shingles(batch: pa.Array) -> pa.ListArray:
            values, offsets = build_shingle_bags(batch, shingle_words).as_sets()
            return to_list_array(values.view(np.int64), offsets)

        unsettled_nodes = sides.where("NOT settled").select("node")
        unsettled_buckets = (
            shared_buckets.join(unsettled_nodes, "node").select("bucket").distinct()
        )
        candidates = texts.join(
            lookup_join(shared_buckets, unsettled_buckets, ["bucket"]),
            "node",
            "left_semi",
        )
        shingles = candidates.select(
            "node",
            map_texts(extract_shingles, "text", "array<bigint>").alias("elements"),
        ).select(
            "node",
            F.size("elements").alias("size"),
            F.explode_outer("elements").alias("element"),
        )
        node_aggs = (F.min(name).alias(name) for name in ("node", "size"))
        doc_freqs = shingles.groupBy("element").agg(
            F.count("*").alias("holders"), *node_aggs
        )
        unshared_counts = doc_freqs.where("holders = 1").groupBy("node", "size").count()
        return unshared_counts.where(
            F.expr("(size - count) / size") < self.threshold
        ).join(unsettled_nodes, "node")

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Find the connected components of each tile and return each row with its component's ``root``.

        A row is ``settled`` if it is connected to its pivot or its pivot group has only one chunk.
        """
        shingle_words = self.shingle_words
        threshold = self.threshold
        passthrough_cols = ["node", "name", "weight", "home", "is_guest"]

        def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
            roots = find_connected_components(
                _compute_link_matrix(
                    build_shingle_bags(tile["text"], shingle_words),
                    *split_tile(tile),
                    threshold,
                )
            )
            connected_to_pivot = np.isin(
                roots, roots[tile["node"].to_numpy() == tile["home"].to_numpy()]
            )
            settled = connected_to_pivot | (tile["chunks"].to_numpy() == 1)
            result_cols = {"root": tile["name"].take(roots), "settled": settled}
            return pa.record_batch(
                {name: tile[name] for name in passthrough_cols} | result_cols
            )

        schema = tiles.selectExpr(
            *passthrough_cols, "name AS root", "true AS settled"
        ).schema.toNullable()
        return map_groups(
            tiles.select(*passthrough_cols, "tile", "half", "chunks", "text"),
            "tile",
            compare_tile,
            schema,
        )


def _build_pivot_tiles(texts: DataFrame) -> DataFrame:
    """Build one tile per chunk of each pivot group, replicating the pivot (``is_guest``) to chunks that lack it."""
    pivot_chunks = texts.select(
        F.col("home").alias("node"), F.struct("home", "chunk", "chunks").alias("host")
    ).distinct()
    pivot_replicas = (
        lookup_join(pivot_chunks, texts, ["node"])
        .where("host.home != home OR host.chunk != chunk")
        .selectExpr("node", "name", "weight", "text", "host.*", "true AS is_guest")
    )
    members = texts.withColumn("is_guest", F.lit(False))
    return members.unionByName(pivot_replicas).withColumns(
        {"tile": F.xxhash64("home", "chunk"), "half": F.lit(0)}
    )


def _compute_link_matrix(
    bags: ShingleBags, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the symmetric adjacency matrix linking ``left`` and ``right`` bags, using bitsets of shared elements."""
    elements, offsets = bags.as_sets()
    sizes = np.diff(offsets)
    _, element_ids, doc_freqs = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[element_ids] > 1
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[element_ids[is_shared]]
    bitsets = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    flat_indices = (
        get_segment_ids(offsets)[is_shared] * bitsets.shape[1] + bit_indices // 64
    )
    np.add.at(
        bitsets.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    right_bitsets = bitsets[right]
    for row in left:
        overlaps = np.bitwise_count(right_bitsets & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        adjacency[row, right] = (
            overlaps / (sizes[row] + sizes[right] - overlaps) >= threshold
        )
    return adjacency | adjacency.T
