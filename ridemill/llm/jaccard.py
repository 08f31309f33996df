"""Exact Jaccard similarity self-join on word n-grams, as a blocked sparse matrix product.

If ``A`` is the document-shingle incidence matrix, ``A @ A.T`` holds all pairwise overlaps. A set of
size ``n`` needs an overlap of at least ``ceil(threshold * n)`` to match, and that bound determines
which blocks of the product are computed:

1. Deduplicate identical shingle sets.
2. Prune rows with too many shingles that no other document has. This removes most of a corpus.
3. Merge rows that differ only in such shingles, e.g. pages generated from the same template.
4. Derive blocking keys by prefix filtering: use a row's rarest shingles, one more than it may leave
   unmatched (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). Matching
   rows always share a block.
5. Split blocks into tiles of bounded size. A task multiplies a tile, discards the pairs below the
   bound, and returns each row's link count and the minimum row id connected to it.

Tasks never emit candidate pairs, and no block or row is truncated. Shingles are compared by 64-bit
hash. Only the number of tiles per block grows superlinearly: it is quadratic in the block's
distinct rows after step 3, which is the cost of exact link counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.arrays import flatten_lists, list_array, struct_array
from ridemill.llm.batches import map_texts
from ridemill.llm.documents import IDENTITY_COLUMNS, identity_columns, join_by_identity
from ridemill.llm.shingles import overlap_counts, shingle_sets
from ridemill.operators.graphs import connected_components
from ridemill.operators.joins import broadcast_if_small
from ridemill.storage import materialize, materialized

# Step 2 samples a fraction of the hash range that exceeds the allowed unmatched fraction by this
# margin, and compares 48-bit hashes. Both can add false positives but never false negatives.
_PROBE_MARGIN_PERCENT = 15
_PROBE_MASK = (1 << 48) - 1

_TILE_RESULT_SCHEMA = "stand_in bigint, root bigint, links bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``words``-word shingle sets are at least ``percent`` percent similar.

    Each side of a tile holds about ``tile_rows`` rows or ``tile_shingles`` shingles.
    """

    words: int = 5
    percent: int = 80
    tile_rows: int = 1024
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold is from 1 to 100 percent"
            )

    def link(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the minimum id in the connected component, and ``n_links`` counts the
        other rows that are directly linked. The similarity threshold is inclusive.

        Texts are never truncated. Null texts and texts without words have no shingles or links.
        Returns one row per input row. Duplicate rows count as ordinary copies. Rows with a null id
        are linked by text but never supply the component id. Other columns are ignored.
        """
        grouped_df = self._grouped_rows(documents)
        component_ids = grouped_df.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        labeled_df = grouped_df.join(
            _materialize_join_side(component_ids, "component-names"), "group"
        )
        return labeled_df.select("doc_id", "n_shingles", "component_id", "n_links")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component, preserving all columns."""
        duplicates = self._rows_to_drop_or_thin(documents)
        retained_keys = materialize(duplicates.filter("stays"), "repeated-rows")
        deduped_df = join_by_identity(
            documents, retained_keys, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        return join_by_identity(documents, duplicates, "left_anti").union(deduped_df)

    @materialized("duplicates")
    def _rows_to_drop_or_thin(self, documents: DataFrame) -> DataFrame:
        """Return identity keys of rows to drop and of retained rows (``stays``) that repeat."""
        linked_df = self._grouped_rows(documents).filter("n_links > 0")
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *IDENTITY_COLUMNS)
        min_keys = _materialize_join_side(
            linked_df.groupBy("group").agg(F.min(sort_key).alias("first")), "first-rows"
        )
        return (
            linked_df.join(min_keys, "group")
            .groupBy(*IDENTITY_COLUMNS)
            .agg(
                F.every(sort_key == F.col("first")).alias("stays"),
                F.count("*").alias("repeats"),
            )
            .filter("NOT stays OR repeats > 1")
        )

    @materialized("grouped-rows")
    def _grouped_rows(self, documents: DataFrame) -> DataFrame:
        """Return each row's identity, ``n_shingles``, ``n_links`` and an opaque ``group`` id."""
        documents = documents.select("doc_id", "text")
        sketches = self._sketches(documents)
        agg_exprs = F.min("row").alias("node"), F.count("*").alias("copies")
        distinct_sets = sketches.filter("size > 0").groupBy("digest").agg(*agg_exprs)
        distinct_sets = materialize(distinct_sets, "sets")
        reduced_df = self._reduced_rows(
            documents, self._candidates(sketches, distinct_sets)
        )
        linked_sets = materialize(self._link_rows(reduced_df), "linked-sets")

        set_groups = distinct_sets.join(
            broadcast_if_small(linked_sets), "node", "left"
        ).filter("copies > 1 OR n_links IS NOT NULL")
        return sketches.join(
            _materialize_join_side(set_groups, "set-groups"), "digest", "left"
        ).select(
            *IDENTITY_COLUMNS,
            F.col("size").alias("n_shingles"),
            F.expr("coalesce(n_links, copies - 1, 0) AS n_links"),
            F.coalesce("group", "node", "row").alias("group"),
        )

    def _may_miss(self) -> Column:
        """Return the maximum number of a row's ``size`` shingles that a matching row can lack."""
        return F.expr(f"size * {100 - self.percent} div 100")

    def _sketches(self, documents: DataFrame) -> DataFrame:
        """Assign ``row`` ids and compute each shingle set's ``size``, ``digest`` and sample."""
        sample_rate = (100 - self.percent + _PROBE_MARGIN_PERCENT) / 100

        def build_sketches(texts: pa.Array) -> pa.StructArray:
            shingles, offsets = shingle_sets(texts, self.words)
            digests = (
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            )
            sample_idx = np.flatnonzero(
                shingles.view(np.uint64) >> np.uint64(48) < sample_rate * (1 << 16)
            )
            return struct_array(
                size=np.diff(offsets),
                digest=pa.array(digests, pa.binary()),
                probes=list_array(
                    shingles[sample_idx] & _PROBE_MASK,
                    np.searchsorted(sample_idx, offsets),
                ),
            )

        sketch = map_texts(
            "text", build_sketches, "size bigint, digest binary, probes array<bigint>"
        )
        sketches = documents.select(*identity_columns(), sketch.alias("found"))
        indexed_df = sketches.select(
            F.monotonically_increasing_id().alias("row"), *IDENTITY_COLUMNS, "found.*"
        )
        return materialize(indexed_df, "sketches")

    def _candidates(self, sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Select one document per set, pruning sets known to have too many unshared shingles.

        A shingle is unshared if it occurs in no more rows than the set has copies.
        """
        unshared_counts = (
            sketches.select("row", F.explode("probes").alias("probe"))
            .groupBy("probe")
            .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
            .groupBy("node", "copies")
            .agg(F.count("*").alias("unshared"))
        )
        candidates = (
            sketches.select(F.col("row").alias("node"), *IDENTITY_COLUMNS, "size")
            .join(distinct_sets, "node")
            .join(unshared_counts, ["node", "copies"], "left")
            .filter(F.coalesce("unshared", F.lit(0)) <= self._may_miss())
        )
        return materialize(
            candidates.select(*IDENTITY_COLUMNS, "node", "size", "copies"), "candidates"
        )

    def _reduced_rows(self, documents: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute each candidate's ``shared`` shingles, ``blocks`` and ``pattern`` fingerprint."""
        shingles = map_texts(
            "text",
            lambda texts: list_array(*shingle_sets(texts, self.words)),
            "array<bigint>",
        )
        candidate_docs = join_by_identity(
            documents, candidates, "inner"
        ).dropDuplicates(["node"])
        postings = materialize(
            candidate_docs.select("node", shingles.alias("shingles")), "candidate-sets"
        )
        postings = postings.select("node", F.explode("shingles").alias("shingle"))
        # Use a shingle's minimum node as its block id, so shingles in the same rows share a block.
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("node").alias("block"))
            .filter("holders > 1")
        )
        rarest_first = F.sort_array(
            F.collect_list(F.struct("holders", "block", "shingle"))
        )
        prefix_length = (
            self._may_miss() - (F.col("size") - F.size("columns")) + 1
        ).cast("int")
        pattern_hashes = (
            F.xxhash64(F.lit(salt), "size", "columns.shingle") for salt in range(2)
        )
        reduced_df = (
            postings.join(materialize(shared_shingles, "shared-shingles"), "shingle")
            .repartition("node")
            .groupBy("node")
            .agg(rarest_first.alias("columns"))
            .join(broadcast_if_small(candidates), "node")
            .filter(prefix_length > 0)
            .select(
                "node",
                "size",
                "copies",
                F.array(*pattern_hashes).alias("pattern"),
                F.col("columns.shingle").alias("shared"),
                F.sort_array(
                    F.array_distinct(F.slice("columns.block", 1, prefix_length))
                ).alias("blocks"),
            )
        )
        return materialize(reduced_df, "reduced-rows")

    def _link_rows(self, reduced_df: DataFrame) -> DataFrame:
        """Compute ``group`` and ``n_links`` for each set that is linked to another."""
        patterns = reduced_df.groupBy("pattern").agg(
            F.min("node").alias("stand_in"),
            F.sum("copies").alias("weight"),
        )
        patterns = _materialize_join_side(patterns, "patterns")
        representatives = reduced_df.join(patterns, "pattern").filter("node = stand_in")
        tile_links = (
            self._tiles(
                materialize(representatives.drop("pattern", "stand_in"), "matrix-rows")
            )
            .groupBy("block", "left_part", "right_part")
            .applyInArrow(lambda tile: self._multiply(tile), _TILE_RESULT_SCHEMA)
        )
        tile_links = materialize(tile_links, "tile-links")
        degrees = tile_links.groupBy("stand_in").agg(F.sum("links").alias("links"))
        components = connected_components(
            tile_links.selectExpr("stand_in AS src", "root AS dst")
        )

        # Rows with the same pattern overlap in their shared shingles. If that falls below the
        # threshold, they are still connected transitively through any row linked to one of them.
        matches_within_pattern = self._reaches(
            F.size("shared"), F.col("size"), F.col("size")
        )
        internal_degree = (
            F.when(matches_within_pattern, F.col("weight")).otherwise(F.col("copies"))
            - 1
        )
        external_links = degrees.join(
            components.toDF("stand_in", "component"), "stand_in", "left"
        )
        return (
            reduced_df.join(patterns, "pattern")
            .join(
                _materialize_join_side(external_links, "stand-in-links"),
                "stand_in",
                "left",
            )
            .filter(matches_within_pattern | F.isnotnull("links"))
            .select(
                "node",
                F.coalesce("component", "stand_in").alias("group"),
                (internal_degree + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
        )

    def _tiles(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile that needs it, along with its ``earlier`` blocks."""
        block_members = df.select("*", F.posexplode("blocks").alias("place", "block"))
        load_factor = F.greatest(
            F.count("*") / self.tile_rows, F.sum(F.size("shared")) / self.tile_shingles
        )
        blocks = (
            block_members.groupBy("block")
            .agg(
                F.count("*").alias("members"),
                F.ceil(load_factor).cast("int").alias("parts"),
            )
            .filter("members > 1")
        )
        return (
            block_members.join(_materialize_join_side(blocks, "blocks"), "block")
            .withColumn("part", F.pmod(F.hash("node"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(
                "block",
                F.least("part", "other").alias("left_part"),
                F.greatest("part", "other").alias("right_part"),
                "part",
                "node",
                "size",
                "weight",
                "shared",
                F.slice("blocks", 1, "place").alias("earlier"),
            )
        )

    def _reaches[Number](
        self, overlap: Number, size: Number, other_size: Number
    ) -> Number:
        return 100.0 * overlap >= self.percent * (size + other_size - overlap)

    def _multiply(self, tile: pa.Table) -> pa.Table:
        """Compute one tile of the product, counting each pair only in its first shared block."""
        nodes, sizes, weights, parts = (
            tile[name].to_numpy() for name in ("node", "size", "weight", "part")
        )
        left = np.flatnonzero(parts == tile["left_part"][0].as_py())
        right = np.flatnonzero(parts == tile["right_part"][0].as_py())

        def compute_overlaps(column: str) -> np.ndarray:
            sets = tile[column].combine_chunks()
            return overlap_counts(
                flatten_lists(sets.take(left)), flatten_lists(sets.take(right))
            )

        is_link = self._reaches(
            compute_overlaps("shared"), sizes[left, None], sizes[right]
        )
        is_link &= left[:, None] != right
        if is_link.any():
            is_link &= compute_overlaps("earlier") == 0
        degrees = np.zeros(len(nodes), np.int64)
        degrees[left], degrees[right] = (
            is_link @ weights[right],
            weights[left] @ is_link,
        )
        roots = _connected_components(nodes, left, right, is_link)
        return pa.table({"stand_in": nodes, "root": roots, "links": degrees}).filter(
            degrees > 0
        )


def _connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Map each node to the minimum node of its tile component, by hooking and pointer jumping."""
    sort_order = np.argsort(nodes)
    ranks = np.argsort(sort_order)
    row, column = np.nonzero(is_link)
    edges = np.stack((ranks[left[row]], ranks[right[column]]))
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes[sort_order][parents][ranks]


def _materialize_join_side(lookup_df: DataFrame, label: str) -> DataFrame:
    """Materialize a join side so it can be broadcast if small, or shuffled with skew handling."""
    return broadcast_if_small(materialize(lookup_df, label))
