"""Cluster near-duplicate documents without enumerating all pairs within a cluster.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Select as candidates only the sketches that share at least two half-keys with other sketches.
3. First pass: generate a sparse set of pairs per bucket, enough to connect a cluster of any size.
4. Second pass: generate every candidate pair that the first pass left in different components.

Each generated pair is verified against the full shingle sets of its texts, so the components are
exactly those that verifying all candidate pairs would produce. A task never holds more than two
blocks of a bucket, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckoner.llm.minhash import SKETCH_DDL, TensoredMinHash, Tiles
from wreckoner.llm.tasks import (
    Batches,
    Columns,
    annotate,
    as_long_id,
    map_batches,
    as_valid_utf8,
    rebatch_by_key,
)
from wreckoner.operators.graphs import connected_components
from wreckoner.operators.skew import lookup_join
from wreckoner.sources.scratch import materialize, temporary_folder

BLOCK_DOCS = 2048

_PAIRS_DDL = "a long, b long"
_NARROW_ROW_BYTES = "64"


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: TensoredMinHash = TensoredMinHash(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. Texts that are null or contain no words match nothing. Rows with a null id cannot
    be identified and are excluded. The ``n_rows`` rows that share an id count as one document,
    represented by the text with the smallest hash.
    """
    keyed_docs = docs.select(
        as_long_id(), as_valid_utf8(), F.xxhash64("text").alias("text_hash")
    )
    keyed_docs = keyed_docs.where("doc_id IS NOT NULL")
    with temporary_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        search = _NearDuplicateSearch(minhash, block_docs, scratch_dir)
        sketches = search.sketches(keyed_docs)
        candidates = search.candidates(
            sketches.where("doc_id = original AND n_shingles > 0")
        )
        texts = search.texts_of(candidates, keyed_docs)

        edges = search.confirm(search.spanning_pairs(candidates), texts)
        initial_components = connected_components(edges, scratch_dir)
        labelled = _relabel(
            candidates.withColumn("label", F.col("doc_id")), "label", initial_components
        )
        edges = search.confirm(search.crossing_pairs(labelled), texts)
        component_edges = _relabel(
            _relabel(edges, "a", initial_components), "b", initial_components
        )
        merged_components = connected_components(component_edges, scratch_dir)

        assignments = sketches.selectExpr(
            "doc_id", "n_shingles", "n_rows", "original AS component_id"
        )
        for components in (initial_components, merged_components):
            assignments = _relabel(assignments, "component_id", components)
        is_canonical = F.expr("doc_id = component_id AS kept")
        return materialize(
            assignments.select(
                "doc_id", "n_shingles", "component_id", is_canonical, "n_rows"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep one unchanged row per cluster, with the smallest id, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, minhash)
    packed = docs.select(
        as_long_id(), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    duplicate_ids = groups.where("NOT kept OR n_rows > 1").select("doc_id")
    passthrough_rows = lookup_join(
        packed, duplicate_ids, ["doc_id"], _NARROW_ROW_BYTES, "left_anti"
    ).select("row")

    repeated_ids = groups.where("kept AND n_rows > 1").select("doc_id")
    repeated_rows = lookup_join(packed, repeated_ids, ["doc_id"], _NARROW_ROW_BYTES)
    canonical_row = F.min_by(
        "row", F.struct("text_hash", F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated_rows = (
        repeated_rows.groupBy("doc_id").agg(canonical_row.alias("row")).select("row")
    )
    return passthrough_rows.union(deduplicated_rows).select("row.*")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Stages of a near-duplicate search. Intermediate tables are materialized in ``folder``."""

    minhash: TensoredMinHash
    block_docs: int
    folder: str

    def sketches(self, keyed_docs: DataFrame) -> DataFrame:
        """Return one sketch per id. ``original`` is the smallest id with the same shingle set."""
        sketched = annotate(keyed_docs, self.minhash.sketch, SKETCH_DDL).drop("text")
        sketch = F.struct(*sketched.drop("doc_id").columns)
        by_id = sketched.groupBy("doc_id").agg(
            F.min_by(sketch, "text_hash").alias("sketch"), F.count("*").alias("n_rows")
        )
        sketches = materialize(
            by_id.select("doc_id", "n_rows", "sketch.*"), self.folder
        )

        by_fingerprint = sketches.where("n_shingles > 0").groupBy("fingerprint")
        by_fingerprint = by_fingerprint.agg(
            F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
        )
        duplicates = materialize(
            by_fingerprint.where("n_copies > 1").drop("n_copies"), self.folder
        )
        joined = lookup_join(
            sketches, duplicates, ["fingerprint"], _NARROW_ROW_BYTES, "left"
        )
        return joined.withColumn("original", F.coalesce("original", "doc_id"))

    def candidates(self, sketches: DataFrame) -> DataFrame:
        """Return the sketches that may share a bucket key, with the first halves of those keys.

        Each entry in ``shared`` holds a half-key, its position and how many sketches contain it.
        """
        half_keys = sketches.select(
            "doc_id", F.posexplode("halves").alias("position", "half")
        )
        counts = half_keys.groupBy("half").agg(F.count("*").alias("n_members"))
        shared_keys = materialize(counts.where("n_members > 1"), self.folder)
        entry = F.struct("position", "half", "n_members")
        by_doc = lookup_join(
            half_keys, shared_keys, ["half"], _NARROW_ROW_BYTES
        ).groupBy("doc_id")
        by_doc = by_doc.agg(F.sort_array(F.collect_list(entry)).alias("shared"))
        candidates = sketches.join(
            by_doc.where("size(shared) > 1"), "doc_id"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "parity",
            "transform(halves, half -> int(shiftright(half, 32))) AS tags",
            "slice(shared, 1, size(shared) - 1) AS shared",
        )
        return materialize(candidates, self.folder)

    def texts_of(self, candidates: DataFrame, keyed_docs: DataFrame) -> DataFrame:
        candidate_keys = candidates.select("doc_id", "text_hash")
        texts = lookup_join(
            keyed_docs, candidate_keys, candidate_keys.columns, _NARROW_ROW_BYTES
        )
        return materialize(texts.select("doc_id", "text").distinct(), self.folder)

    def spanning_pairs(self, candidates: DataFrame) -> DataFrame:
        """Generate the first-pass candidate pairs.

        Large buckets are split into blocks differently in each hash table, which connects
        documents across blocks.
        """
        threshold = self.minhash.threshold

        def generate_spanning_pairs(batches: Batches) -> Iterator[Columns]:
            for batch in rebatch_by_key(batches, "tile"):
                yield Tiles(batch, threshold).spanning_pairs()

        tile_key = F.xxhash64("half", _block(self._n_blocks("n_members")))
        tiles = _repartition_by_tile(_explode_memberships(candidates), tile_key)
        return map_batches(tiles, generate_spanning_pairs, _PAIRS_DDL).distinct()

    def crossing_pairs(self, labelled: DataFrame) -> DataFrame:
        """Generate all candidate pairs with different component labels.

        Sketches that share a half-key are split into blocks, with separate blocks for the most
        frequent label. Each remaining block is paired with every block, one tile per pair. Blocks
        of the most frequent label are never paired with each other, so the cost of a very large
        cluster is linear in its size.
        """
        threshold = self.minhash.threshold

        def generate_crossing_pairs(batches: Batches) -> Iterator[Columns]:
            for batch in rebatch_by_key(batches, "tile"):
                yield from Tiles(batch, threshold).crossing_pairs()

        members = _explode_memberships(labelled)
        by_label = (
            members.groupBy("half", "n_members", "label")
            .count()
            .where("count < n_members")
        )
        main_labels = by_label.groupBy("half").agg(
            F.max_by("label", F.struct("count", "label")).alias("main_label"),
            F.max("count").alias("n_main"),
        )
        members = lookup_join(
            members, materialize(main_labels, self.folder), ["half"], _NARROW_ROW_BYTES
        )

        is_main = F.col("label") == F.col("main_label")
        n_other_blocks = self._n_blocks("n_members - n_main")
        n_main_blocks = self._n_blocks("n_main")
        block_id = F.when(is_main, n_other_blocks + _block(n_main_blocks)).otherwise(
            _block(n_other_blocks)
        )
        n_tiles = F.when(is_main, n_other_blocks).otherwise(
            n_other_blocks + n_main_blocks
        )
        replicated = members.select(
            "*",
            block_id.alias("own"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
        )
        tile_key = F.xxhash64(
            "half", F.least("own", "other"), F.greatest("own", "other")
        )
        tiles = _repartition_by_tile(
            replicated, tile_key, "label", F.expr("int(sign(own - other)) AS side")
        )
        return map_batches(tiles, generate_crossing_pairs, _PAIRS_DDL)

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        minhash = self.minhash

        def verify_pairs(batches: Batches) -> Iterator[Columns]:
            # Consecutive pairs share their first text, so a small cache is enough.
            get_shingles = lru_cache(maxsize=2)(minhash.shingles)
            for batch in batches:
                text_pairs = zip(
                    *(
                        batch[name].cast(pa.large_binary())
                        for name in ("text_a", "text_b")
                    )
                )
                shingle_sets = (
                    (get_shingles(a.as_py()), get_shingles(b.as_py()))
                    for a, b in text_pairs
                )
                is_match = [minhash.are_linked(*pair) for pair in shingle_sets]
                yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

        # Use plain sort-merge joins on materialized tables, so that Spark can split skewed
        # partitions when one text appears in many pairs.
        pairs = materialize(pairs, self.folder)
        for join_key in "ba":
            pairs = pairs.hint("merge").join(
                texts.toDF(join_key, f"text_{join_key}"), join_key
            )
        return materialize(map_batches(pairs, verify_pairs, _PAIRS_DDL), self.folder)

    def _n_blocks(self, n_docs_sql: str) -> Column:
        return F.expr(f"ceil(({n_docs_sql}) / {self.block_docs})")


def _explode_memberships(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", F.inline("shared")).drop("shared")


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("half", "doc_id"), n_blocks)


def _repartition_by_tile(
    members: DataFrame, tile_key: Column, *extra_cols: Column | str
) -> DataFrame:
    sketch_cols = ["doc_id", "position", "n_shingles", "tags", "parity"]
    tiled = members.select(tile_key.alias("tile"), *sketch_cols, *extra_cols)
    return tiled.repartition("tile").sortWithinPartitions("tile")


def _relabel(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``id_col`` with its component id, leaving unmatched ids unchanged."""
    lookup = components.withColumnRenamed("node", id_col)
    joined = lookup_join(df, lookup, [id_col], _NARROW_ROW_BYTES, "left")
    return joined.withColumn(id_col, F.coalesce("component", id_col)).drop("component")
