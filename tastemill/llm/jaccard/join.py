"""Jaccard similarity self-join, connected components of matches, and near-duplicate removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, when

from tastemill.kernels.graphs import label_components
from tastemill.llm.frames import (
    deduplicate_by_id,
    join_as_struct,
    with_group_aggregates,
)
from tastemill.llm.jaccard.incidence import (
    find_hot_ngrams,
    build_matrix_rows,
    summarize_ngram_sets,
)
from tastemill.llm.jaccard.product import TileLinks, map_tiles
from tastemill.llm.jaccard.shingles import SimilarityConfig
from tastemill.llm.words import text_or_empty
from tastemill.operators.graph.structure import Components
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import HotKeys


@dataclass(frozen=True)
class JaccardJoin:
    """Exact similarity self-join of a corpus, with no cap on bucket size or matches per document.

    Documents with identical n-gram sets are exact duplicates, and only their `representative` (the
    smallest id) has a row in the matrix. `members` maps every `id` to its representative, the
    number of `copies`, and the `size` of the set.
    """

    members: DataFrame
    rows: DataFrame
    similarity: SimilarityConfig
    block_entries: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_entries: int = 1 << 18,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "JaccardJoin":
        """Prepare the self-join of a stored table with integer ids. The texts are scanned twice.

        `block_entries` is the number of entries per row block; a task holds four times as many
        while the matrix is built. It affects partitioning only, not the result.

        Null, empty and blank texts have an empty set and match nothing, not even each other. Texts
        are never truncated. The threshold is inclusive. Rows with a null id are ignored, and rows
        that share an id are deduplicated by keeping the greatest text. Other columns are ignored,
        and an empty table gives empty results.
        """
        texts = docs.filter(col(id_col).isNotNull()).select(
            col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
        )
        texts = deduplicate_by_id(texts, "id", "text")
        summaries, metrics = materialize_with_metrics(
            summarize_ngram_sets(texts, similarity),
            entries=F.sum("size"),
            sampled=F.sum(size("sample")),
        )
        id_if_empty = when(col("size") == 0, col("id"))
        sets = summaries.select(
            "id", "size", struct("digest", id_if_empty).alias("set")
        )
        aggregates = {"representative": F.min("id"), "copies": count("*")}
        members = materialize(
            with_group_aggregates(sets, "set", "id", **aggregates).drop("set")
        )

        band_entries = 4 * block_entries
        rows = build_matrix_rows(
            texts,
            members.filter("id = representative AND size > 0").select(
                "id", "size", "copies"
            ),
            similarity,
            find_hot_ngrams(summaries, metrics["sampled"] or 0, band_entries),
            n_bands=-(-(metrics["entries"] or 0) // band_entries),
        )
        return cls(members, rows, similarity, block_entries)

    def links(self) -> DataFrame:
        """Return each matching pair of representatives: `id_a` < `id_b`, `n_shared` and `jaccard`.

        The output is quadratic in the number of near-duplicates of a text; `classes` avoids
        materializing the pairs.
        """
        schema = "id_a long, id_b long, n_shared long, jaccard double"
        return map_tiles(
            self.rows, self.similarity, self.block_entries, _build_pair_table, schema
        )

    def classes(self) -> DataFrame:
        """Return each document's `id`, `n_shingles`, `component_id` (the smallest id in its
        connected component) and `n_links` (the number of other documents it matches).
        """
        schema = "id long, root long, n_links long"
        forest = materialize(
            map_tiles(
                self.rows,
                self.similarity,
                self.block_entries,
                _build_spanning_forest,
                schema,
            )
        )
        edges = forest.filter("root < id").select("root", "id").toDF("src", "dst")
        labeled = (
            forest.groupBy("id")
            .agg(F.sum("n_links").alias("n_links"))
            .join(Components.of(edges).labels, "id")
            .withColumnRenamed("id", "representative")
        )
        duplicate_groups = self.members.filter("id = representative AND copies > 1")
        hot_keys = HotKeys.find(duplicate_groups, "representative", F.max("copies"))
        return hot_keys.join(self.members, labeled, "left").select(
            "id",
            col("size").alias("n_shingles"),
            coalesce("label", "representative").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows with a null id or no words are always kept. See `JaccardJoin.of` for other edge cases.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    components = JaccardJoin.of(
        docs, similarity, id_col=id_col, text_col=text_col
    ).classes()
    duplicate_ids = materialize(components.filter("id != component_id").select("id"))
    return join_as_struct(docs, duplicate_ids, id_col, "left_anti")[0]


def _build_pair_table(tile: TileLinks) -> pa.Table:
    ids = tile.rows["id"].to_numpy()
    sizes = tile.rows["size"].to_numpy()
    return pa.table(
        {
            "id_a": np.minimum(ids[tile.first], ids[tile.second]),
            "id_b": np.maximum(ids[tile.first], ids[tile.second]),
            "n_shared": tile.overlaps,
            "jaccard": tile.overlaps
            / (sizes[tile.first] + sizes[tile.second] - tile.overlaps),
        }
    )


def _build_spanning_forest(tile: TileLinks) -> pa.Table:
    """Return one row per matched document, with the smallest id in its component within this tile
    and its number of matches in the tile, including their exact duplicates."""
    ids, row_to_vertex = np.unique(tile.rows["id"].to_numpy(), return_inverse=True)
    src = row_to_vertex[tile.first]
    dst = row_to_vertex[tile.second]
    copies = tile.rows["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[tile.second])
    np.add.at(n_links, dst, copies[tile.first])
    roots = ids[label_components(len(ids), src, dst)]
    return pa.table({"id": ids, "root": roots, "n_links": n_links}).filter(n_links > 0)
