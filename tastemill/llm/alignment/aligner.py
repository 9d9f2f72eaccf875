"""Align a corpus under two tokenizers and count co-occurrences of their token ids.

A link is a pair of tokens, one from each tokenizer, whose byte ranges overlap. A group is the span
between two consecutive token boundaries shared by both. Each text is encoded with a leading space.

Texts are never truncated. Null and empty texts have no tokens, nor do texts that do not round-trip
exactly through both tokenizers. Duplicate rows are each aligned and counted, and an empty table
gives empty results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tastemill.llm.alignment.overlaps import BatchAligner, Overlaps
from tastemill.llm.alignment.vocabularies import Vocabulary
from tastemill.llm.arrays import (
    binary_array,
    flatten_texts,
    counts_to_offsets,
    offsets_to_parent_indices,
    iter_text_slices,
)
from tastemill.llm.frames import int_divide, unique_column_name, join_as_struct
from tastemill.llm.words import text_or_empty
from tastemill.plans.scratch import materialize, materialize_with_count

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary"
)
_LINK_SCHEMA = "a_index long, a_id int, b_index long, b_id int, start long, end long"

# Bytes of text aligned at once. The token tables take about 100 times as much memory.
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class PairCodec:
    """Encodes an id pair as `a_id * n_b + b_id`, in 4 bytes if all pairs fit and otherwise in 8."""

    n_a: int
    n_b: int

    def packed(self, overlaps: Overlaps) -> pa.Array:
        """Encode the id pairs of each text's links as one binary value."""
        a_ids = overlaps.a.ids[overlaps.linked_a]
        b_ids = overlaps.b.ids[overlaps.linked_b]
        codes = a_ids.astype(self._dtype) * self.n_b + b_ids
        return binary_array(codes.view(np.uint8), overlaps.first_links * codes.itemsize)

    def unpacked(self, pairs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode `packed` values into a flat array of pair codes and each row's offsets."""
        data, offsets = flatten_texts(pairs)
        return data.view(self._dtype).astype(np.int64), offsets // self._dtype.itemsize

    @property
    def _dtype(self) -> np.dtype:
        return np.dtype("<u4" if self.n_a * self.n_b <= 1 << 32 else "<u8")


@dataclass(frozen=True)
class Aligner:
    """Aligns the tokens of vocabulary `a` with those of `b`."""

    a: Vocabulary
    b: Vocabulary

    def alignment(self, text: Column | str) -> Column:
        """Return a struct of token counts `n_a` and `n_b`, `n_groups`, `n_links`, the ids by group
        as `groups` in the form `a1,a2|b1;a3|b2,b3`, and the links' id `pairs` for `statistics`.
        """

        @arrow_udf(_ALIGNMENT_SCHEMA)
        def align_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            aligner = BatchAligner(self.a, self.b)
            for texts in batches:
                for chunk in iter_text_slices(texts, _SLICE_BYTES):
                    overlaps = aligner.align(texts[chunk])
                    fields = overlaps.counts()
                    fields.update(
                        groups=aligner.notation(overlaps),
                        pairs=self._code.packed(overlaps),
                    )
                    yield pa.record_batch(fields).to_struct_array()

        return align_tokens(text_or_empty(text))

    def links(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per link: the document `id`, each token's index in its encoding and its id,
        and their shared byte range [`start`, `end`). Other input columns are ignored.
        """

        def explode_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            aligner = BatchAligner(self.a, self.b)
            for batch in batches:
                for chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
                    yield _build_link_batch(
                        batch["id"][chunk], aligner.align(batch["text"][chunk])
                    )

        texts = docs.select(
            col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        return texts.mapInArrow(
            explode_links, f"id {texts.dtypes[0][1]}, {_LINK_SCHEMA}"
        )

    def statistics(
        self, aligned: DataFrame, pairs_col: str = "pairs"
    ) -> "LinkStatistics":
        """Count the id pairs in a DataFrame that has the `pairs` of each text's `alignment`.

        The input is materialized so that no text is encoded twice. Drop `groups` first unless it
        is needed: it takes four times as much space as the text.
        """
        codec = self._code
        key_col = unique_column_name(aligned)
        pairs = coalesce(pairs_col, lit(b""))
        rows = materialize(
            aligned.withColumns(
                {pairs_col: pairs, key_col: monotonically_increasing_id()}
            )
        )

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                code_chunks = (
                    codec.unpacked(batch[0][chunk])[0]
                    for chunk in iter_text_slices(batch[0])
                )
                chunk_counts = pd.concat(
                    pd.Series(codes).value_counts(sort=False) for codes in code_chunks
                )
                totals = chunk_counts.groupby(level=0).sum()
                yield pa.record_batch(
                    {"pair": totals.index.to_numpy(), "n": totals.to_numpy()}
                )

        partial_counts = rows.select(pairs_col).mapInArrow(
            count_pairs, "pair long, n long"
        )
        b_id = (col("pair") % codec.n_b).cast("int")
        # Each window partition is bounded by the size of the other vocabulary.
        max_count = F.max("count").over(Window.partitionBy(b_id))
        counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("count"))
        pair_stats = counts.select(
            "pair",
            int_divide(col("pair"), codec.n_b).cast("int").alias("a_id"),
            b_id.alias("b_id"),
            "count",
            (col("count") == max_count).alias("is_best"),
        )
        return LinkStatistics(
            codec, rows, key_col, pairs_col, *materialize_with_count(pair_stats)
        )

    @property
    def _code(self) -> PairCodec:
        return PairCodec(len(self.a), len(self.b))


@dataclass(frozen=True)
class LinkStatistics:
    """Materialized aligned `rows` with a surrogate `key`, and their `n_pairs` distinct id pairs.

    `counts` has one row per (`a_id`, `b_id`) pair with its corpus-wide link `count`. `is_best` is
    true for the pair with the highest count for each `b_id`, including ties.
    """

    code: PairCodec
    rows: DataFrame
    key: str
    pairs_col: str
    counts: DataFrame
    n_pairs: int

    def vocabulary_map(self) -> DataFrame:
        """Map each observed `b_id` to its most frequently linked `a_id` (the smallest on ties),
        with that pair's `share` of the `b_id`'s links."""
        best_a_id = F.min(when(col("is_best"), col("a_id"))).alias("a_id")
        share = (F.max("count") / F.sum("count")).alias("share")
        return self.counts.groupBy("b_id").agg(best_a_id, share)

    def with_agreement(
        self, output_col: str = "agreement", common_pairs: int = 500_000
    ) -> DataFrame:
        """Return the rows with their pairs replaced by a struct `output_col` of agreement metrics:
        `n_best` counts the `is_best` links, and `count_sum` sums all links' corpus-wide counts.

        The `common_pairs` most frequent pairs are shipped to every task, at 17 bytes each. The rest
        are joined with bounded skew: none can account for more than 1 / `common_pairs` of the links.
        """
        sort_keys = desc("count"), "pair"
        top_pairs = (
            self.counts["pair", "count", "is_best"]
            .orderBy(*sort_keys)
            .limit(common_pairs)
        )
        terms = self._terms(top_pairs.toArrow())
        if self.n_pairs > common_pairs:
            terms = materialize(terms)
            rare_terms = terms.join(self.counts, "pair").withColumns(
                {"n_best": expr("if(is_best, n, 0)"), "count_sum": expr("n * count")}
            )
            terms = terms.where("pair IS NULL").union(rare_terms.select(*terms.columns))
        sums = terms.groupBy("id").agg(
            *[F.sum(c).alias(c) for c in ("n_best", "count_sum")]
        )
        joined, struct_col = join_as_struct(
            self.rows.drop(self.pairs_col), sums, self.key, "inner"
        )
        return joined.withColumn(output_col, col(struct_col).dropFields("id")).drop(
            struct_col, self.key
        )

    def _terms(self, top_pairs: pa.Table) -> DataFrame:
        """Return partial sums over `top_pairs` per row `id`, and each other `pair` with count `n`."""
        codec = self.code
        top_codes = top_pairs["pair"].to_numpy()
        # Unmatched pairs get index -1, which selects the appended zero and adds nothing to the sums.
        is_best, counts = (
            np.append(top_pairs[name].to_numpy(), False)
            for name in ("is_best", "count")
        )
        column_names = ["id", "pair", "n", "n_best", "count_sum"]

        def look_up_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = pd.Index(top_codes)
            for batch in batches:
                for chunk in iter_text_slices(batch[1]):
                    ids, (pairs, offsets) = batch[0][chunk].to_numpy(), codec.unpacked(
                        batch[1][chunk]
                    )
                    positions = index.get_indexer(pairs)
                    sums = [
                        np.diff(counts_to_offsets(values[positions])[offsets])
                        for values in (is_best, counts)
                    ]
                    yield pa.record_batch(
                        [ids, *_null_column_pair(len(ids)), *sums], column_names
                    )
                    if (is_unmatched := positions < 0).any():
                        rare_pairs = np.stack(
                            [
                                ids[offsets_to_parent_indices(offsets)[is_unmatched]],
                                pairs[is_unmatched],
                            ]
                        )
                        distinct_pairs, n = np.unique(
                            rare_pairs, axis=1, return_counts=True
                        )
                        yield pa.record_batch(
                            [*distinct_pairs, n, *_null_column_pair(len(n))],
                            column_names,
                        )

        schema = ", ".join(f"{name} long" for name in column_names)
        return self.rows.select(self.key, self.pairs_col).mapInArrow(
            look_up_pairs, schema
        )


def _null_column_pair(n_rows: int) -> list[pa.Array]:
    return [pa.nulls(n_rows, pa.int64())] * 2


def _build_link_batch(ids: pa.Array, overlaps: Overlaps) -> pa.RecordBatch:
    a = overlaps.a
    b = overlaps.b
    a_indices = overlaps.linked_a
    b_indices = overlaps.linked_b
    doc_indices = offsets_to_parent_indices(overlaps.first_links)
    doc_starts = a.bounds[a.first[doc_indices]]
    return pa.record_batch(
        {
            "id": ids.take(doc_indices),
            "a_index": a_indices - a.first[doc_indices],
            "a_id": a.ids[a_indices].astype(np.int32),
            "b_index": b_indices - b.first[doc_indices],
            "b_id": b.ids[b_indices].astype(np.int32),
            "start": np.maximum(a.bounds[a_indices], b.bounds[b_indices]) - doc_starts,
            "end": np.minimum(a.bounds[a_indices + 1], b.bounds[b_indices + 1])
            - doc_starts,
        }
    )
