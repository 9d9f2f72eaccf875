"""Queries that apply each operator to a directory of tables, using production settings."""

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tastemill.llm.alignment.aligner import Aligner
from tastemill.llm.alignment.vocabularies import Vocabulary
from tastemill.llm.conversations.repair import Repair
from tastemill.llm.extraction.main_text import main_text
from tastemill.llm.fingerprints import fingerprint
from tastemill.llm.jaccard.join import JaccardJoin
from tastemill.llm.jaccard.shingles import SimilarityConfig
from tastemill.llm.mixing import MixConfig, cycling_weights, plan_mix
from tastemill.llm.passages import remove_duplicate_passages
from tastemill.llm.pieces.tokenizer import PieceTokenizer
from tastemill.llm.privacy.detection import masked, detect_pii_spans
from tastemill.llm.privacy.patterns import PII_PATTERNS
from tastemill.llm.privacy.supervision import build_weakly_labeled_examples
from tastemill.llm.privacy.tagger import Tagger
from tastemill.llm.quality import QualityModel
from tastemill.llm.search import quantize, find_top_matches
from tastemill.llm.sharding import assign_shards
from tastemill.llm.tables import load_corpus_table
from tastemill.llm.warc.archives import read_records, write_archives
from tastemill.llm.warc.index import CaptureIndex
from tastemill.plans.scratch import scratch_path

MIX_WEIGHTS = (3, 1, 2)
MIX_RECIPE = MixConfig(scale=1.5, max_repeats=2)
TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

N_SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def load_tokenizer(folder: str | None = None) -> PieceTokenizer:
    """Load the production tokenizer from `folder`, defaulting to $TOKENIZER_DIR."""
    return _load_cached_tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


_load_cached_tokenizer = functools.cache(PieceTokenizer.from_file)


def load_aligner(folder: str | None = None) -> Aligner:
    """Load an aligner for the byte-level and production tokenizers from `folder`, defaulting to
    $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Aligner(
        Vocabulary.byte_level(os.path.join(folder, BYTE_TOKENIZER_FILE)),
        Vocabulary.sentence_pieces(os.path.join(folder, TOKENIZER_FILE)),
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    train_labels = load_corpus_table(spark, tables, "labels").filter(~is_held_out())
    return QualityModel.train(
        load_corpus_table(spark, tables, "documents"), train_labels
    )


def deduplicated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages that already occurred; return each document's text and its removed spans."""
    deduplicated = remove_duplicate_passages(
        load_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id", "text", removed_chars.cast("long").alias("removed_chars"), "removed"
    )


def best_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is a multiple of
    20. Components are quantized in steps of 1/64."""
    vectors = load_corpus_table(spark, tables, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    matches = find_top_matches(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
    return matches.withColumnRenamed("match_id", "vec_id")


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint each document. Texts with the same paragraphs get the same fingerprint."""
    docs = load_corpus_table(spark, tables, "documents")
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Plan a 150% data mix; return each document's sampled word count and shard positions."""
    docs = load_corpus_table(spark, tables, "documents")
    mix = plan_mix(docs, cycling_weights(*MIX_WEIGHTS), MIX_RECIPE)
    draws_per_doc = mix.draws.groupBy("id").agg(
        F.sum("size").alias("taken"),
        sort_array(collect_list(struct("shard", "position"))).alias("places"),
    )
    return mix.documents.join(draws_per_doc, "id", "left").select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        coalesce("places", array()).alias("places"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load_corpus_table(spark, tables, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components, linking pairs whose three-word
    shingles have a Jaccard similarity of at least 0.9."""
    docs = load_corpus_table(spark, tables, "documents")
    similarity_join = JaccardJoin.of(docs, SimilarityConfig(n_words=3, threshold=0.9))
    return similarity_join.classes().withColumnRenamed("id", "doc_id")


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY ALL
    ) JOIN sizes sa ON sa.doc_id = a JOIN sizes sb ON sb.doc_id = b
    WHERE 100 * shared >= 90 * (sa.n + sb.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    tokenized = load_tokenizer().tokenize(load_corpus_table(spark, tables, "documents"))
    return tokenized.select("doc_id", "n_tokens", "token_ids", "round_trip")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    score = train_quality_model(spark, tables).score("text")
    scored = load_corpus_table(spark, tables, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive and index all pages, then look up each one and return its WARC record metadata."""
    archive_dir = scratch_path(spark, "warc")
    captures = write_archives(load_corpus_table(spark, tables, "pages"), archive_dir)
    index = CaptureIndex.build(captures, f"{archive_dir}/index")
    return read_records(index.lookup(captures), archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(hex, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) % 32 + 1
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    doc_metadata = load_corpus_table(spark, tables, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("group"),
    )
    return assign_shards(doc_metadata, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, its pattern match counts by PII type, and the number of
    spans detected by the tagger."""
    docs = load_corpus_table(spark, tables, "documents")
    tagger = Tagger.train(build_weakly_labeled_examples(docs))
    pattern_spans = F.filter("found", lambda span: span.by_pattern)

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return docs.select(
        "doc_id", detect_pii_spans("text", tagger).alias("found")
    ).select(
        "doc_id",
        *[count_pattern_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS],
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("found").alias("spans"),
        size(F.filter("found", lambda span: span.by_tagger))
        .cast("long")
        .alias("n_tagged"),
    )


def masked_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Mask the PII in each document, replacing every span with the name of its PII type."""
    docs = load_corpus_table(spark, tables, "documents")
    spans = detect_pii_spans("text", Tagger.train(build_weakly_labeled_examples(docs)))
    return docs.select("doc_id", masked("text", spans).alias("text"))


def repaired_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make it well formed."""
    repair = Repair.of(load_corpus_table(spark, tables, "conversations"))
    return repair.conversations().withColumnRenamed("id", "conv_id")


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common the aligned
    token pairs are across the corpus."""
    aligner = load_aligner()
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    docs = load_corpus_table(spark, tables, "documents")
    aligned = docs.select("doc_id", aligner.alignment("text").alias("aligned"))
    digest = (
        when(col("n_a") > 0, sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )
    with_digest = aligned.select("doc_id", "aligned.*").select(
        "doc_id", *count_cols, digest, "pairs"
    )
    scored = aligner.statistics(with_digest).with_agreement()
    return scored.select("doc_id", *count_cols, "agreement.*", "groups_sha256")
