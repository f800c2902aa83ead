"""Predefined queries that apply each corpus operator to a full table in a corpus folder."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    xxhash64,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm import warc
from mirrorproof.llm.corpus import (
    Corpus,
    load_byte_vocabulary,
    held_out,
    load_sentencepiece_model,
)
from mirrorproof.llm.decontamination import find_leaks
from mirrorproof.llm.pieces import encode_pieces
from mirrorproof.llm.pii import bootstrap_pii, find_pii
from mirrorproof.llm.pii_patterns import PATTERN_KINDS
from mirrorproof.llm.quality import fit_quality, grade_quality
from mirrorproof.llm.sharding import assign_shards, text_bytes
from mirrorproof.llm.simhash import simhash_components
from mirrorproof.llm.tasks import text_or_empty
from mirrorproof.llm.token_counts import count_by_delimiter
from mirrorproof.llm.toxicity import score_toxicity
from mirrorproof.plans.staging import new_run_path

SHARDS = 8

# Combine the quality and toxicity labels into one ordinal scale:
# 0 = low quality, 1 = good quality but toxic, 2 = good quality and non-toxic.
GRADES = 3
GRADE = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END"
SOUND_TEXT = 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    corpus = Corpus(spark, folder)
    return score_toxicity(corpus.documents, corpus.toxicity_model()).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        *aliased_columns(
            predicted="int(score >= 0.5)",
            n_hits="size(hits)",
            n_misspelled="size(filter(hits, hit -> hit.edits > 0))",
            n_cited="size(filter(hits, hit -> hit.abuse < 0.5))",
        ),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with SentencePiece; hash the token ids, text and offsets."""
    encoded = encode_pieces(
        Corpus(spark, folder).documents, load_sentencepiece_model(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
            covered_bytes="bigint(element_at(offsets, -1) - offsets[0])",
            offsets_hash="xxhash64(offsets)",
        ),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with overlap metrics for its best match."""
    corpus = Corpus(spark, folder)
    best_match_expr = "max(struct(question_overlap, answer_overlap, score, item_id))"
    leaks = find_leaks(corpus.documents, corpus.benchmark)
    leaks = leaks.groupBy("doc_id").agg(
        *aliased_columns(items="count(*)", clearest=best_match_expr)
    )
    return (
        corpus.documents.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            *aliased_columns(
                contaminated="items IS NOT NULL",
                n_items="coalesce(items, 0)",
                item_id="clearest.item_id",
                score="coalesce(clearest.score, 0)",
                question_overlap="coalesce(clearest.question_overlap, 0)",
                answer_overlap="coalesce(clearest.answer_overlap, 0)",
            ),
        )
    )


def archive_revisits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write payload-deduplicated WARC files to ``out``, read them back and resolve revisits."""
    out = out or new_run_path(spark, "archives")
    records = warc.response_records(Corpus(spark, folder).pages, datetime.now(UTC))
    warc.write_archives(warc.deduplicate(records), out)
    return warc.resolve_revisits(warc.read_archives(spark, out)).selectExpr(
        "capture_id AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_capture_id AS refers_to",
    )


ARCHIVE_REVISITS_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha1,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(sha1, 1 + digit // 8 * 10, 10))::BIGINT
                     >> (35 - digit % 8 * 5)) & 31)]
           FOR digit IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed"""


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document, setting ``keep`` if the probability of good quality is at least 0.5."""
    corpus = Corpus(spark, folder)
    ratings = corpus.training_labels.select("doc_id", *aliased_columns(grade=GRADE))
    model = fit_quality(corpus.documents, ratings, GRADES)
    return grade_quality(corpus.documents, model, SOUND_TEXT).select(
        "doc_id",
        *aliased_columns(keep="tail_probability >= 0.5"),
        "expected_grade",
        "tail_probability",
        held_out().alias("held_out"),
    )


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per line in every document. Line counts sum to the document total."""
    token_counts = count_by_delimiter(
        Corpus(spark, folder).documents, load_byte_vocabulary()
    )
    lines = posexplode("section_tokens").alias("line", "part")
    return token_counts.select("doc_id", "n_tokens", lines).selectExpr(
        "doc_id",
        "line",
        "part.start AS start_char",
        "part.end AS end_char",
        "bigint(part.tokens) AS n_tokens",
        "part.crossing_tokens",
        "n_tokens AS document_tokens",
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, ordered by text hash."""
    text = text_or_empty("text")
    document_stats = Corpus(spark, folder).documents.select(
        "doc_id",
        text_bytes().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        document_stats, SHARDS, col("text_hash"), col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component.

    Fingerprints within Hamming distance 3 are linked. Components are labelled by their smallest id.
    """
    components = simhash_components(Corpus(spark, folder).documents)
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII spans in every document, and count the regex matches by kind."""
    documents = Corpus(spark, folder).documents

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return find_pii(documents, bootstrap_pii(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
