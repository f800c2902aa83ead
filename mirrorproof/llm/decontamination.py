"""Detect benchmark contamination in training text with BM25 retrieval and an n-gram overlap check.

The items are indexed, and every passage of the corpus is a query. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    log1p,
    size,
    xxhash64,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    find_run_offsets,
    to_struct_array,
)
from mirrorproof.llm.frames import row_key, drop_rows_by_key
from mirrorproof.llm.tasks import broadcast_model, make_text_udf, text_or_empty
from mirrorproof.llm.wand import InvertedIndex
from mirrorproof.llm.words import Words, ngram_hashes
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.limits import IntConf
from mirrorproof.plans.staging import Scratch

# Approximate number of benchmark words per broadcast index. A larger benchmark is indexed in
# blocks, each of which requires a full scan of the corpus.
INDEX_WORD_LIMIT = IntConf("spark.mirrorproof.indexWords", 1_000_000)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Without an answer column, each item is a completion task whose answer is this trailing fraction.
COMPLETION_FRACTION = 0.25


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Word matching ignores case and punctuation.

    A term is an n-gram of ``term_words`` words. Each item is split into index entries of up to
    ``entry_words`` words. Passages are sliding windows of twice that length with 50% overlap, so
    any copy of an entry is fully contained in one. A passage retrieves an entry if its BM25 score,
    normalised by the entry's self-score, reaches ``min_score``. Overlap is the fraction of words
    covered by matching n-grams of ``run_words`` words, or of the full question or answer if shorter.
    """

    term_words: int = 2
    entry_words: int = 64
    min_score: float = 0.3
    run_words: int = 8
    min_overlap: float = 0.5

    def terms(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of each term."""
        hashes = ngram_hashes(words.hashes, self.term_words)
        term_starts = np.flatnonzero(
            words.rows[: len(hashes)] == words.rows[self.term_words - 1 :]
        )
        return term_starts, hashes[term_starts]

    def overlap(self, part: np.ndarray, context: np.ndarray) -> float:
        """Return the n-gram overlap of a question or answer with ``context``; 0 if ``part`` is empty."""
        ngram_size = min(self.run_words, len(part))
        if not ngram_size:
            return 0.0
        is_match = np.isin(
            ngram_hashes(part, ngram_size), ngram_hashes(context, ngram_size)
        )
        return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size))) / len(part)


@dataclass(frozen=True)
class Benchmark:
    """Test ``items`` and their column names. If ``answer`` is None, ``COMPLETION_FRACTION`` applies."""

    items: DataFrame
    identifier: str = "item_id"
    question: str = "text"
    answer: str | None = None


def find_leaks(
    documents: DataFrame,
    benchmark: Benchmark,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item: the id, ``item_id``, ``score`` and both overlaps.

    Every retrieved item is verified, with no top-k limit. An item is a leak if the overlap of its
    question, or of its question and answer combined, reaches ``min_overlap``; ``question_overlap``
    and ``answer_overlap`` show which. Null text is treated as empty, and items shorter than one term
    never match. Benchmark items are deduplicated, but duplicate documents each produce output rows.
    """
    leaks = _scan_for_leaks(documents, benchmark, config, id_col, text_col)
    return leaks.select(col("key.id").alias(id_col), "leak.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: Benchmark,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving the columns unchanged.

    Each row is evaluated on its own text, even if its id is null or not unique.
    """
    contaminated_keys = (
        _scan_for_leaks(documents, benchmark, config, id_col, text_col)
        .select("key")
        .distinct()
    )
    keys_to_drop = contaminated_keys.withColumn("keep_one", lit(False))
    return drop_rows_by_key(documents, row_key(id_col, text_col), keys_to_drop)


class ItemIndex:
    """Inverted index for one block of a benchmark, with the item words needed to verify hits."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: LeakSearchConfig):
        self.search = config
        items = items.sort_by("item")
        self.ids = items["item_id"].combine_chunks()
        self.question_words = items["question_words"].to_numpy()
        words = items["words"].combine_chunks()
        self.words = words.flatten().to_numpy().view(np.uint64)
        self.word_bounds = counts_to_offsets(words.value_lengths().to_numpy())

        postings = postings.sort_by([("item", "ascending"), ("entry", "ascending")])
        item, entry, term, weight = (column.to_numpy() for column in postings.columns)
        offsets = find_run_offsets(item, entry)
        self.item_of_entry = np.searchsorted(
            items["item"].to_numpy(), item[offsets[:-1]]
        )
        entry_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.index = InvertedIndex(term.view(np.uint64), entry_ids, weight)

    def leaks(self, texts: list[str]) -> pa.ListArray:
        """Return the verified leaks in each text."""
        words = Words.of(texts)
        passage, entry, score = self.index.search(
            *self._queries(words), self.search.min_score
        )
        row = words.rows[passage]
        item = self.item_of_entry[entry]
        order = np.lexsort((passage, item, row))
        offsets = find_run_offsets(row[order], item[order])
        first_hit = order[offsets[:-1]]
        last_hit = order[offsets[1:] - 1]
        row = row[first_hit]
        item = item[first_hit]
        score = np.maximum.reduceat(score[order], offsets[:-1])

        hits = zip(item, passage[first_hit], passage[last_hit])
        overlaps = [self._overlaps(words, *hit) for hit in hits]
        question_overlap, answer_overlap, combined_overlap = np.reshape(
            overlaps, (-1, 3)
        ).T
        is_leak = (
            np.maximum(question_overlap, combined_overlap) >= self.search.min_overlap
        )
        candidates = to_struct_array(
            item_id=self.ids.take(item),
            score=np.minimum(score, 1.0),
            question_overlap=question_overlap,
            answer_overlap=answer_overlap,
        )
        counts = np.bincount(row[is_leak], minlength=len(texts))
        return to_list_array(counts_to_offsets(counts), candidates.filter(is_leak))

    def _queries(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Pair each indexed term with both passages that contain it, identified by start offset."""
        term_starts, hashes = self.search.terms(words)
        in_vocabulary, terms = self.index.look_up(hashes)
        position = term_starts[in_vocabulary]
        stride = self.search.entry_words
        text_start = words.bounds[words.rows[position]]
        passage_start = position - (position - text_start) % stride
        return np.concatenate(
            (passage_start, np.maximum(passage_start - stride, text_start))
        ), np.tile(terms, 2)

    def _overlaps(
        self, words: Words, item: int, first_passage: int, last_passage: int
    ) -> list[float]:
        """Return the question, answer and combined overlaps around the item's matching passages."""
        item_words = self.words[self.word_bounds[item] : self.word_bounds[item + 1]]
        row = words.rows[first_passage]
        start = max(first_passage - len(item_words), words.bounds[row])
        end = min(
            last_passage + 2 * self.search.entry_words + len(item_words),
            words.bounds[row + 1],
        )
        parts = (
            item_words[: self.question_words[item]],
            item_words[self.question_words[item] :],
        )
        overlaps = [
            self.search.overlap(part, words.hashes[start:end]) for part in parts
        ]
        return [
            *overlaps,
            sum(overlap * len(part) for overlap, part in zip(overlaps, parts))
            / len(item_words),
        ]


def _scan_for_leaks(
    documents: DataFrame,
    benchmark: Benchmark,
    config: LeakSearchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Scan the documents once per index block and return ``key, leak`` rows."""
    id_type = benchmark.items.schema[benchmark.identifier].dataType.simpleString()
    return_type = f"""array<struct<
        item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double>>"""

    def scan(index: ItemIndex) -> DataFrame:
        broadcast_index = broadcast_model(documents.sparkSession, index)
        leaks = make_text_udf(
            lambda texts: broadcast_index.value.leaks(texts), return_type
        )(text_col)
        keyed = documents.select(
            row_key(id_col, text_col).alias("key"), leaks.alias("leaks")
        )
        return keyed.select("key", explode("leaks").alias("leak"))

    return reduce(DataFrame.union, map(scan, _iter_index_blocks(benchmark, config)))


def _iter_index_blocks(
    benchmark: Benchmark, config: LeakSearchConfig
) -> Iterator[ItemIndex]:
    """Compute weighted postings for the whole benchmark in Spark, then collect them block by block."""
    with Scratch(benchmark.items.sparkSession) as scratch:
        items = scratch.stage(_tokenize_items(benchmark, config)).frame
        postings = scratch.stage(_build_postings(items)).frame
        (num_words,) = items.agg(F.sum(size("words") + 1)).first()
        num_blocks = math.ceil((num_words or 1) / INDEX_WORD_LIMIT.of(items))
        for block in range(num_blocks):
            block_filter = f"pmod(item, {num_blocks}) = {block}"
            arrow_tables = (
                df.where(block_filter).toArrow()
                for df in (items.drop("terms"), postings)
            )
            yield ItemIndex(*arrow_tables, config)


def _tokenize_items(benchmark: Benchmark, config: LeakSearchConfig) -> DataFrame:
    """Tokenize each distinct item and return ``item, item_id, words, question_words, terms``."""
    has_answer = benchmark.answer is not None

    def tokenize(texts: list[str], question_chars: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        if has_answer:
            question_ends = np.searchsorted(
                words.starts, words.origins[:-1] + question_chars.to_numpy()
            )
            question_words = question_ends - words.bounds[:-1]
        else:
            question_words = words.counts - (words.counts * COMPLETION_FRACTION).astype(
                np.int64
            )
        term_starts, hashes = config.terms(words)
        rows = words.rows[term_starts]
        entry_counts = -(-words.counts // config.entry_words)
        entry = (
            (term_starts - words.bounds[rows])
            * entry_counts[rows]
            // words.counts[rows]
        )
        return to_struct_array(
            words=to_list_array(words.bounds, words.hashes.view(np.int64)),
            question_words=question_words,
            terms=to_list_array(
                np.searchsorted(term_starts, words.bounds),
                to_struct_array(entry=entry, term=hashes.view(np.int64)),
            ),
        )

    return_type = """words array<bigint>, question_words bigint,
        terms array<struct<entry: bigint, term: bigint>>"""
    question = text_or_empty(benchmark.question)
    items = benchmark.items.select(
        col(benchmark.identifier).alias("item_id"),
        concat_ws(" ", question, benchmark.answer or lit(None)).alias("text"),
        length(question).alias("question_chars"),
    ).distinct()
    tokenized = make_text_udf(tokenize, return_type)("text", "question_chars").alias(
        "analysis"
    )
    keyed = items.select(xxhash64(*items.columns).alias("item"), "item_id", tokenized)
    return keyed.select("item", "item_id", "analysis.*")


def _build_postings(items: DataFrame) -> DataFrame:
    """Build ``item, entry, term, weight`` postings, with BM25 weights that sum to 1 per entry."""
    num_entries, num_terms = items.selectExpr(
        "coalesce(sum(array_max(terms.entry) + 1), 1)", "greatest(sum(size(terms)), 1)"
    ).first()
    term_freqs = (
        items.select("item", inline("terms")).groupBy("item", "entry", "term").count()
    )
    doc_freqs = term_freqs.groupBy("term").agg(*aliased_columns(holders="count(*)"))
    entry_window = Window.partitionBy("item", "entry")
    idf = log1p((num_entries - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = (
        1 - B + B * F.sum("count").over(entry_window) / (num_terms / num_entries)
    )
    bm25 = idf * col("count") * (K1 + 1) / (col("count") + K1 * length_norm)
    weighted = join_lookup(term_freqs, doc_freqs, ["term"]).withColumn("bm25", bm25)
    weight = col("bm25") / F.sum("bm25").over(entry_window)
    return weighted.select("item", "entry", "term", weight.alias("weight"))
