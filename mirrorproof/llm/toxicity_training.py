"""Learn the toxicity lexicon and score calibration from labelled documents."""

import math
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    broadcast,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    split,
    transform,
    xxhash64,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm.arrays import counts_to_offsets, to_list_array, to_struct_array
from mirrorproof.llm.lexicon import (
    MAX_SUFFIX_LENGTH,
    MAX_TERM_LENGTH,
    STEM_WILDCARD,
    Lexicon,
)
from mirrorproof.llm.minhash import MinHash
from mirrorproof.llm.tasks import broadcast_model, make_text_udf
from mirrorproof.llm.toxicity import ToxicityModel, build_score_features, score_toxicity
from mirrorproof.llm.training import sample_labelled_texts, minimize, sigmoid
from mirrorproof.llm.words import WORD_PATTERN, Words
from mirrorproof.plans.staging import Scratch

# Priors: the expected number of abusive words in a corpus, their maximum fraction of the
# vocabulary, and the rate at which they appear in clean documents relative to other words.
EXPECTED_TERMS = 200
MAX_TERM_FRACTION = 0.01
CLEAN_USAGE_RATE = 0.1

# Matches below this weight are dropped, as they would accumulate as noise in long texts.
MIN_WEIGHT = 0.2

# Words of at least HIGH_CONFIDENCE_WEIGHT are kept outright. Any other candidate must cover
# MIN_EXPLAINED toxic examples that no higher-ranked term covers.
HIGH_CONFIDENCE_WEIGHT = 0.9
MIN_EXPLAINED = 2

# A stem's minimum length, and its minimum number of distinct word forms in toxic examples.
MIN_STEM_LENGTH = 4
MIN_FORMS = 3

# To allow for multiple comparisons, misspellings must exceed chance by this margin to be abusive.
STANDARD_ERRORS = 3

NOVELTY_MINHASH = MinHash(bands=16, band_rows=1)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identifier: str = "doc_id",
    text: str = "text",
    known_terms: Iterable[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    max_allowlist_size: int = 50_000,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` documents with a 0 or 1 ``label``.

    The lexicon contains ``known_terms`` plus up to ``max_terms`` words and stems that occur in toxic
    documents more often than expected by chance. Up to ``max_allowlist_size`` benign words that
    fuzzy-match a term are allowlisted. Null labels are ignored and texts are deduplicated. Unless
    both classes are present, the model matches only the known terms.
    """
    with Scratch(documents.sparkSession) as scratch:
        sample = sample_labelled_texts(
            documents, labels, label, identifier, text, max_examples
        )
        examples = scratch.stage(sample).frame
        examples = examples.join(
            broadcast(scratch.stage(_find_novel_example_ids(examples)).frame), "id"
        )
        word_counts = scratch.stage(_count_word_usage(examples))
        n_toxic, n_clean = word_counts.frame.agg(F.sum("toxic"), F.sum("clean")).first()
        known_weights = dict.fromkeys(known_terms, 1.0)
        if not n_toxic or not n_clean:
            return ToxicityModel(Lexicon.of(known_weights))
        base_rate = n_toxic / (n_toxic + n_clean)
        candidates = _rank_candidate_terms(
            word_counts.frame, word_counts.rows, base_rate, max_terms
        )
        terms = _prune_redundant_terms(candidates, examples) | known_weights
        lexicon = _fit_misspelling_weights(
            Lexicon.of(terms), word_counts.frame, base_rate, max_allowlist_size
        )
        return _calibrate_model(ToxicityModel(lexicon), examples)


def _find_novel_example_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of examples that are first, per label, to have most of their MinHash values.

    This removes near-duplicates, which would make every rare word in a frequently copied toxic
    text look abusive.
    """
    return (
        examples.select(
            "id", "label", NOVELTY_MINHASH.band_keys("text").alias("probes")
        )
        .select("id", "label", explode("probes").alias("probe"))
        .groupBy("label", "probe")
        .agg(*aliased_columns(id="min(id)"))
        .groupBy("id")
        .count()
        .where(col("count") > NOVELTY_MINHASH.bands / 2)
        .select("id")
    )


def _distinct_words() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    return (
        examples.select("label", explode_outer(_distinct_words()).alias("word"))
        .where(F.length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(
            *aliased_columns(toxic="count_if(label > 0)", clean="count_if(label <= 0)")
        )
    )


def _extract_stems(word: Column) -> Column:
    """Return the wildcard stems that match a word."""
    lengths = sequence(F.length(word) - MAX_SUFFIX_LENGTH, F.length(word))
    lengths = F.filter(lengths, lambda length: length >= MIN_STEM_LENGTH)
    stems = transform(
        lengths, lambda length: concat(left(word, length), lit(STEM_WILDCARD))
    )
    return F.filter(
        stems, lambda stem: F.length(stem) - 1 + MAX_SUFFIX_LENGTH <= MAX_TERM_LENGTH
    )


def _to_array_literal(terms: Iterable[str]) -> Column:
    return split(lit(" ".join(terms)), " ")


def _rank_candidate_terms(
    word_counts: DataFrame, vocab_size: int, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the top candidate terms with their posterior probability of abuse, highest first.

    The inflected forms of a term may each be too rare to score. A stem pools their counts and also
    matches forms unseen in training. High-confidence words are excluded from stem counts.
    """
    log_prior = math.log(min(EXPECTED_TERMS / vocab_size, MAX_TERM_FRACTION))
    toxic_log_ratio = math.log((1 - CLEAN_USAGE_RATE * (1 - base_rate)) / base_rate)
    log_odds = (
        log_prior
        + toxic_log_ratio * col("toxic")
        + math.log(CLEAN_USAGE_RATE) * col("clean")
    )

    def has_min_weight(weight: float) -> Column:
        return log_odds >= math.log(weight / (1 - weight))

    stems = (
        word_counts.where(~has_min_weight(HIGH_CONFIDENCE_WEIGHT))
        .withColumn("word", explode(_extract_stems(col("word"))))
        .groupBy("word")
        .agg(
            *aliased_columns(
                toxic="sum(toxic)", clean="sum(clean)", forms="count_if(toxic > 0)"
            )
        )
        .where((col("forms") >= MIN_FORMS) & has_min_weight(HIGH_CONFIDENCE_WEIGHT))
    )
    top_terms = (
        word_counts.where(has_min_weight(MIN_WEIGHT))
        .unionByName(stems.drop("forms"))
        .select("word", log_odds.alias("log_odds"))
        .orderBy(desc("log_odds"), F.length("word").desc(), "word")
        .take(max_terms)
    )
    return {word: float(sigmoid(log_odds)) for word, log_odds in top_terms}


def _prune_redundant_terms(
    candidates: dict[str, float], examples: DataFrame
) -> dict[str, float]:
    """Keep high-confidence words, then greedily add candidates that cover more toxic examples."""
    high_confidence = {
        t: w
        for t, w in candidates.items()
        if w >= HIGH_CONFIDENCE_WEIGHT and not t.endswith(STEM_WILDCARD)
    }
    terms = flatten(
        transform("words", lambda word: array_append(_extract_stems(word), word))
    )
    uncovered_df = (
        examples.where("label > 0")
        .select("id", _distinct_words().alias("words"))
        .where(~arrays_overlap("words", _to_array_literal(high_confidence)))
        .select(
            "id",
            explode(array_intersect(terms, _to_array_literal(candidates))).alias(
                "term"
            ),
        )
    )
    ids_by_term = dict(
        uncovered_df.groupBy("term").agg(collect_set(xxhash64("id"))).collect()
    )
    selected_terms = high_confidence
    covered_ids = set()
    for term, weight in candidates.items():
        if (
            len(new_ids := set(ids_by_term.get(term, ())) - covered_ids)
            >= MIN_EXPLAINED
        ):
            selected_terms[term] = weight
            covered_ids |= new_ids
    return selected_terms


def _fit_misspelling_weights(
    lexicon: Lexicon, word_counts: DataFrame, base_rate: float, max_allowlist_size: int
) -> Lexicon:
    """Allowlist each term's benign fuzzy matches and fit its misspelling weights on the rest.

    A weight is the fraction of occurrences that are toxic beyond chance. The default weight acts
    as one pseudo-observation, so it still applies to terms with no observed misspellings.
    """
    lexicon_broadcast = broadcast_model(word_counts.sparkSession, lexicon)
    fuzzy_match_udf = make_text_udf(
        lambda words: _find_fuzzy_matches(lexicon_broadcast.value, words),
        "array<struct<term: bigint, edits: bigint>>",
    )
    is_benign = expr("clean >= 2 AND clean > toxic")
    with Scratch(word_counts.sparkSession) as scratch:
        matches_df = word_counts.withColumn("near", fuzzy_match_udf("word")).where(
            "size(near) > 0"
        )
        is_term = array_contains(_to_array_literal(lexicon.terms), col("word"))
        matches_df = scratch.stage(matches_df.where(~is_term)).frame
        allowlist = (
            matches_df.where(is_benign)
            .orderBy(desc("clean"), "word")
            .limit(max_allowlist_size)
        )
        allowlist = frozenset(row.word for row in allowlist.select("word").collect())
        misspelling_counts = (
            matches_df.where(~is_benign & (array_min("near.edits") > 0))
            .select("toxic", "clean", inline("near"))
            .groupBy("term", "edits")
            .sum("toxic", "clean")
            .collect()
        )
    weights = {
        term: list(edit_weights) for term, edit_weights in lexicon.weights.items()
    }
    base_odds = base_rate / (1 - base_rate)
    for term, edits, n_toxic, n_clean in misspelling_counts:
        edit_weights = weights[lexicon.terms[term]]
        chance_bound = n_clean * base_odds + STANDARD_ERRORS * math.sqrt(
            (n_toxic + n_clean) * base_odds
        )
        edit_weights[edits] = (max(n_toxic - chance_bound, 0) + edit_weights[edits]) / (
            n_toxic + n_clean + 1
        )
    for edit_weights in weights.values():
        edit_weights[1:] = np.trim_zeros(
            [w * (w >= MIN_WEIGHT) for w in edit_weights[1:]], "b"
        )
    return Lexicon(weights, allowlist)


def _find_fuzzy_matches(lexicon: Lexicon, texts: list[str]) -> pa.ListArray:
    words = Words.of(texts)
    matches = lexicon.all_matches(words, np.arange(len(words.starts)))
    matches = matches.where(np.argsort(matches.words, kind="stable"))
    counts = np.bincount(words.rows[matches.words], minlength=len(texts))
    return to_list_array(
        counts_to_offsets(counts),
        to_struct_array(term=matches.terms, edits=matches.edits),
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate the score against the labels by logistic regression on three features."""
    table = (
        score_toxicity(examples, model).select("evidence", "n_words", "label").toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    evidence, n_words, labels = (column.to_numpy() for column in table.columns)
    features = build_score_features(evidence, n_words)
    is_toxic = labels > 0

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum() - logits @ is_toxic,
            (sigmoid(logits) - is_toxic) @ features,
        )

    weights = minimize(loss, np.array(model.calibration), penalty=1.0, steps=50)
    return replace(model, calibration=tuple(weights.tolist()))
