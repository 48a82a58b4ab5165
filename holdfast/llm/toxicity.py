"""Predict toxicity severity with ordinal (cumulative-link) regression on words and stems.

Grade 0 is clean, and higher grades are more severe. The model is fitted on a bounded sample of
labelled documents. Scoring is a native column expression, so it needs no shuffle or Python UDF.
"""

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    map_from_arrays,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.corpus import bind, doc_id, text_or_empty
from holdfast.llm.ordinal import fit_ordinal
from holdfast.llm.shuffles import broadcast_if_small, interim_tables

_SHORT_STEM, _MEDIUM_STEM, _LONG_STEM = 3, 5, 7
_MAX_TERM_LENGTH = 100
_SELECTION_PASSES = 4

# Clamp the word count used to normalise term frequencies, so that one word cannot dominate a short
# text and a toxic passage is not diluted in a very long one.
_FEWEST_WORDS, _MOST_WORDS = 50, 1000
_TERM_PRESENCE_WEIGHT = 0.5


def _tokenize(text: Column | str) -> Column:
    return split(lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _with_stems(words: Column) -> Column:
    """Return the words plus their prefixes at the three stem lengths, formatted as ``stem*``."""

    def extract_stems(length: int) -> Column:
        longer_words = F.filter(words, lambda word: F.length(word) > length)
        return transform(
            longer_words, lambda word: concat(word.substr(1, length), lit("*"))
        )

    return concat(words, *map(extract_stems, (_SHORT_STEM, _MEDIUM_STEM, _LONG_STEM)))


def _distinct_terms(text: Column | str) -> Column:
    return array_distinct(bind(array_distinct(_tokenize(text)), _with_stems))


def _term_frequencies(sorted_terms: Column, n_words: Column) -> Column:
    """Return each distinct ``term`` in a sorted array with a log-scaled frequency ``value``."""

    def build_feature(start: Column, end: Column) -> Column:
        term_count = coalesce(end, size(sorted_terms)) - start
        value = _TERM_PRESENCE_WEIGHT + log1p(term_count / n_words * 100)
        return struct(sorted_terms[start].alias("term"), value.alias("value"))

    def mark_run_start(term: Column, index: Column) -> Column:
        return when(~term.eqNullSafe(get(sorted_terms, index - 1)), index)

    return bind(
        array_compact(transform(sorted_terms, mark_run_start)),
        lambda starts: transform(
            starts, lambda start, i: build_feature(start, get(starts, i + 1))
        ),
    )


def _extract_features(text: Column | str, vocabulary: Collection[str]) -> Column:
    """Compute vocabulary term frequencies. A prefix filter rejects most words in two lookups."""
    prefixes = sorted({term.rstrip("*")[:_MEDIUM_STEM] for term in vocabulary})

    def has_known_prefix(word: Column) -> Column:
        short_prefix = word.substr(1, _SHORT_STEM)
        medium_prefix = word.substr(1, _MEDIUM_STEM)
        return short_prefix.isin(prefixes) | medium_prefix.isin(prefixes)

    def featurize(words: Column) -> Column:
        candidates = F.filter(words, has_known_prefix)
        terms = F.filter(
            bind(candidates, _with_stems), lambda term: term.isin(list(vocabulary))
        )
        n_words = least(greatest(size(words), lit(_FEWEST_WORDS)), lit(_MOST_WORDS))
        return bind(
            sort_array(terms),
            lambda sorted_terms: _term_frequencies(sorted_terms, n_words),
        )

    return bind(_tokenize(text), featurize)


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with term weights shared across the ``thresholds`` between ascending ``grades``."""

    weights: Mapping[str, float]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``toxic_probability``, ``expected_severity`` and the median ``grade``."""
        weights = map_from_arrays(
            lit(list(self.weights)).cast("array<string>"),
            lit(list(self.weights.values())).cast("array<double>"),
        )
        score = aggregate(
            _extract_features(text, self.weights),
            lit(0.0),
            lambda acc, feature: acc + weights[feature["term"]] * feature["value"],
        )
        return bind(score, self._grade)

    def _grade(self, score: Column) -> Column:
        exceedance_probs = [
            1 / (1 + exp(threshold - score)) for threshold in self.thresholds
        ]
        expected = lit(float(self.grades[0]))
        median = lit(self.grades[0])
        for probability, grade_step in zip(
            exceedance_probs, np.diff(self.grades).tolist()
        ):
            expected += grade_step * probability
            median += grade_step * (probability > 0.5).cast("int")
        return struct(
            (exceedance_probs[0] if exceedance_probs else lit(0.0)).alias(
                "toxic_probability"
            ),
            expected.alias("expected_severity"),
            median.alias("grade"),
        )


def _sample_labels(labels: DataFrame, grade_col: str, max_examples: int) -> DataFrame:
    return (
        labels.select(doc_id(), col(grade_col).try_cast("int").alias("grade"))
        .filter(col("doc_id").isNotNull() & (col("grade") >= 0))
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each grade, using the two smallest line hashes as a signature.

    Otherwise every word in a heavily duplicated toxic text would appear to predict toxicity.
    """
    line_hashes = array_distinct(transform(split("text", "\n"), lambda x: xxhash64(x)))
    by_signature = examples.groupBy("grade", F.slice(sort_array(line_hashes), 1, 2))
    return by_signature.agg(F.min(struct("doc_id", "text")).alias("first")).select(
        "grade", "first.*"
    )


def _select_significant_terms(
    toxic_examples: DataFrame, candidates: DataFrame, n_clean: int, limit: int
) -> list[str]:
    """Select the candidates that a G-test finds significantly overrepresented in toxic examples."""
    n_toxic, toxic_bytes = toxic_examples.agg(count("*"), F.sum("n_bytes")).first()
    if not (n_toxic and n_clean):
        return []
    n_total = n_toxic + n_clean

    def log_likelihood(hits: Column, trials: Column) -> Column:
        parts = [
            when(n > 0, n * log(n / trials)).otherwise(0.0)
            for n in (hits, trials - hits)
        ]
        return parts[0] + parts[1]

    hits = col("hits")
    trials = col("hits") + col("clean_hits")
    g_statistic = 2 * (
        log_likelihood(hits, trials)
        + log_likelihood(n_toxic - hits, n_total - trials)
        - log_likelihood(lit(n_toxic), lit(n_total))
    )
    # Correct for multiple testing: the maximum of n statistics under the null is about 2 ln n. To
    # estimate n, note that a candidate must occur twice in toxic text, which takes about 16 bytes.
    critical_value = 2 * math.log(max(toxic_bytes / 16, 1000))
    top_terms = (
        toxic_examples.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("hits"))
        .filter(hits > 1)
        .join(candidates, "term")
        .filter((hits * n_total > trials * n_toxic) & (g_statistic > critical_value))
        .orderBy(g_statistic.desc(), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms.collect()]


def _select_vocabulary(
    examples: DataFrame, max_terms: int, materialize: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Select terms that distinguish toxic from clean examples, over several passes.

    Toxic terms in a rare language occur in too few examples to be significant overall, so each
    later pass tests only the toxic examples that contain no selected term.
    """
    is_toxic = col("grade") > 0
    terms = _distinct_terms("text").alias("terms")
    candidates = materialize(
        examples.select("grade", explode(terms).alias("term"))
        .filter(F.length("term").between(1, _MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(count_if(is_toxic).alias("hits"), count_if(~is_toxic).alias("clean_hits"))
        .filter(col("hits") > 1)
        .drop("hits")
    )
    n_clean = examples.filter(~is_toxic).count()
    n_bytes = octet_length("text").alias("n_bytes")
    uncovered = materialize(examples.filter(is_toxic).select(terms, n_bytes))
    vocabulary: list[str] = []
    for _ in range(_SELECTION_PASSES):
        new_terms = _select_significant_terms(
            uncovered, candidates, n_clean, max_terms - len(vocabulary)
        )
        if not new_terms:
            break
        vocabulary += new_terms
        uncovered = uncovered.filter(~arrays_overlap("terms", lit(new_terms)))
    return vocabulary


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model on documents whose ``doc_id`` has an integer grade in ``labels[grade_col]``.

    Up to ``max_examples`` labelled ids are sampled by hash, and up to ``max_terms`` terms are
    selected as features. Their frequencies are collected to the driver, but the text is not. Binary
    labels (0 clean, 1 toxic) are expanded to three grades: a toxic example becomes severe (2) if an
    initial binary fit scores it above the median toxic example.

    Labels with a null id or a null or negative grade are ignored. An id with several labels takes
    the highest, an id with several texts yields one example per text, and duplicate texts count
    once. If no term is significant or either class is missing, the model always predicts clean.
    """
    with interim_tables(docs.sparkSession) as materialize:
        sampled_labels = broadcast_if_small(
            materialize(_sample_labels(labels, grade_col, max_examples))
        )
        labelled_docs = docs.select(doc_id(), text_or_empty()).join(
            sampled_labels, "doc_id"
        )
        examples = materialize(_deduplicate_examples(labelled_docs))
        vocabulary = _select_vocabulary(examples, max_terms, materialize)
        featurized = examples.select(
            "doc_id", "grade", _extract_features("text", vocabulary).alias("features")
        )
        sample = (
            featurized.orderBy(xxhash64("doc_id"), "features")
            .limit(max_examples)
            .toArrow()
        )

    targets = sample["grade"].to_numpy()
    features = sample["features"].combine_chunks()
    if not vocabulary or targets.all() or not targets.any():
        return ToxicityModel({}, (), (0,))
    row_indices = pc.list_parent_indices(features).to_numpy()
    entries = features.flatten()
    term_indices = pc.index_in(entries.field("term"), pa.array(vocabulary)).to_numpy()
    values = entries.field("value").to_numpy()
    sparse_matrix = row_indices, term_indices, values
    if targets.max() == 1:
        weights, _ = fit_ordinal(targets, *sparse_matrix, 2, len(vocabulary), penalty)
        scores = np.bincount(row_indices, weights[term_indices] * values, len(targets))
        targets = targets + targets * (scores > np.median(scores[targets == 1]))
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_ordinal(
        ranks, *sparse_matrix, len(grades), len(vocabulary), penalty
    )
    return ToxicityModel(
        dict(zip(vocabulary, weights.tolist())),
        tuple(thresholds.tolist()),
        tuple(grades.tolist()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``ToxicityModel.predict`` fields and a ``toxic`` flag for each row.

    A document is toxic if the probability of a grade above 0 exceeds ``threshold``. Long text is
    not truncated, and null or empty text has no terms. Rows are scored independently: null and
    duplicate ids pass through, and empty input produces empty output.
    """
    predictions = docs.select(doc_id(), inline(array(model.predict(text_or_empty()))))
    return predictions.withColumn("toxic", col("toxic_probability") > threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, preserving all columns."""
    return docs.filter(model.predict(text_or_empty())["toxic_probability"] <= threshold)
