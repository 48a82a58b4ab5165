"""Document quality scoring with weak supervision, in pure Spark SQL.

Heuristic rules (labelling functions) vote on each document or abstain. Rule accuracies are
estimated without labels, by expectation-maximisation over rule agreement across the corpus (Dawid
and Skene, 1979). A document is kept if its posterior probability of being good meets a threshold,
so a single noisy vote does not necessarily filter it out.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.corpus import WHITESPACE, bind, doc_id, text_or_empty, split_words
from holdfast.llm.shuffles import store

GOOD, ABSTAIN, BAD = 1, 0, -1

# There are at most 3 ** MAX_RULES vote patterns, and only their counts are collected to the driver.
MAX_RULES = 12

REPEAT_WINDOW = 8

# Documents that match this condition are rejected regardless of their votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL conditions on ``compute_quality_metrics`` columns.

    The rule abstains if neither condition holds.
    """

    name: str
    good: str
    bad: str


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters >= 0.9 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule("capitals", "n_capitals <= 0.15 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 9 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
    ),
    Rule(
        "small_words",
        "n_small_words >= 0.15 * n_words",
        "n_words >= 20 AND n_small_words < 0.08 * n_words",
    ),
    Rule(
        "stray_marks",
        "n_stray_marks <= 0.05 * n_words",
        "n_stray_marks > 0.25 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words >= 0.4 * n_words",
        "n_distinct_words < 0.25 * least(n_words, 2000)",
    ),
    Rule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines <= 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
)

# Matches consecutive ASCII punctuation, or a single mark surrounded by whitespace.
_STRAY_PUNCTUATION_PATTERN = r"\p{Punct}(?:\p{Punct}+|(?<=\s.)(?=\s))"


def _zip_with_offset(
    items: Column, distance: int, join: Callable[[Column, Column], Column]
) -> Column:
    count = size(items) - distance
    return zip_with(F.slice(items, 1, count), F.slice(items, distance + 1, count), join)


def _reduce_sliding_windows(
    items: Column, join: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window to one value by pairwise tree reduction with ``join``."""
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        items = bind(items, partial(_zip_with_offset, distance=2**level, join=join))
    return items


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(covered_counts, lit(0), lambda acc, count: acc + count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Window strings are built and sorted only for texts that contain a duplicate window hash.
    """
    word_hashes = transform(words, lambda word: xxhash64(word))
    window_hashes = _reduce_sliding_windows(
        word_hashes, lambda left, right: xxhash64(left, right)
    )
    all_distinct = size(array_distinct(window_hashes)) == size(words) - (
        REPEAT_WINDOW - 1
    )
    windows = transform(
        _reduce_sliding_windows(
            words, lambda left, right: concat(left, lit(" "), right)
        ),
        lambda text, start: struct(text.alias("text"), start.alias("start")),
    )
    starts = bind(sort_array(windows), _duplicate_window_starts)
    too_short = size(words) <= REPEAT_WINDOW
    return (
        when(too_short, 0)
        .when(all_distinct, 0)
        .otherwise(bind(starts, _count_covered_words))
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the quality rules.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by 8-grams that occur more
    than once in the text. Small words have up to three characters and begin with a lowercase
    letter; they approximate function words in any Latin-script language.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    tokenized = (
        docs.select(doc_id(), text_or_empty())
        .withColumns({"words": split_words("text"), "lines": lines})
        .withColumn("characters", concat_ws("", "words"))
    )
    small_words = F.filter(
        "words", lambda word: (length(word) <= 3) & word.between("a", "zzz")
    )

    def count_chars(pattern: str) -> Column:
        return regexp_count("characters", lit(pattern))

    counts = {
        "n_words": size("words"),
        "word_chars": length("characters"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_letters": length("characters") - count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_distinct_words": size(array_distinct("words")),
        "n_small_words": size(small_words),
        "n_stray_marks": regexp_count("text", lit(_STRAY_PUNCTUATION_PATTERN)),
    }
    return tokenized.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def apply_rules(rules: Sequence[Rule]) -> Column:
    """Return an array with one vote per rule.

    All rules abstain on a text without words, and ``bad`` takes precedence over ``good``.
    """
    votes = [
        when(col("n_words") == 0, ABSTAIN)
        .when(expr(rule.bad), BAD)
        .when(expr(rule.good), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    ]
    return array(*votes)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each vote's log-likelihood ratio (good versus bad) for each rule."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        log_odds = lit(self.prior_log_odds)
        for rule_index, weights in enumerate(self.evidence()):
            vote_weights = lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])
            log_odds += vote_weights[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))


# Priors used to initialise and smooth the fit, and their weight as a document pseudo-count. They
# determine which latent class is the good one. The prior accuracy on bad documents is low because
# any single rule misses most kinds of bad text.
_FIRST_GOOD_SHARE = 0.8
_FIRST_ON_GOOD = 0.98
_FIRST_ON_BAD = 0.4
_BELIEF_WEIGHT = 10


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + _BELIEF_WEIGHT * prior) / (
        successes + failures + _BELIEF_WEIGHT
    )


def _em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one EM step: compute class posteriors per vote pattern, then re-estimate the model."""
    evidence = model.evidence()
    counts_on_good = [dict.fromkeys(weights, 0.0) for weights in evidence]
    counts_on_bad = [dict.fromkeys(weights, 0.0) for weights in evidence]
    for votes, n_docs in pattern_counts.items():
        log_odds = model.prior_log_odds + sum(map(dict.get, evidence, votes))
        prob_good = (1 + math.tanh(log_odds / 2)) / 2
        for vote, good_counts, bad_counts in zip(votes, counts_on_good, counts_on_bad):
            good_counts[vote] += n_docs * prob_good
            bad_counts[vote] += n_docs * (1 - prob_good)

    accuracy_on_good = [
        _smoothed_rate(counts[GOOD], counts[BAD], _FIRST_ON_GOOD)
        for counts in counts_on_good
    ]
    accuracy_on_bad = [
        _smoothed_rate(counts[BAD], counts[GOOD], _FIRST_ON_BAD)
        for counts in counts_on_bad
    ]
    # Clamp accuracies so that a rule can become uninformative but its votes are never inverted.
    accuracy_on_bad = [
        max(bad, 1 - good) for good, bad in zip(accuracy_on_good, accuracy_on_bad)
    ]
    good_share = _smoothed_rate(
        sum(counts_on_good[0].values()),
        sum(counts_on_bad[0].values()),
        _FIRST_GOOD_SHARE,
    )
    return LabelModel(good_share, tuple(accuracy_on_good), tuple(accuracy_on_bad))


def fit_label_model(
    doc_votes: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column in a single pass over the data."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules, not {n_rules}")
    count_rows = doc_votes.groupBy("votes").count().collect()
    pattern_counts = {tuple(votes): n_docs for votes, n_docs in sorted(count_rows)}
    model = LabelModel(
        _FIRST_GOOD_SHARE, (_FIRST_ON_GOOD,) * n_rules, (_FIRST_ON_BAD,) * n_rules
    )
    for _ in range(max_steps):
        old_params = (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
        model = _em_step(model, pattern_counts)
        new_params = (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
        if math.dist(old_params, new_params) < tolerance:
            break
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return quality metrics, ``base_failed``, ``kept``, ``probability`` and ``votes`` per row.

    The metrics come from ``compute_quality_metrics``. A document is kept unless it matches
    ``BASE_FAILURE_CONDITION`` or its probability is below ``min_probability``. A null or empty
    text gets zero counts and the prior probability, and is not kept. Long texts are not truncated.
    Every row is scored and used in the fit, including rows with null or duplicate ids, and
    identical texts get identical results. Empty input returns an empty DataFrame.
    """
    metrics = store(compute_quality_metrics(docs))
    doc_votes = metrics.withColumn("votes", apply_rules(rules))
    probability = fit_label_model(doc_votes, len(rules)).probability(col("votes"))
    return doc_votes.select(
        *metrics.columns,
        expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        (~expr(BASE_FAILURE_CONDITION) & (probability >= min_probability)).alias(
            "kept"
        ),
        probability.alias("probability"),
        "votes",
    )
