"""Secret detection and redaction based on corpus-wide frequency, in pure Spark SQL.

Regexes find candidates, and distinct repositories and owners are counted per candidate hash. A
value shared by many unrelated owners is classified as a documentation ``example``. A rarer value is
``live`` if it looks random, and a ``placeholder`` otherwise. Raw candidate values are never
shuffled, stored or returned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from holdfast.llm.corpus import (
    KEY,
    bind,
    doc_id_from_key,
    row_key,
    unique_column_name,
    text_or_empty,
    update_text,
)
from holdfast.llm.shuffles import broadcast_if_small, join_lookup, store

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretDetector:
    """Detects leftmost non-overlapping matches of ``pattern`` whose ``group`` matches ``shape``.

    The span covers the whole match, and the capture group is the secret value. Matches from
    ``base`` detectors are always reported. The other detectors are less precise, so their matches
    are reported only when classified as live.
    """

    name: str
    pattern: str
    group: int = 0
    shape: str = ""
    base: bool = False


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shape="^.{12}",
        base=True,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{14,}", base=True),
    SecretDetector("hex", "[0-9a-f]{16,}", base=True),
    SecretDetector(
        "opaque", "[A-Za-z0-9_+-]{24,}", shape="^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])"
    ),
    SecretDetector("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{8,128})@", group=1),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
        group=1,
    ),
)

# Keywords that identify a value as a placeholder.
_PLACEHOLDER_WORDS = (
    "(?i)example|sample|changeme|placeholder|redacted|dummy|your[_-]|xxxxx"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class OwnershipConfig:
    """Provenance column names and the thresholds for classifying a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    min_example_owners: int = 3
    min_example_repositories: int = 10


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele prefix scan over an array of non-negative numbers."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(items) + 1)))
        return aggregate(steps, items, scan_step)

    return bind(values, scan)


def _looks_random(value: Column) -> Column:
    has_enough_distinct = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return has_enough_distinct & ~value.rlike(_PLACEHOLDER_WORDS)


def _find_match_spans(text: Column, detector: SecretDetector, rank: int) -> Column:
    """Find match spans by summing match and gap lengths, since Spark returns no match offsets."""

    def build_span(entry: Column) -> Column:
        match = entry["match"]
        end = entry["end"]
        end_byte = entry["end_byte"]
        value = (
            regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        span = {
            "start": end - length(match),
            "rank": lit(rank),
            "kind": lit(detector.name),
            "base": lit(detector.base),
            "end": end,
            "start_byte": end_byte - octet_length(match),
            "end_byte": end_byte,
            "value_sha256": sha2(value, 256),
            "looks_random": _looks_random(value),
        }
        fields = [field.alias(name) for name, field in span.items()]
        return when(value.rlike(detector.shape), struct(*fields))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def get_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return _prefix_scan(lengths, lambda left, right: left + right)

        zipped = arrays_zip(
            matches, get_end_offsets(length), get_end_offsets(octet_length)
        )
        entries = zipped.cast("array<struct<match: string, end: int, end_byte: int>>")
        return array_compact(transform(entries, build_span))

    def matches_to_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, detector.pattern))
        return bind(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps))

    return bind(regexp_extract_all(text, lit(detector.pattern), 0), matches_to_spans)


def _find_candidates(
    docs: DataFrame, ownership: OwnershipConfig, detectors: Sequence[SecretDetector]
) -> DataFrame:
    """Materialize one row per input row with its owner, repository and candidate ``spans``."""
    spans = [
        _find_match_spans(text_or_empty(), detector, rank)
        for rank, detector in enumerate(detectors)
    ]
    return store(
        docs.select(
            row_key(),
            col(ownership.owner).cast("string").alias("owner"),
            col(ownership.repository).cast("string").alias("repository"),
            concat(*spans).alias("spans"),
        )
    )


def _classify_candidates(
    candidates_df: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Return one row per span with its value's owner and repository counts and ``verdict``."""
    spans_df = candidates_df.select(KEY, "owner", "repository", inline("spans"))
    counts_df = store(
        spans_df.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_example = (col("n_owners") >= ownership.min_example_owners) & (
        col("n_repositories") >= ownership.min_example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_random"), LIVE).otherwise(PLACEHOLDER)
    )
    return join_lookup(spans_df, counts_df, "value_sha256", KEY).withColumn(
        "verdict", verdict
    )


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[SecretDetector] = DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then detector order.

    A finding has ``start`` and ``end`` in code points, ``kind``, ``base``, ``value_sha256``, the
    ``n_owners`` and ``n_repositories`` of that value, and the ``verdict``.

    Null or empty text has no findings, and long text is not truncated. Null owners count as a
    single unknown owner, and an owner's null repositories count as a single repository. Rows with
    null or duplicate ids are scanned normally. Empty input returns an empty DataFrame.
    """
    candidates_df = _find_candidates(docs, ownership, detectors)
    span_cols = "start", "rank", "end", "kind", "base"
    finding = struct(
        *span_cols, "value_sha256", "n_owners", "n_repositories", "verdict"
    )
    findings_df = (
        _classify_candidates(candidates_df, ownership)
        .filter(col("base") | (col("verdict") == LIVE))
        .groupBy(KEY)
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )
    findings = transform("findings", lambda f: f.dropFields("rank"))
    return (
        candidates_df.select(KEY)
        .join(findings_df, KEY, "left")
        .select(doc_id_from_key(), coalesce(findings, array()).alias("findings"))
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker``, using byte slices, which cost O(length) at any offset."""

    def redact(content: Column, max_ends: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(content, start + 1, end - start).cast("string")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            segment = concat(slice_bytes(prev_end, span["start_byte"]), lit(marker))
            return when(span["start_byte"] >= prev_end, segment)

        suffix = slice_bytes(array_max(max_ends), length(content))
        return concat_ws("", transform(spans, redact_span), suffix)

    running_max = _prefix_scan(
        spans["end_byte"], lambda left, right: greatest(left, right)
    )
    return bind(
        text.cast("binary"),
        lambda raw: bind(running_max, lambda ends: redact(raw, ends)),
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[SecretDetector] = DETECTORS,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each live secret with ``marker``, preserving all rows and columns.

    Overlapping spans share one marker. Examples and placeholders are not redacted, and text without
    a live secret is unchanged, including null text.
    """
    key_col = unique_column_name(docs, KEY)
    spans_col = unique_column_name(docs, "spans")
    live_df = store(
        _classify_candidates(_find_candidates(docs, ownership, detectors), ownership)
        .filter(col("verdict") == LIVE)
        .groupBy(col(KEY).alias(key_col))
        .agg(sort_array(collect_set(struct("start_byte", "end_byte"))).alias(spans_col))
    )
    live_df = broadcast_if_small(live_df, extra_bytes=32 * size(spans_col))
    joined_df = docs.join(live_df, row_key() == col(key_col), "left")
    text = _redact_spans(col("text"), col(spans_col), marker)
    return update_text(joined_df, text, changed=col(spans_col).isNotNull()).drop(
        key_col, spans_col
    )
