"""Detect and redact secrets using only built-in Spark functions.

Three regexes match well-known secret formats. In addition, every long run of key-like characters is scored by two
character-level Markov models, one for random strings and one for ordinary words and identifiers, and is reported if
the log-likelihood ratio favours the random model. A scan is a single projection with no shuffle.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    instr,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from platescore.functions.binding import let
from platescore.llm.corpus import select_texts

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
CANDIDATE_PATTERN = r"[\w+/-]{16,}+=*"

BASE_SECRET_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*BASE_SECRET_KINDS, "random")
MASK = "[REDACTED]"

MIN_ASSIGNED_LENGTH = 6
# Minimum log-likelihood ratio (in nats) needed to flag a candidate, in total and per character.
MIN_LOG_RATIO = 10.0
MIN_LOG_RATIO_PER_CHARACTER = 0.4

_ALPHABET = string.ascii_letters + string.digits + "+/_-="
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5


def _transition_ids(value: Column) -> Column:
    """Return the id of each character transition, including the initial transition from the start state."""
    states = transform(split(value, ""), lambda char: instr(lit(_ALPHABET), char))
    return let(
        states,
        lambda path: transform(
            path, lambda state, i: zeroifnull(get(path, i - 1)) * _NUM_STATES + state
        ),
    )


@dataclass(frozen=True)
class MarkovModels:
    """Per-transition log-likelihood ratios of the random-string model to the non-secret model."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples_df: DataFrame) -> "MarkovModels":
        """Fit both models by counting the transitions in ``sample``, grouped by the boolean label ``is_random``.

        Rows with a null label or a null or empty sample are ignored. Counts are smoothed, so with no samples both
        models are uniform and nothing is classified as random. The alphabet size bounds the data sent to the driver.
        """
        labelled_df = samples_df.where(
            col("is_random").isNotNull() & (col("sample") != "")
        )
        transitions_df = labelled_df.select(
            "is_random", explode(_transition_ids(col("sample"))).alias("transition")
        )
        counts = {label: [_SMOOTHING] * _NUM_STATES**2 for label in (True, False)}
        for is_random, transition, count in (
            transitions_df.groupBy("is_random", "transition").count().collect()
        ):
            counts[is_random][transition] += count
        random_log_probs = _log_probabilities(counts[True])
        non_secret_log_probs = _log_probabilities(counts[False])
        return cls(
            tuple(
                log_p - log_q
                for log_p, log_q in zip(random_log_probs, non_secret_log_probs)
            )
        )

    def log_ratio(self, value: Column) -> Column:
        """Return the string's log-likelihood ratio, which is positive if it is more likely under the random model."""
        log_ratios = lit(np.array(self.log_ratios))
        return aggregate(
            _transition_ids(value),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )

    def looks_random(self, value: Column) -> Column:
        return self.log_ratio(value) >= greatest(
            lit(MIN_LOG_RATIO), F.length(value) * MIN_LOG_RATIO_PER_CHARACTER
        )


def _log_probabilities(counts: list[float]) -> list[float]:
    state_totals = [
        sum(counts[state * _NUM_STATES : (state + 1) * _NUM_STATES])
        for state in range(_NUM_STATES)
    ]
    return [
        math.log(count / state_totals[transition // _NUM_STATES])
        for transition, count in enumerate(counts)
    ]


class _Detector(NamedTuple):
    """A regex detector. ``secret_length`` returns the length of a match's secret suffix, or 0 to reject the match."""

    pattern: str
    secret_length: Callable[[Column], Column]


def _assigned_secret_length(match: Column, whole_match: bool) -> Column:
    length = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
    return when(
        length >= MIN_ASSIGNED_LENGTH, F.length(match) if whole_match else length
    ).otherwise(0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of counts. Doubling the stride avoids quadratic cost."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def _detect_spans(
    text: Column,
    kind_idx: int,
    detector: _Detector,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the spans found by one detector. End offsets are the cumulative sum of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - detector.secret_length(match)
        return struct(
            start.alias("start"), lit(kind_idx).alias("kind_no"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = zip_with(
            matches, _prefix_scan(offset_deltas, lambda x, y: x + y), build_span
        )
        has_secret = exists(matches, lambda match: detector.secret_length(match) > 0)
        return when(
            has_secret, F.filter(spans, lambda span: span["start"] < span["end"])
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _spans(
    text: Column,
    models: MarkovModels,
    length_fn: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    detectors = [
        _Detector(
            ASSIGNMENT_PATTERN,
            lambda match: _assigned_secret_length(match, whole_matches),
        ),
        _Detector(ACCESS_KEY_PATTERN, F.length),
        _Detector(HEX_PATTERN, F.length),
        _Detector(
            CANDIDATE_PATTERN,
            lambda match: when(models.looks_random(match), F.length(match)).otherwise(
                0
            ),
        ),
    ]
    return sort_array(
        concat(
            *(
                _detect_spans(text, i, detector, length_fn)
                for i, detector in enumerate(detectors)
            )
        )
    )


def find_secret_spans(
    text: Column, models: MarkovModels, whole_matches: bool = False
) -> Column:
    """Return each secret's ``kind``, ``start`` and ``end``. Offsets are zero-based code points, end-exclusive.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Spans of the same kind do not overlap, but a secret
    matched by several detectors is reported once per detector. For ``assign``, the span covers the assigned value, or
    with ``whole_matches``, the assignment from its name to the end of its value.
    """

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind_no"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(_spans(text, models, F.length, whole_matches), resolve_kind)


def redact_text(text: Column, models: MarkovModels, mask: str = MASK) -> Column:
    """Replace each secret with ``mask``, merging overlapping or adjacent spans. Nulls are preserved."""

    # Use byte offsets: bytes allow random access, whereas character offsets require a scan from the start each time.
    def mask_spans(data: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            gap = substring(data, prev_end + 1, span["start"] - prev_end).cast("string")
            return when((i == 0) | (span["start"] > prev_end), concat(gap, lit(mask)))

        suffix = substring(
            data, zeroifnull(array_max(max_ends)) + 1, F.length(data)
        ).cast("string")
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        ends = _prefix_scan(spans["end"], greatest)
        return let(
            text.cast("binary"),
            lambda data: let(ends, lambda max_ends: mask_spans(data, spans, max_ends)),
        )

    return when(
        text.isNotNull(),
        let(_spans(text, models, octet_length, whole_matches=False), redact),
    )


def scan_documents(
    documents_df: DataFrame, models: MarkovModels, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row. See :func:`find_secret_spans` for the span format.

    A null or empty text has no spans. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    return select_texts(documents_df).select(
        "doc_id", find_secret_spans(col("text"), models, whole_matches).alias("spans")
    )


def redact_documents(documents_df: DataFrame, models: MarkovModels) -> DataFrame:
    """Redact secrets in the ``text`` column, preserving all rows and other columns."""
    return documents_df.withColumn("text", redact_text(col("text"), models))
