"""Find and redact secrets in text using only built-in Spark SQL functions.

Regex rules detect secrets with a known format. Other secrets are detected by two character-level
Markov models, one for random strings and one for ordinary identifiers: a long token is flagged if
it is much more likely under the random model.
"""

from __future__ import annotations

import itertools
import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.frames import constant_array, evaluate_once, running


class Rule(NamedTuple):
    """A regex rule whose capture ``group`` is a secret if it has at least ``least_length`` chars.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
RANDOM_TOKEN_RULE = Rule("random", "[A-Za-z0-9+/_-]{16,}")

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
# State 0 represents both the start of a string and any character outside the alphabet.
_STATE_CHAR_CLASSES = (
    "^",
    *(char_class for char_class in _CHAR_CLASSES for _ in char_class),
)
_NUM_STATES = len(_STATE_CHAR_CLASSES)
_CLASS_SMOOTHING_WEIGHT = 0.25


def _encode_transitions(value: Column) -> Column:
    """Encode each character's (previous state, current state) pair as an integer."""
    char_states = F.transform(
        F.split(value, ""), lambda char: F.position(char, F.lit(_ALPHABET))
    )

    def encode_pairs(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.zeroifnull(F.get(states, i - 1)) * _NUM_STATES + state,
        )

    return evaluate_once(char_states, encode_pairs)


def _compute_log_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Return the smoothed log-probability of every transition.

    Estimates are interpolated with a Markov chain over character classes, so a letter pair missing
    from the samples still gets a probability typical of letter pairs.
    """
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for transition, count in counts.items():
        src, dst = divmod(transition, _NUM_STATES)
        state_totals[src] += count
        class_totals[_STATE_CHAR_CLASSES[src]] += count
        class_counts[_STATE_CHAR_CLASSES[src], _STATE_CHAR_CLASSES[dst]] += count

    def probability(src: int, dst: int) -> float:
        src_class = _STATE_CHAR_CLASSES[src]
        dst_class = _STATE_CHAR_CLASSES[dst]
        class_prob = (class_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHAR_CLASSES) + 1
        )
        prior = class_prob / len(dst_class)
        char_prob = (counts.get(src * _NUM_STATES + dst, 0) + prior) / (
            state_totals[src] + 1
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * prior + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    return [
        math.log(probability(*pair))
        for pair in itertools.product(range(_NUM_STATES), repeat=2)
    ]


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios of the random model to the ordinary model."""

    log_ratios: Sequence[float]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in nats. Higher means more likely random."""

        def sum_log_ratios(ratios: Column) -> Column:
            return F.aggregate(
                _encode_transitions(value), F.lit(0.0), lambda acc, x: acc + ratios[x]
            )

        return evaluate_once(constant_array(self.log_ratios, "double"), sum_log_ratios)


def fit_secret_model(
    samples: DataFrame, value: str = "value", is_secret: str = "is_secret"
) -> SecretModel:
    """Fit both Markov models from the transition counts of the labelled strings.

    At most two counts per transition are collected to the driver. Rows with a null or an empty
    string are ignored, and duplicate rows are each counted. With no samples the two models are
    identical, and no string is classified as random.
    """
    labelled_df = samples.select(value, F.col(is_secret).cast("boolean")).toDF(
        "value", "is_secret"
    )
    labelled_df = labelled_df.filter("value != '' AND is_secret IS NOT NULL")
    transitions_df = labelled_df.select(
        "is_secret", F.explode(_encode_transitions(F.col("value"))).alias("step")
    )
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for label, transition, count in (
        transitions_df.groupBy("is_secret", "step").count().collect()
    ):
        counts[label][transition] = count
    random_logp = _compute_log_probabilities(counts[True])
    ordinary_logp = _compute_log_probabilities(counts[False])
    return SecretModel(
        [round(ratio, 4) for ratio in map(operator.sub, random_logp, ordinary_logp)]
    )


def build_weakly_labelled_samples(
    docs: DataFrame,
    text: str = "text",
    num_docs: int = 2_000,
    max_phrases: int = 20_000,
) -> DataFrame:
    """Generate ``value`` and ``is_secret`` training samples from an unlabelled corpus.

    Up to ``max_phrases`` short phrases are sampled by hash from about ``num_docs`` documents,
    excluding rule matches. Each phrase yields a negative sample, formatted as an identifier, and a
    positive sample, hashed and written in a common key encoding.
    """
    modulus = max(docs.count() // num_docs, 1)
    sampled_df = docs.select(F.col(text).alias("text")).filter(
        F.xxhash64("text") % modulus == 0
    )
    scrubbed = F.regexp_replace("text", "|".join(rule.pattern for rule in RULES), ".")
    matches = F.regexp_extract_all(
        scrubbed, F.lit(r"\b[A-Za-z]{1,24}( [A-Za-z]{1,24}){0,2}\b"), 0
    )
    phrases_df = sampled_df.select(F.explode(matches).alias("phrase")).distinct()
    phrases_df = phrases_df.orderBy(F.xxhash64("phrase")).limit(max_phrases)

    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    digits = F.shiftrightunsigned(F.xxhash64(digest), 1).cast("string")
    snake = F.translate(F.lower(phrase), " ", "_")
    camel = F.translate(F.initcap(phrase), " ", "")
    joined = (F.translate(phrase, " ", separator) for separator in ("", "-", "/"))
    numbered = (
        F.concat(camel, digits.substr(2, 2)),
        F.concat_ws("_", snake, digits.substr(2, 4)),
    )
    identifiers = [
        snake,
        F.upper(snake),
        camel,
        F.upper(camel),
        *joined,
        *numbered,
        digits,
    ]
    base64 = F.base64(F.unhex(digest)).substr(1, 40)
    base36 = F.concat(*(F.conv(digest.substr(start, 15), 16, 36) for start in (1, 16)))
    hexadecimal = digest.substr(1, 32)
    keys = [
        hexadecimal,
        F.upper(hexadecimal),
        base36,
        base64,
        F.translate(base64, "+/", "-_"),
    ]

    def make_sample(variants: list[Column], label: bool) -> Column:
        variant = F.array(*variants)[F.pmod(F.hash(phrase), F.lit(len(variants)))]
        return F.struct(variant.alias("value"), F.lit(label).alias("is_secret"))

    return phrases_df.select(
        F.inline(F.array(make_sample(identifiers, False), make_sample(keys, True)))
    )


def _find_rule_spans(
    text: Column,
    rule: Rule,
    order: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Return the spans of a rule's leftmost non-overlapping matches that qualify as secrets.

    Spark's regex functions do not return match offsets, so they are computed as a running sum of
    the match and gap lengths.
    """

    def extract_secret(match: Column) -> Column:
        return (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )

    def is_secret(match: Column) -> Column:
        return (F.length(extract_secret(match)) >= rule.least_length) & predicate(
            extract_secret(match)
        )

    def to_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match if whole_matches else extract_secret(match)),
            "order": F.lit(order),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.when(
            is_secret(match), F.struct(*(v.alias(name) for name, v in fields.items()))
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, running(lengths, operator.add), to_span)
        )
        return F.when(F.exists(matches, is_secret), spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_spans
    )


def _find_all_spans(
    text: Column, model: SecretModel, threshold: float, whole_matches: bool = False
) -> Column:
    def is_random(value: Column) -> Column:
        return model.log_likelihood_ratio(value) >= threshold

    def select_output_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    rule_spans = (
        _find_rule_spans(text, rule, i, lambda _: F.lit(True), whole_matches)
        for i, rule in enumerate(RULES)
    )
    all_spans = F.concat(
        *rule_spans,
        _find_rule_spans(text, RANDOM_TOKEN_RULE, len(RULES), is_random, whole_matches),
    )
    return F.transform(F.sort_array(all_spans), select_output_fields)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    output: str = "secrets",
    threshold: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a column with the ``kind``, ``start`` and ``end`` of every secret in each full text.

    Offsets are zero-based, end-exclusive and measured in code points. For an assignment, the span
    covers only the value; with ``whole_matches`` it starts at the keyword. Spans are sorted by
    start, then by :data:`RULES` order with ``random`` last. Spans of different kinds may overlap.
    A string is classified as ``random`` if its log-likelihood ratio is at least ``threshold`` nats.

    A null or empty text has no spans, duplicate rows are preserved, and an existing ``output``
    column is overwritten. No shuffle is required.
    """
    return docs.withColumn(
        output, _find_all_spans(F.col(text), model, threshold, whole_matches)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    mask: str = "[SECRET]",
    threshold: float = 10.0,
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``mask``.

    Overlapping or adjacent spans are merged into a single mask. Texts without secrets, including
    nulls, are unchanged.
    """

    def mask_spans(spans: Column, chars: Column) -> Column:
        gap_starts = F.array_prepend(running(spans["end"], F.greatest), 0)
        gap_ends = F.array_append(spans["start"], F.size(chars))
        gaps = F.zip_with(
            gap_starts, gap_ends, lambda start, end: F.array(start, end - start)
        )
        unmasked = F.filter(
            gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(spans))
        )

        def extract_substring(gap: Column) -> Column:
            return F.array_join(F.slice(chars, gap[0] + 1, gap[1]), "")

        return F.concat_ws(mask, F.transform(unmasked, extract_substring))

    def redact(spans: Column) -> Column:
        redacted = evaluate_once(
            F.split(F.make_valid_utf8(text), ""), lambda chars: mask_spans(spans, chars)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col(text))

    return docs.withColumn(
        text, evaluate_once(_find_all_spans(F.col(text), model, threshold), redact)
    )
