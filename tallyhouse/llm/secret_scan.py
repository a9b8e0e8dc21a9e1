"""Detect secrets using regexes for known formats and a character randomness score for the rest.

Two first-order character-level Markov chains are trained on labelled samples, one on random strings
and one on ordinary words and identifiers. A long token is flagged if it is much more likely under
the first. Training and scanning use only built-in Spark functions, and the model is a fixed-size
lookup table embedded in the query plan as a literal, so the scan needs no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.spans import (
    SpanPattern,
    find_pattern_spans,
    let,
    placeholder,
    replace_spans,
)

_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

# Credential assignments with values of six or more characters, access key ids and long hex strings.
BASE_PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT_REGEX,
        lambda v: F.length(F.regexp_extract(v, _ASSIGNMENT_REGEX, 2)) >= 6,
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{16,}", needs="AKIA"),
    SpanPattern("hex", "[0-9a-f]{24,}"),
)

# Token characters, grouped into classes with similar statistics. All are in the range '+' to 'z'.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
_TOKEN_CHARACTERS = "A-Za-z0-9+/_=-"
_FIRST_CODE = ord("+")
_CODES = ord("z") - ord("+") + 1
# Minimum weight of the class-level estimate when smoothing a transition probability.
_CLASS_WEIGHT = 0.3

# SQL expressions for common identifier styles, built from words a, b and c and a small number n.
_IDENTIFIER_STYLES = (
    "a",
    "a || lower(b)",
    "upper(a)",
    "lower(concat_ws('_', a, b, c))",
    "upper(concat_ws('_', a, b))",
    "lower(concat_ws('-', a, b, n))",
    "lower(concat_ws('/', '', a, b, c))",
    "lower(a) || initcap(b) || initcap(c)",
    "initcap(a) || initcap(b) || n",
    "lower(a || '=' || b)",
)
# SQL expressions that encode random bytes in common key formats.
_KEY_STYLES = (
    "lower(hex(bytes))",
    "hex(bytes)",
    "base64(bytes)",
    "translate(base64(bytes), '+/=', '-_')",
    "translate(base64(bytes), '+/=', '')",
    "upper(translate(base64(bytes), '+/=', ''))",
    "lower(translate(base64(bytes), '+/=', ''))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of random to ordinary text for each character bigram, in bits."""

    log_ratios: tuple[float, ...]

    def bits_per_step(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of a token of two or more token characters."""
        lookup_table = F.split(
            F.lit(",".join(f"{bits:.2f}" for bits in self.log_ratios)), ","
        )
        lookup_table = lookup_table.cast("array<double>")
        total = F.aggregate(
            _encode_bigrams(token),
            F.lit(0.0),
            lambda acc, step: acc + lookup_table[step],
        )
        return total / (F.length(token) - 1)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 1.25,
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` of detected secrets and the ``masked`` text for each row.

    Span kinds are those in ``BASE_PATTERNS``, which cover the full match, plus 'random': a token
    that contains a letter, has at least ``min_length`` characters and has a mean log-likelihood
    ratio of at least ``min_bits``. Kinds are matched independently, so their spans may overlap.

    Null and empty texts have no spans. Rows are processed independently, so duplicate rows get
    identical results. Extra columns are ignored, and empty input returns no rows.
    """

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.bits_per_step(token) >= min_bits)

    random_pattern = SpanPattern(
        "random", f"[{_TOKEN_CHARACTERS}]{{{max(min_length, 2)},}}", looks_random
    )
    text = F.col("text")
    masked = replace_spans(text, F.col("spans"), lambda span, _: placeholder(span))
    spans_df = select_texts(docs).withColumn(
        "spans", find_pattern_spans(text, [*BASE_PATTERNS, random_pattern])
    )
    return spans_df.select("doc_id", "spans", masked.alias("masked"))


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Train the model on the string column ``sample`` and the boolean label ``is_random``.

    Nulls and non-token characters are skipped. A chain with no samples has uniform transitions.
    """
    tokens = F.regexp_extract_all("sample", F.lit(f"[{_TOKEN_CHARACTERS}]{{2,}}"), 0)
    bigram_counts_df = (
        samples_df.filter("is_random IS NOT NULL")
        .select("is_random", F.explode(tokens).alias("token"))
        .select("is_random", F.explode(_encode_bigrams(F.col("token"))).alias("step"))
        .groupBy("is_random", "step")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_id, count in bigram_counts_df.collect():
        counts[is_random][_decode_bigram(bigram_id)] = count
    random_probs = _estimate_transition_probabilities(counts[True])
    ordinary_probs = _estimate_transition_probabilities(counts[False])
    bigrams = map(_decode_bigram, range(_CODES**2))
    return RandomnessModel(
        tuple(
            math.log2(random_probs.get(bigram, 1) / ordinary_probs.get(bigram, 1))
            for bigram in bigrams
        )
    )


def generate_labelled_samples(
    docs: DataFrame, n_docs: int = 1000, keys: int = 20_000
) -> DataFrame:
    """Generate training samples for an unlabelled corpus.

    Negative samples are words from about ``n_docs`` hash-sampled documents, used alone or joined
    into identifiers. Positive samples are ``keys`` synthetic keys derived from SHA-256 digests.
    """
    fraction = n_docs / max(docs.count(), 1)
    sampled_df = select_texts(docs).filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) < fraction * 2**40
    )
    words_df = (
        sampled_df.selectExpr(
            "regexp_extract_all(text, '[A-Za-z]+(?![A-Za-z0-9])', 0) AS words"
        )
        .selectExpr("words", "posexplode(words) AS (i, a)")
        .selectExpr(
            "a",
            "words[(i + 1) % size(words)] AS b",
            "words[(i + 2) % size(words)] AS c",
        )
        .selectExpr("*", "hash(a, b, c) AS lot", "string(pmod(hash(b, a), 300)) AS n")
    )
    digests_df = docs.sparkSession.range(keys).selectExpr(
        "id AS lot", "unhex(sha2(string(id), 256)) AS bytes"
    )
    negatives_df = words_df.selectExpr(
        _choose_style_expr(_IDENTIFIER_STYLES), "false AS is_random"
    )
    return negatives_df.unionByName(
        digests_df.selectExpr(_choose_style_expr(_KEY_STYLES), "true AS is_random")
    )


def _choose_style_expr(styles: tuple[str, ...]) -> str:
    return f"elt(int(pmod(lot, {len(styles)})) + 1, {', '.join(styles)}) AS sample"


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram of a token as an integer."""

    def encode_pairs(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(next_codes, lambda code, i: codes[i] * _CODES + code)

    return let(
        F.transform(F.split(token, ""), lambda c: F.ascii(c) - _FIRST_CODE),
        encode_pairs,
    )


def _decode_bigram(step: int) -> tuple[str, str]:
    return chr(_FIRST_CODE + step // _CODES), chr(_FIRST_CODE + step % _CODES)


def _estimate_transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate character transition probabilities, smoothed with class-level probabilities."""
    alphabet = "".join(_CHARACTER_CLASSES)
    probabilities = {}
    for source_class in _CHARACTER_CLASSES:
        smoothed_counts = {}
        for target_class in _CHARACTER_CLASSES:
            class_count = sum(counts[a, b] for a in source_class for b in target_class)
            smoothed_counts |= dict.fromkeys(
                target_class, class_count / len(target_class) + 1 / len(alphabet)
            )
        class_total = sum(smoothed_counts.values())
        for a in source_class:
            total = sum(counts[a, b] for b in alphabet)
            bigram_weight = (1 - _CLASS_WEIGHT) * total / (total + len(alphabet))
            for b in alphabet:
                bigram_prob = counts[a, b] / max(total, 1)
                probabilities[a, b] = (
                    bigram_weight * bigram_prob
                    + (1 - bigram_weight) * smoothed_counts[b] / class_total
                )
    return probabilities
