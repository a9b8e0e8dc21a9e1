"""Detect personal data (PII) and the quasi-identifiers that could reveal it after masking.

The protected *entities* are email addresses, IP addresses, card numbers and phone numbers matched
by regex. Masking an entity is not enough if a co-occurring term, such as a name or street, rarely
appears elsewhere. Following Sánchez and Batet, "C-sanitized" (2016), a term's disclosure risk is
its pointwise mutual information (PMI) with the entity over all documents, divided by the entity's
information content. A risk of 1 means every document containing the term also contains the entity.

A high-risk term is generalised to its prefix, or removed if the prefix is also high-risk.
The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.spans import (
    SpanPattern,
    find_pattern_spans,
    concat_and_sort_spans,
    let,
    empty_spans,
    placeholder,
    replace_spans,
)
from tallyhouse.operators.joins import attach, lookup, matching
from tallyhouse.session import materialise

_OCTET_REGEX = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM_REGEX = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# Quantifiers are possessive, and a failed match is not retried within the same character run.
# This does not affect the matches, but avoids quadratic time and stack overflows on long runs.
BASE_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    SpanPattern(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^(?:{_OCTET_REGEX}\.){{3}}{_OCTET_REGEX}$"),
    ),
    SpanPattern("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SpanPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        needs="+",
    ),
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    The disclosure risk must be at least ``threshold``, and the two must co-occur in at least
    ``min_texts`` distinct texts, since a rare word has spuriously high PMI with anything near it.
    """

    threshold: float = 0.9
    min_texts: int = 3

    def is_reached(self, cooccurrences: Column, n_docs: int) -> Column:
        """Check the risk threshold, using the ``with_term`` and ``with_entity`` document counts."""
        information_content = F.log(n_docs / F.col("with_entity"))
        pmi = F.log(cooccurrences / F.col("with_term")) + information_content
        return (information_content > 0) & (pmi >= self.threshold * information_content)


def find_personal_data(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``sanitise`` replaces.

    Entity spans use the kinds in ``BASE_PATTERNS`` and may overlap. Terms elsewhere in the text
    that disclose one of its entities have kind 'generalised' or 'removed', so a text without
    entities has no spans. An entity present in every document has no information to disclose.

    Null and empty texts have no spans. The threshold is inclusive. Duplicate rows count as separate
    documents but as one distinct text, and get identical results. Extra columns are ignored, and
    empty input returns no rows.
    """
    rows = select_texts(docs).select("doc_id", _text_digest())
    with_spans = lookup(rows, _find_spans_by_text(docs, disclosure), "digest")
    return with_spans.select(
        "doc_id", F.coalesce("spans", empty_spans()).alias("spans")
    )


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact the ``find_personal_data`` spans in ``text``, preserving all rows and columns.

    An entity is replaced with its kind, such as ``[EMAIL]``, and a term with a prefix such as
    ``Mar*`` or with ``[REMOVED]``. A null text stays null.
    """

    def build_replacement(span: Column, _length: Column) -> Column:
        is_generalised = span["kind"] == "generalised"
        return F.when(is_generalised, _stem(span["value"])).otherwise(placeholder(span))

    rows = docs.select(F.struct("*").alias("row"), _text_digest())
    redacted = replace_spans(F.col("row.text"), F.col("spans"), build_replacement)
    with_spans = lookup(rows, _find_spans_by_text(docs, disclosure), "digest")
    return with_spans.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 224)).alias("digest")


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _explode_terms() -> Column:
    """Explode the text into one ``term`` row per distinct lowercase term or stem."""

    def with_stems(terms: Column) -> Column:
        return F.array_union(terms, F.transform(terms, _stem))

    raw_terms = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_REGEX), 0))
    return F.explode(
        let(F.transform(raw_terms, lambda t: F.lower(t)), with_stems)
    ).alias("term")


def _normalise_entity(span: Column) -> Column:
    """Return a canonical entity key that ignores case and card or phone number formatting."""
    is_number = span["kind"].isin("card", "phone")
    value = F.when(is_number, _extract_digits(span["value"])).otherwise(
        F.lower(span["value"])
    )
    return F.concat_ws(":", span["kind"], value)


def _find_spans_by_text(docs: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    """Return ``spans`` for each distinct text containing personal data, keyed by ``digest``."""
    docs = select_texts(docs)
    pii_docs = docs.withColumn(
        "base", find_pattern_spans(F.col("text"), BASE_PATTERNS)
    ).filter("size(base) > 0")
    texts = pii_docs.groupBy(_text_digest()).agg(
        F.first("text").alias("text"),
        F.first("base").alias("base"),
        F.count("*").alias("copies"),
    )
    texts = materialise(texts)
    term_spans = _find_term_spans(
        texts, materialise(_find_disclosing_terms(docs, texts, disclosure))
    )
    spans = concat_and_sort_spans(F.col("base"), F.coalesce("added", empty_spans()))
    return texts.join(term_spans, "digest", "left").select(
        "digest", spans.alias("spans")
    )


def _find_entity_mentions(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return each text's mentions of entities that occur in at least ``min_texts`` distinct texts.

    Entities that always co-occur have the same disclosure risk, so they form one ``cohort``. This
    avoids a cross product of entries and terms when a contact directory is duplicated.
    """
    entity = F.explode(F.array_distinct(F.transform("base", _normalise_entity))).alias(
        "entity"
    )
    mentions = texts.select("digest", "copies", entity)
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("digest")).alias("cohort"),
    )
    frequent_mentions = attach(
        mentions, entity_stats.filter(F.col("texts") >= min_texts), "entity"
    )
    return frequent_mentions.select("digest", "cohort", "with_entity").distinct()


def _find_disclosing_terms(
    docs: DataFrame, texts: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return (``digest``, ``term``) for each term or stem that discloses an entity in its text.

    Term-entity pairs are pruned before counting if even their maximum possible co-occurrence count
    would not reach the threshold.
    """
    n_docs = docs.count()
    mentions = materialise(_find_entity_mentions(texts, disclosure.min_texts))
    doc_freqs = (
        docs.select(_explode_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    doc_freqs = doc_freqs.filter(F.col("with_term") >= disclosure.min_texts)
    terms = texts.join(mentions, "digest", "semi").select(
        "digest", "copies", _explode_terms()
    )
    pairs = attach(terms, doc_freqs, "term").join(mentions, "digest")
    max_cooccurrences = F.least("with_term", "with_entity")
    pairs = materialise(pairs.filter(disclosure.is_reached(max_cooccurrences, n_docs)))
    disclosing_pairs = (
        pairs.groupBy("cohort", "with_entity", "term", "with_term")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
        .filter(F.col("texts") >= disclosure.min_texts)
        .filter(disclosure.is_reached(F.col("together"), n_docs))
        .select("cohort", "term")
    )
    return (
        matching(pairs, disclosing_pairs, "cohort", "term")
        .select("digest", "term")
        .distinct()
    )


def _find_term_spans(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return the spans of disclosing terms outside entity spans as ``added``, per ``digest``."""
    masked_text = replace_spans(
        F.col("text"), F.col("base"), lambda _, n: F.repeat(F.lit(" "), n)
    )
    term_spans = (
        texts.join(disclosing_terms, "digest", "semi")
        .select(
            "digest", F.inline(let(masked_text, SpanPattern("term", _TERM_REGEX).find))
        )
        .withColumns({"term": F.lower("value"), "stem": _stem(F.lower("value"))})
    )
    stems = disclosing_terms.selectExpr(
        "digest", "term AS stem", "true AS stem_reveals"
    )
    term_spans = term_spans.join(disclosing_terms, ["digest", "term"], "semi")
    term_spans = term_spans.join(stems, ["digest", "stem"], "left")
    can_generalise = F.col("stem_reveals").isNull() & (F.length("value") > _STEM_LENGTH)
    kind = F.when(can_generalise, "generalised").otherwise("removed").alias("kind")
    return term_spans.groupBy("digest").agg(
        F.collect_list(F.struct("start", "end", kind, "value")).alias("added")
    )
