"""Removal of personal data, and of the words that would give it away, with DataFrame functions only.

Patterns find the protected entities: e-mail and IP addresses, card and telephone numbers. Hiding them is not enough
if a name or a place in the same text occurs, across the corpus, with hardly anything else. Following Sánchez and
Batet (2016), a term t discloses an entity c to the degree

    PMI(c; t) / IC(c) = log(P(c, t) / (P(c) P(t))) / -log P(c),

which is 1 if t always comes with c and 0 if they are independent. The probabilities are shares of all documents. A
term that discloses too much is generalised to its longest stem that does not, or removed if there is none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    forall,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from touchline.functions.sql import to_columns
from touchline.llm.corpus import unwrap_rows, workspace, wrap_rows
from touchline.llm.spans import find_match_spans, replace
from touchline.llm.sparse_join import SparseTable
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_WORD_PATTERN = r"[\p{L}\p{M}]+"
_WORD_SEPARATOR_PATTERN = r"[\P{L}&&\P{M}]+"
_SPANS_SCHEMA = (
    "array<struct<start: int, stop: int, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class EntityKind:
    """One kind of protected entity.

    Attributes:
        pattern: A Java regular expression.
        hint: A cheaper expression that every text with a match also matches.
        is_valid: Which matches count. The search does not go back into one that fails.
        identity: What different spellings of one entity have in common.
    """

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


# Look-behinds and possessive loops keep the search linear and off the stack, without changing what is found.
PII_ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    EntityKind(
        "card", r"[0-9](?:[ -]?+[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Which terms give an entity away.

    Attributes:
        max_disclosure: The share of an entity's information that a term may reveal.
        min_support: So many different texts must hold both, however far apart. With two, either one can unmask the
            other. With one, every word that is rare enough would count as disclosing.
        stem_lengths: The generalisations to try, in order: so many first letters, and an asterisk.
    """

    max_disclosure: float = 0.8
    min_support: int = 2
    stem_lengths: Sequence[int] = (4, 2)


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = PII_ENTITY_KINDS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Every row with the `spans` to hide in its text, and the `sanitised_text`.

    A span has a `start` and an exclusive `stop` in code points, a `kind` and a `replacement`. Its kind is that of an
    entity, "generalised" or "removed". Spans are sorted by start; those of different kinds of entity may overlap.
    A disclosing term is hidden throughout the texts that also hold its entity, and nowhere else, so a text
    without an entity never changes.

    A null text stays null and has no spans. Repeated rows count in the probabilities, but only once as support.
    Other columns pass through, unless they are named like a result. Texts of any length are searched whole, and an
    empty table gives an empty one.
    """
    with workspace(docs.sparkSession) as keep:
        mentioning = materialize(_find_texts_with_entities(docs, kinds))
        contexts = materialize(_build_cooccurrences(mentioning, policy))
        risky = materialize(_find_disclosing_forms(docs, contexts, policy))
        term_spans = _build_term_spans(mentioning, contexts, risky, policy)
        terms = SparseTable(term_spans, "text_key", "3 + 8 * size(term_spans)", keep)

    text = col("row.text")
    rows = terms.joined_to(wrap_rows(docs, "xxhash64(text) AS text_key"), "left")
    entity_spans = transform(
        _detect_entities(text, kinds),
        lambda span: struct(
            span.start, span.stop, span.kind, format_string("[%s]", upper(span.kind))
        ),
    )
    spans = sort_array(
        concat(
            entity_spans.cast(_SPANS_SCHEMA),
            coalesce("term_spans", array().cast(_SPANS_SCHEMA)),
        )
    )
    return unwrap_rows(
        rows.withColumn("spans", spans),
        spans=col("spans"),
        sanitised_text=replace(text, col("spans"), lambda span, _: span.replacement),
    )


def _detect_entities(text: Column, kinds: Sequence[EntityKind]) -> Column:
    """The spans of all entities, sorted, each with its `kind` and a hash of the `entity`."""

    def of_kind(kind: EntityKind) -> Column:
        def described(span: Column) -> Column:
            entity = xxhash64(lit(kind.name), kind.identity(span.value))
            return (
                span.dropFields("value")
                .withField("kind", lit(kind.name))
                .withField("entity", entity)
            )

        valid = F.filter(
            find_match_spans(text, kind.pattern), lambda span: kind.is_valid(span.value)
        )
        return when(text.rlike(kind.hint), transform(valid, described)).otherwise(
            array()
        )

    return sort_array(concat(*map(of_kind, kinds)))


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), _WORD_SEPARATOR_PATTERN), "")


def _stem(word: Column, length: int) -> Column:
    return concat(substring(word, 1, length), lit("*"))


def _generalise_word(word: Column, policy: DisclosurePolicy) -> Column:
    """A word and its ever more general stems."""
    return array(word, *(_stem(word, length) for length in policy.stem_lengths))


def _find_texts_with_entities(
    docs: DataFrame, kinds: Sequence[EntityKind]
) -> DataFrame:
    """The distinct texts with `entities`, their `copies` and `terms`, and the text with the entities `blanked`."""
    # Through a generator the search runs once; a filter on its result would be given a copy of the expression.
    found = F.filter(
        array(_detect_entities(col("text"), kinds)), lambda spans: size(spans) > 0
    )
    texts = (
        docs.select("text", explode(found).alias("entities"))
        .groupBy("text", "entities")
        .count()
    )
    blanked = replace(
        col("text"), col("entities"), lambda _, length: repeat(lit(" "), length)
    )
    terms = array_distinct(_words(col("text"))).alias("terms")
    return texts.select(
        *to_columns("entities", text_key="xxhash64(text)", copies="count"),
        terms,
        blanked.alias("blanked"),
    )


def _build_cooccurrences(mentioning: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """One row per text, `entity` and `term` anywhere in it, for the entities that enough texts hold."""
    mentions = mentioning.withColumn(
        "entity", explode(array_distinct("entities.entity"))
    )
    supported = (
        mentions.groupBy("entity")
        .count()
        .filter(f"count >= {policy.min_support}")
        .select("entity")
    )
    held = lookup(mentions.select("text_key", "entity"), supported, "entity", "semi")
    return lookup(
        held,
        mentioning.select("text_key", "copies", explode_outer("terms").alias("term")),
        "text_key",
    )


def _find_disclosing_forms(
    docs: DataFrame, contexts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """The pairs of an `entity` and a `form`, a word or a stem, that reveals too much of it."""
    together = (
        contexts.select(
            "text_key",
            "copies",
            "entity",
            explode(_generalise_word(col("term"), policy)).alias("form"),
        )
        .distinct()
        .groupBy("entity", "form")
        .agg(*to_columns(with_both="sum(copies)", support="count(*)"))
        .filter(f"support >= {policy.min_support}")
    )
    entities = (
        contexts.drop("term")
        .distinct()
        .groupBy("entity")
        .agg(*to_columns(with_entity="sum(copies)"))
    )

    def stems(length: int) -> Column:
        return array_distinct(transform("words", lambda word: _stem(word, length)))

    vocabulary = (
        docs.select(array_distinct(_words(col("text"))).alias("words"))
        .select(
            explode(concat("words", *map(stems, policy.stem_lengths))).alias("form")
        )
        .groupBy("form")
        .agg(*to_columns(with_form="count(*)"))
    )
    total = docs.count()
    mutual_information = f"log({total}D * with_both / with_entity / with_form)"
    information_content = f"log({total}D / with_entity)"
    return (
        lookup(lookup(together, entities, "entity"), vocabulary, "form")
        .filter(
            f"with_entity < {total} AND {mutual_information} > {policy.max_disclosure}D * {information_content}"
        )
        .select("entity", "form")
    )


def _build_term_spans(
    mentioning: DataFrame,
    contexts: DataFrame,
    risky: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """The `term_spans` of each text. A term is generalised past its last form that discloses an entity there."""
    disclosing = lookup(
        contexts, risky.toDF("entity", "term"), ["entity", "term"], "semi"
    )
    levels = disclosing.select(
        "*", posexplode(_generalise_word(col("term"), policy)).alias("level", "form")
    )
    safe = materialize(
        lookup(levels, risky, ["entity", "form"], "semi")
        .groupBy("text_key", "term")
        .agg(
            get(_generalise_word(col("term"), policy), F.max("level") + 1).alias("stem")
        )
    )
    words = (
        mentioning.join(safe.select("text_key").distinct(), "text_key")
        .select("text_key", inline(find_match_spans(col("blanked"), _WORD_PATTERN)))
        .withColumn("term", lower("value"))
    )
    span = f"struct(start, stop, IF(stem IS NULL, '{REMOVED}', '{GENERALISED}'), coalesce(stem, '[REMOVED]'))"
    found = words.join(safe, ["text_key", "term"])
    return found.groupBy("text_key").agg(
        *to_columns(term_spans=f"CAST(collect_list({span}) AS {_SPANS_SCHEMA})")
    )
