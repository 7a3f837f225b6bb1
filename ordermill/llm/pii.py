"""Masking personal data, and the words that would give it away again.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. Masking one
achieves little if the rare name beside it occurs only there. So the corpus is asked how much each
term of an entity's documents tells about it, after Sánchez and Batet's C-sanitisation (2016):

    disclosure(entity, term) = PMI(entity, term) / IC(entity)

That is the share of the entity's information content, ``-log p(entity)``, which a reader gains
from the term: 0 if they are unrelated, and 1 if the term never occurs without the entity. A term
that discloses too much gives way to a broader one, or is removed if that discloses too much as
well. Built-in functions do all the work.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    forall,
    format_string,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    some,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from ordermill.llm import spans
from ordermill.llm.rows import (
    join_results,
    document_key,
    alias_columns,
    materialize_to_scratch,
    temp_column_name,
    text_or_empty,
)

REDACTION_MARKER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class Detector:
    """A kind of entity: the matches of a Java pattern that pass a check, with no retries.

    Matches with the same ``identity`` are mentions of one entity.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


# The look-behinds and possessive repeats change no match. They keep a long run of letters or
# digits from taking quadratic time or overflowing the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits),
)


def truncated(term: Column) -> Column:
    """A term's first three characters, as when a postcode gives way to its district."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


def from_taxonomy(broader: Mapping[str, str]) -> Callable[[Column], Column]:
    """Generalise by a small table from lower-case terms to broader ones."""
    table = map_from_arrays(lit(list(broader)), lit(list(broader.values())))
    return lambda term: try_element_at(table, term)


@dataclass(frozen=True)
class RedactionPolicy:
    """What to protect, and how strictly.

    A term co-occurs with an entity in each document that holds both, however far apart. If it
    discloses more than ``max_disclosure``, even from a single meeting, it is hidden throughout
    every document that mentions the entity.
    ``generalise`` gives the broader form of a lower-case term, or null.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.8
    generalise: Callable[[Column], Column] = truncated


def with_pii_spans(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    column: str = "pii",
) -> DataFrame:
    """Add a column of the spans to hide, each with its ``kind`` and ``replacement``.

    Spans are ordered by start and then as the detectors are; spans of different kinds may overlap.
    Revealing terms have the kind ``term``. A document that mentions no entity has no spans, and
    neither has a null or empty text. Repeated rows all count and all get the same spans. Texts of
    any length are searched whole. Other columns pass through, but for one of the new column's name,
    and no rows give no rows.
    """
    key = document_key()
    # Unlike a filter, exploding does not search each text a second time.
    if_any = F.filter(
        array(_find_mentions(text_or_empty(), policy)), lambda found: size(found) > 0
    )
    private = documents.select(
        *alias_columns(key), "text", explode(if_any).alias("mentions")
    )
    private = materialize_to_scratch(private.withColumn("document", xxhash64(*key)))

    mentions = private.select(*key, inline("mentions"))
    masked = mentions.withColumn("replacement", format_string("[%s]", upper("kind")))
    revealing = _find_disclosing_terms(documents, private, policy).withColumns(
        {"rank": lit(len(policy.detectors)), "kind": lit("term")}
    )
    span = struct("start", "rank", "end", "kind", "replacement").alias("span")
    ordered = transform(sort_array(collect_set("span")), lambda s: s.dropFields("rank"))
    found = masked.select(*key, span).union(revealing.select(*key, span))
    per_document = materialize_to_scratch(
        found.groupBy(*key).agg(ordered.alias(column))
    )
    return join_results(documents, per_document, key).withColumn(
        column, coalesce(column, array())
    )


def redact_pii(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """The documents with those spans replaced in their ``text``. A null text stays null."""
    found = temp_column_name(documents)
    text = spans.replace_spans(
        col("text"), col(found), lambda span: span["replacement"]
    )
    return with_pii_spans(documents, policy, found).withColumn("text", text).drop(found)


def _find_mentions(text: Column, policy: RedactionPolicy) -> Column:
    """The spans of a text's entities."""

    def detected(rank: int, detector: Detector) -> Column:
        def mention(match: Column) -> Column:
            entity = xxhash64(lit(detector.kind), detector.identity(match["value"]))
            fields = {"rank": lit(rank), "kind": lit(detector.kind), "entity": entity}
            return struct(
                *alias_columns({"start": match["start"], "end": match["end"]} | fields)
            )

        found = spans.find_match_spans(text, detector.pattern)
        return transform(
            F.filter(found, lambda m: detector.is_valid(m["value"])), mention
        )

    return concat(*(detected(*ranked) for ranked in enumerate(policy.detectors)))


def _mask_mentions() -> Column:
    """The ``text`` with its ``mentions`` blank, as the parts of an entity are no terms."""

    def blank(mention: Column) -> Column:
        return repeat(lit(" "), mention["end"] - mention["start"])

    return spans.replace_spans(col("text"), col("mentions"), blank)


def _forms(text: Column, policy: RedactionPolicy) -> Column:
    """A row for each distinct ``form``, plain and broader, of a text's terms."""

    def with_broader(terms: Column) -> Column:
        broader = transform(terms, lambda term: policy.generalise(term))
        return array_union(terms, array_compact(broader))

    words = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    return explode(spans.let(transform(words, lower), with_broader)).alias("form")


def _find_disclosing_terms(
    documents: DataFrame, private: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """The span and ``replacement`` of each term that discloses an entity of its document."""
    unsafe = materialize_to_scratch(_find_unsafe_forms(documents, private, policy))

    def unsafe_as(name: str) -> DataFrame:
        return unsafe.withColumnRenamed("form", name)

    words = spans.let(
        _mask_mentions(), lambda text: spans.find_match_spans(text, _TERM_PATTERN)
    )
    terms = private.select(*document_key(), "document", inline(words))
    terms = terms.withColumn("term", lower("value"))
    hidden = terms.join(unsafe_as("term"), ["document", "term"])

    # A term is generalised only if that is safe for all the entities of its document.
    removed = unsafe_as("broader").withColumn("removed", lit(REDACTION_MARKER))
    return (
        hidden.withColumn("broader", policy.generalise(col("term")))
        .join(removed, ["document", "broader"], "left")
        .withColumn(
            "replacement", coalesce("removed", "broader", lit(REDACTION_MARKER))
        )
    )


def _find_unsafe_forms(
    documents: DataFrame, private: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each ``document`` with each ``form`` in it that breaks the policy for one of its entities."""
    information = log(documents.count() / col("entity_documents"))

    def discloses(together: Column) -> Column:
        mutual_information = information + log(together / col("form_documents"))
        return mutual_information > policy.max_disclosure * information

    # Two things meet at most as often as the rarer occurs. If that is harmless, none need counting.
    sightings = materialize_to_scratch(
        _count_form_documents(documents, private, policy)
        .join(_count_cohort_documents(private), "document")
        .filter(discloses(least("entity_documents", "form_documents")))
    )
    pair = {name: col(name) for name in ("cohort", "form")}
    disclosing = materialize_to_scratch(
        sightings.groupBy(*pair, "entity_documents", "form_documents")
        .count()
        .filter(discloses(col("count")))
        .select(*pair, lit(True).alias("discloses"))
    )
    found = join_results(sightings, disclosing, pair, col("document"))
    return found.filter("discloses").select("document", "form").distinct()


def _count_form_documents(
    documents: DataFrame, private: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each ``form`` of each private row, with the number of all documents where it is readable."""
    readable = materialize_to_scratch(
        private.select("document", _forms(_mask_mentions(), policy))
    )

    def tally(forms: DataFrame, weight: int, needed: bool = False) -> DataFrame:
        return forms.select(
            "form", *alias_columns({"weight": lit(weight), "needed": lit(needed)})
        )

    # Private texts are taken out and put back blanked, which saves detecting entities twice.
    written = _forms(col("text"), policy)
    frequencies = materialize_to_scratch(
        tally(documents.select(written), 1)
        .union(tally(private.select(written), -1))
        .union(tally(readable, 1, needed=True))
        .groupBy("form")
        .agg(F.sum("weight").alias("form_documents"), some("needed").alias("needed"))
        .filter("needed")
        .drop("needed")
    )
    return join_results(readable, frequencies, {"form": col("form")}, col("document"))


def _count_cohort_documents(private: DataFrame) -> DataFrame:
    """Each ``cohort`` of each document, with the number of documents that mention it.

    A cohort is all the entities that occur in exactly the same documents. Any term tells as much
    of one as of another, so a long list of addresses is paired with its terms only once.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    sightings = materialize_to_scratch(
        private.select("document", entity).groupBy("document", "entity").count()
    )
    entities = sightings.groupBy("entity").agg(
        bit_xor("document").alias("cohort"), F.sum("count").alias("entity_documents")
    )
    counted = join_results(
        sightings,
        materialize_to_scratch(entities),
        {"entity": col("entity")},
        col("document"),
    )
    return counted.select("document", "cohort", "entity_documents").distinct()
