"""Test redaction of PII and disclosive terms. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.pii import RedactionPolicy, from_taxonomy, redact_pii, with_pii_spans
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, table

pytestmark = pytest.mark.usefixtures("without_python_workers")


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_card(text):
    luhn_terms = (
        sum(divmod(int(d) * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_mentions(text):
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def find_disclosive_spans(texts, policy):
    """Return each text's spans of terms above the disclosure threshold, computed by brute force."""

    def iter_entities(text):
        for start, _, end, kind in find_pii_mentions(text):
            value = text[start:end]
            yield (
                kind,
                extract_digits(value) if kind in ("card", "phone") else value.lower(),
            ), start, end

    def find_non_pii_words(text):
        masked_chars = list(text)
        for _, start, end in iter_entities(text):
            masked_chars[start:end] = " " * (end - start)
        return list(re.finditer(r"[^\W_]+", "".join(masked_chars)))

    def find_cooccurrences(text):
        return [
            (entity, word[0].lower(), word.span())
            for entity, *_ in iter_entities(text)
            for word in find_non_pii_words(text)
        ]

    cooccurrences = list(map(find_cooccurrences, texts))
    term_doc_freq = Counter(
        t
        for text in texts
        for t in {word[0].lower() for word in find_non_pii_words(text)}
    )
    entity_doc_freq = Counter(
        e for text in texts for e in {entity for entity, *_ in iter_entities(text)}
    )
    pair_doc_freq = Counter(
        pair
        for entries in cooccurrences
        for pair in {(e, term) for e, term, _ in entries}
    )

    def is_disclosive(entity, term):
        information_content = math.log(len(texts) / entity_doc_freq[entity])
        pmi = information_content + math.log(
            pair_doc_freq[entity, term] / term_doc_freq[term]
        )
        return pmi > policy.max_disclosure * information_content

    return [
        {span for entity, term, span in entries if is_disclosive(entity, term)}
        for entries in cooccurrences
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_entities_match_reference_detectors(spark):
    fragments = [
        "a",
        "Z",
        "_",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é",
        "😀",
        "1",
        "25",
        "256",
        "0",
    ]
    fragments += ["4111 1111 1111 1111", "x@y.z", "1.2.3.4", "+1 555 0100 99"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += ["a@b.c_d@e.f", "0001.2.3.4", "1.2.3.4.5.6.7.8", f"{'9' * 400}.1.1.1"]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (1, texts[2]),
        *EDGE_CASE_ROWS,
    ]
    detected = values(with_pii_spans(make_documents(spark, rows)), "doc_id", "pii")
    actual = [
        (i, *((s.start, s.end, s.kind) for s in pii if s.kind != "term"))
        for i, pii in detected
    ]
    expected = [
        (i, *((start, end, kind) for start, _, end, kind in find_pii_mentions(text)))
        for i, text in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_long_runs_and_many_mentions_are_not_truncated(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 100_000]
    rows = [*enumerate(f"{run}, x@y.zz" for run in runs), (3, "x@y" + ".z" * 50_000)]
    rows.append((4, "; ".join(f"10.0.{i // 250}.{i % 250}" for i in range(5000))))
    # The runs also occur without an email address, so they are not disclosive.
    non_pii_rows = list(enumerate(runs, 5))
    assert sorted(
        values(redact_pii(make_documents(spark, rows + non_pii_rows)), "doc_id", "text")
    ) == [
        *enumerate(f"{run}, [EMAIL]" for run in runs),
        (3, "[EMAIL]"),
        (4, "; ".join(["[IP]"] * 5000)),
        *non_pii_rows,
    ]


@pytest.mark.parametrize(
    ("taxonomy", "rewritten"),
    [
        (None, "Ask [REDACTED] the har* at [EMAIL]"),
        ({"harpist": "musician"}, "Ask [REDACTED] the musician at [EMAIL]"),
    ],
)
def test_disclosive_terms_are_generalised_or_redacted(spark, taxonomy, rewritten):
    non_pii_rows = [(i, "Ask the musician at the harbour") for i in range(10, 50)]
    pii_rows = [(i, "Ask Quixby the harpist at Q@example.com") for i in (1, 2)]
    single_mention = (3, "Zebulon is at z@example.com")
    policy = (
        RedactionPolicy(generalise=from_taxonomy(taxonomy))
        if taxonomy
        else RedactionPolicy()
    )
    input_df = make_documents(
        spark, [*pii_rows, single_mention, *non_pii_rows, *EDGE_CASE_ROWS]
    )
    redacted_df = redact_pii(input_df, policy)
    assert redacted_df.columns == input_df.columns
    redacted_single_mention = (3, "[REDACTED] [REDACTED] at [EMAIL]")
    assert Counter(values(redacted_df, "doc_id", "text")) == Counter(
        [
            (1, rewritten),
            (2, rewritten),
            redacted_single_mention,
            *non_pii_rows,
            *EDGE_CASE_ROWS,
        ]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_terms_are_counted_and_redacted_across_entire_document(spark):
    body = "and so on " * 50
    letters = [
        (i, f"Dear Quixby, {body} QUIXBY {body} q@example.com") for i in range(3)
    ]
    # A name inside an email address is masked with it, so it adds nothing to the name's frequency.
    name_in_email_rows = [
        (3, f"Zebulon {body} zebulon@a.example"),
        (4, "zebulon@b.example"),
    ]
    non_pii_rows = [
        (5, "Quixby gives no address"),
        *((i, f"Dear all, {body}") for i in range(10, 30)),
    ]
    redacted_df = redact_pii(
        make_documents(
            spark, [*letters, letters[0], *name_in_email_rows, *non_pii_rows]
        )
    )
    assert sorted(values(redacted_df, "doc_id", "text")) == [
        *(
            (i, f"Dear [REDACTED], {body} [REDACTED] {body} [EMAIL]")
            for i in (0, 0, 1, 2)
        ),
        (3, f"[REDACTED] {body} [EMAIL]"),
        (4, "[EMAIL]"),
        *non_pii_rows,
    ]


def test_redacts_every_name_in_long_contact_list(spark):
    contact_list = "; ".join(f"name{i} m{i}@example.com" for i in range(5000))
    redacted_df = redact_pii(
        make_documents(spark, [(1, contact_list), (2, "nothing private")])
    )
    assert sorted(values(redacted_df, "doc_id", "text")) == [
        (1, "; ".join(["[REDACTED] [EMAIL]"] * 5000)),
        (2, "nothing private"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(redact_pii(make_documents(spark, []))) == []


def test_pii_report_matches_reference_on_sample_data(spark, larger_sample_dir):
    ids, texts = zip(
        *table(larger_sample_dir, "documents", "doc_id", "text"), strict=True
    )

    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)
        )

    expected = []
    for doc_id, text, term_spans in zip(
        ids, texts, find_disclosive_spans(texts, RedactionPolicy()), strict=True
    ):
        entity_spans = format_spans(find_pii_mentions(text))
        all_spans = format_spans(
            [
                *find_pii_mentions(text),
                *((start, 4, end, "term") for start, end in term_spans),
            ]
        )
        digest = hashlib.sha256(entity_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *map(entity_spans.count, REFERENCE_DETECTORS), digest, all_spans)
        )
    assert any("term" in row[-1] for row in expected)
    assert sorted(values(queries.personal_data(spark, larger_sample_dir))) == sorted(
        expected
    )
