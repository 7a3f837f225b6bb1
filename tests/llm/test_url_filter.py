"""Test URL rules, and the language models against a reference implementation. All URLs are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ordermill.llm import queries
from ordermill.llm.url_filter import UrlRule, classify_urls
from tests.builders import make_df, values
from tests.llm.corpora import table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("without_python_workers")


def make_pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, {"page_id": "bigint", "url": "string"}, enumerate(urls))
    )


def log_ratios(urls, verdicts, order=4):
    def normalise_url(url):
        without_scheme = re.sub("^[a-z]+://", "", (url or "").encode().lower().decode())
        return re.sub("[^!-~]", "\x01", re.sub("[0-9]", "0", without_scheme))

    def iter_ngrams(url):
        padded = "\x02" * order + normalise_url(url) + "\x03"
        for end in range(order, len(padded)):
            yield [padded[end - length : end] for length in range(order + 1)], padded[
                end
            ]

    ngram_counts = defaultdict(Counter)
    for url, verdict in zip(urls, verdicts, strict=True):
        for contexts, symbol in iter_ngrams(url):
            for context in contexts:
                ngram_counts[verdict, context][symbol] += 1

    def estimate_probability(verdict, contexts, symbol):
        estimate = 1 / 61
        for counts in filter(
            None, (ngram_counts[verdict, context] for context in contexts)
        ):
            estimate = (counts[symbol] + len(counts) * estimate) / (
                counts.total() + len(counts)
            )
        return estimate

    def compute_mean_log_ratio(url):
        ratios = [
            estimate_probability("block", *ngram)
            / estimate_probability("allow", *ngram)
            for ngram in iter_ngrams(url)
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    return list(map(compute_mean_log_ratio, urls))


@pytest.mark.usefixtures("as_at_scale")
def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = {
        "https://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/://b/": ("net", "/fr/://b/", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É😀.com:80/\n": ("É😀.com:80", "/\n", None, None),
        f"http://a.org/{'x' * 50_000}": ("a.org", f"/{'x' * 50_000}", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = [*cases, *cases]
    classified = (
        classify_urls(make_pages(spark, urls), queries.URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [(r.host, r.path, r.rule, r.rule and r.verdict) for r in classified] == 2 * [
        *cases.values()
    ]
    assert {row.verdict for row in classified} == {"allow", "block"}
    expected = log_ratios(urls, [cases[url][-1] for url in urls])
    assert [row.log_ratio for row in classified] == pytest.approx(expected, abs=1e-8)


def test_unmatched_urls_are_classified_by_character_ngrams(spark):
    rng = random.Random(0)
    benign_words = ["library", "science", "garden", "history"]
    spam_words = ["casino", "jackpot", "pills", "xxx"]

    def make_urls(words, domain, count):
        return [
            f"http://{domain}/{'-'.join(rng.choices(words, k=5))}" for _ in range(count)
        ]

    matched_urls = make_urls(benign_words, "a.example", 200) + make_urls(
        spam_words, "b.example", 200
    )
    unmatched_urls = make_urls(benign_words, "c.example", 20) + make_urls(
        spam_words, "c.example", 20
    )
    rules = [UrlRule("allow", "a.example", "/"), UrlRule("block", "b.example", "/")]
    classified_df = classify_urls(
        make_pages(spark, matched_urls + unmatched_urls), rules
    )
    unmatched_df = classified_df.filter("rule IS NULL").orderBy("page_id")
    verdicts, probabilities = zip(
        *values(unmatched_df, "verdict", "block_probability"), strict=True
    )
    assert verdicts == ("allow",) * 20 + ("block",) * 20
    assert max(probabilities[:20]) < 0.1 and min(probabilities[20:]) > 0.9


def test_final_model_includes_template_held_out_for_calibration(spark):
    templates = (f"b.example/jackpot{'x' * length}/" for length in range(50))
    held_out = next(
        template
        for template in templates
        if zlib.crc32(f"{template}000".encode()) % 5 == 0
    )
    blocked = [f"http://{held_out}{i}" for i in range(100, 200)]
    allowed = [
        f"http://a.example/{word}"
        for word in ("library", "science", "garden", "history")
    ]
    urls = [*blocked, *allowed, blocked[0].replace("b.example", "c.example")]
    rules = [UrlRule("allow", "a.example", "/"), UrlRule("block", "b.example", "/")]
    classified = (
        classify_urls(make_pages(spark, urls), rules).orderBy("page_id").collect()
    )
    expected = log_ratios(urls, ["block"] * 100 + ["allow"] * 4 + [None])
    assert [row.log_ratio for row in classified] == pytest.approx(expected, abs=1e-8)
    assert (classified[-1].rule, classified[-1].verdict) == (None, "block")


def test_only_rules_block_when_training_data_is_insufficient(spark):
    rules = [UrlRule("block", "net", "/")]
    classified_df = classify_urls(
        make_pages(spark, ["a://a.net/", "a://a.org/"]), rules
    ).orderBy("page_id")
    assert values(classified_df, "verdict") == ["block", "allow"]
    assert values(classify_urls(make_pages(spark, []), [])) == []


def test_probabilities_are_calibrated_on_sample_data(spark, largest_sample_dir):
    urls = [
        url for _, url in sorted(table(largest_sample_dir, "pages", "page_id", "url"))
    ]
    classified = (
        queries.url_verdicts(spark, largest_sample_dir).orderBy("page_id").collect()
    )
    expected = log_ratios(urls, [row.rule and row.verdict for row in classified])
    assert [row.log_ratio for row in classified] == pytest.approx(expected, abs=1e-8)
    errors = [
        row.block_probability - (row.verdict == "block")
        for row in classified
        if row.rule
    ]
    assert abs(sum(errors)) < 0.03 * len(errors)
    assert sum(abs(error) > 0.5 for error in errors) < 0.05 * len(errors)
