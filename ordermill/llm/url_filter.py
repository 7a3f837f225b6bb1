"""Judging URLs by rules, and by character language models where no rule fits.

The URLs that the rules accept and those that they reject each train a variable-order Markov model
with Witten-Bell smoothing. Any URL then gets the difference of its two log-likelihoods per symbol,
which a calibration on held-out URLs turns into the probability that it belongs with the rejected.
URLs are held out only to fit that calibration; the models that score have counted them all.
Built-in functions do all the work on URLs.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    rint,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from ordermill.llm.rows import join_results, alias_columns, materialize_to_scratch

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "(?s)://([^/?#]*)([^?#]*)"

_OTHER, _START, _END = "\x01", "\x02", "\x03"

#: Lower-case letters, punctuation, one symbol for all digits, one for all else, and the end.
_ALPHABET_SIZE = len(string.ascii_lowercase + string.punctuation) + 3

#: One in so many of the URLs that rules judge is held out for calibration.
_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """A verdict on a host and all its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path, as in ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a URL with these parts."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict``.

    The longest rule that fits a page's ``url`` decides; of two as long, the one that blocks. With
    none, ``rule`` is null and the page is blocked if its probability exceeds ``threshold``. The
    models look back up to ``order`` symbols. Unless rules accept some page and reject another,
    there is nothing to learn from and the probability is 0.

    A URL that is null or has no ``://`` has an empty host and path, and is judged like any other.
    Repeated URLs all count in training, and get one verdict. URLs of any length count whole. Other
    columns pass through, but for those of the added names, and no rows give no rows.
    """
    url = coalesce(col("url"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    ruled = pages.withColumns({"host": _lower_ascii(host), "path": path})
    ruled = ruled.withColumns(_match_rules(rules))

    spelling = {"spelling": _normalize_url(url)}
    counts = {verdict: count_if(col("verdict") == verdict) for verdict in VERDICTS}
    urls = materialize_to_scratch(
        ruled.groupBy(*alias_columns(spelling)).agg(*alias_columns(counts))
    )
    scored = materialize_to_scratch(
        _with_log_ratios(urls, _fit_ngram_model(urls, order), order)
    )

    judged = join_results(
        ruled, scored.select("spelling", "log_ratio"), spelling, col("page_id")
    )
    judged = judged.withColumn(
        "block_probability", _calibrate_block_probability(urls, order)
    )
    learned = when(col("block_probability") > threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", coalesce("verdict", learned))


def compute_ngram_log_ratios(grams: DataFrame, order: int) -> DataFrame:
    """For each ``gram``, how much likelier its last symbol is among rejected URLs, in nats.

    ``grams`` holds strings of ``order + 1`` symbols with their counts under each verdict, which may
    be 0. A context that was followed ``n`` times by ``t`` different symbols leaves the share
    ``t / (n + t)`` to the context one shorter, and the empty context to the uniform distribution.
    """
    length = explode(sequence(lit(1), lit(order + 1))).alias("length")
    suffixes = grams.select("*", length).withColumn("suffix", right("gram", "length"))
    counted = _sum_verdict_counts(suffixes, "suffix")
    context = Window.partitionBy(left("suffix", F.length("suffix") - 1))

    def level(verdict: str) -> Column:
        kinds = count_if(col(verdict) > 0).over(context)
        mass = F.sum(verdict).over(context) + kinds
        own = try_divide(verdict, mass)
        passed = try_divide(kinds, mass)
        return struct(
            zeroifnull(own).alias("own"), nvl(passed, lit(1.0)).alias("passed")
        )

    def probability(verdict: str) -> Column:
        shortest_first = sort_array(collect_list(struct("length", verdict)))[verdict]
        uniform = lit(1 / _ALPHABET_SIZE)
        return aggregate(
            shortest_first, uniform, lambda p, at: at["own"] + at["passed"] * p
        )

    levels = counted.select("suffix", *(level(name).alias(name) for name in VERDICTS))
    ratio = log(probability("block") / probability("allow")).alias("log_ratio")
    return suffixes.drop(*VERDICTS).join(levels, "suffix").groupBy("gram").agg(ratio)


def _sum_verdict_counts(rows: DataFrame, key: Column | str) -> DataFrame:
    return rows.groupBy(key).agg(*(F.sum(name).alias(name) for name in VERDICTS))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules(rules: Sequence[UrlRule]) -> dict[str, Column]:
    strongest_first = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )

    def of_winner(field: str) -> Column:
        fitting = [
            when(rule.fits(col("host"), col("path")), getattr(rule, field))
            for rule in strongest_first
        ]
        return coalesce(*fitting, lit(None).cast("string"))

    return {"rule": of_winner("name"), "verdict": of_winner("verdict")}


def _normalize_url(url: Column) -> Column:
    """A URL in the models' alphabet, without its scheme."""
    bare = regexp_replace(_lower_ascii(url), "^[a-z]+://", "")
    return regexp_replace(translate(bare, string.digits, "0" * 10), "[^!-~]", _OTHER)


def _is_held_out() -> Column:
    return crc32(col("spelling").cast("binary")) % _FOLDS == 0


def _explode_ngrams(order: int) -> Column:
    """A row for each symbol of a spelling, its end included, with the ``order`` before it."""
    padded = concat(lit(_START * order), "spelling", lit(_END))
    overlapping = lit(f"(?=(.{{{order + 1}}}))")
    return explode(regexp_extract_all(padded, overlapping)).alias("gram")


def _fit_ngram_model(urls: DataFrame, order: int) -> DataFrame:
    """The ``log_ratio`` of every gram of the spellings, also of those that count 0 times."""
    grams = materialize_to_scratch(
        _sum_verdict_counts(urls.select(_explode_ngrams(order), *VERDICTS), "gram")
    )
    return materialize_to_scratch(compute_ngram_log_ratios(grams, order))


def _with_log_ratios(urls: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Add to each spelling the mean ``log_ratio`` of its symbols, its end included."""
    # A digest stands for the spelling, which would otherwise be copied once per symbol.
    keyed = urls.withColumn("digest", unhex(md5("spelling")))
    symbols = keyed.select("digest", _explode_ngrams(order))
    rated = join_results(symbols, model, {"gram": col("gram")}, col("digest"))
    # Whole billionths add up alike in any order.
    mean = F.sum(rint(col("log_ratio") * 1e9).cast("long")) / 1e9 / count("*")
    return keyed.join(
        rated.groupBy("digest").agg(mean.alias("log_ratio")), "digest"
    ).drop("digest")


def _calibrate_block_probability(urls: DataFrame, order: int) -> Column:
    """The probability of rejection, as an expression of ``log_ratio``.

    It is fitted on the held-out spellings, as scored by models that have counted only the others.
    Log ratios are bounded, so rounding them leaves a bounded number of bins to collect.
    """
    if not all(urls.agg(*map(F.sum, VERDICTS)).first()):
        return lit(0.0)
    weights = {name: when(_is_held_out(), 0).otherwise(col(name)) for name in VERDICTS}
    model = _fit_ngram_model(urls.withColumns(weights), order)
    held_out = _with_log_ratios(urls.filter(_is_held_out()), model, order)
    bins = _sum_verdict_counts(
        held_out, F.round("log_ratio", 2).alias("ratio")
    ).collect()
    slope, shift = _fit_platt_scaling(sorted(bins))
    return 1 / (1 + exp(-slope * col("log_ratio") - shift))


def _fit_platt_scaling(bins: list[Row]) -> tuple[float, float]:
    """Slope and shift of a logistic fit, by damped Newton steps, with a prior of 1 and 0."""
    slope, shift = 1.0, 0.0
    for _ in range(200):
        by_slope = slope - 1
        by_shift = shift
        squares = 1.0
        mixed = 0.0
        plain = 1.0
        for ratio, allowed, blocked in bins:
            predicted = 0.5 + 0.5 * math.tanh((slope * ratio + shift) / 2)
            error = (allowed + blocked) * predicted - blocked
            weight = (allowed + blocked) * predicted * (1 - predicted)
            by_slope += error * ratio
            by_shift += error
            squares += weight * ratio**2
            mixed += weight * ratio
            plain += weight
        determinant = squares * plain - mixed**2
        slope_step = (plain * by_slope - mixed * by_shift) / determinant
        shift_step = (squares * by_shift - mixed * by_slope) / determinant
        length = math.hypot(slope_step, shift_step)
        slope = slope - slope_step / max(length, 1)
        shift = shift - shift_step / max(length, 1)
        if length < 1e-9:
            break
    return slope, shift
