"""Mix sources to target weights using systematic sampling.

Each source is assigned a target word count. Its documents are mapped to consecutive intervals whose
lengths are their expected copy counts. The intervals are shifted by one random offset, and each
document is sampled once per integer in its interval, so its copy count is always the expected count
rounded down or up. Sorting by size keeps the gap between a source's sampled word count and its
target below the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.llm.rows import (
    join_results,
    document_key,
    alias_columns,
    materialize_to_scratch,
)
from ordermill.llm.words import word_count
from ordermill.operators.ordering import with_running_totals

#: Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

#: Decimal sums are exact, so interval boundaries do not depend on summation order.
_COPIES_TYPE = "decimal(18, 12)"

_OFFSETS = 10**9


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda df: df.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [asc_nulls_last("source")], {"rank": lit(1)}
        )
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "rank"
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample. Requires a ``source`` column.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed to other
    sources up to their caps. Null is its own source. A source with no words or weight has target 0.

    Each row has ``doc_id``, ``text_hash``, ``source``, ``size`` in words, ``source_size``,
    ``target`` and ``copies``. Duplicates by id, text and source share one plan row: ``rows`` counts
    them, and each is sampled ``copies`` times. Ties in size are broken by a hash, so the plan
    depends on the seed but not on the partitioning. Null texts have size 0, and long texts are
    never truncated. Other columns are ignored, and empty input produces empty output.
    """
    key = _mix_join_key()
    word_counts = documents.select(
        *alias_columns(key), word_count(col("text")).alias("size")
    )
    sizes = materialize_to_scratch(
        word_counts.groupBy(*key, "size").agg(count("*").alias("rows"))
    )
    words = col("size") * col("rows")
    sources = materialize_to_scratch(
        sizes.groupBy("source").agg(F.sum(words).alias("source_size"))
    )
    targets = materialize_to_scratch(
        _with_targets(weighting(sources), share, max_copies)
    )

    rate = least(zeroifnull(try_divide("target", "source_size")), lit(max_copies))
    expected_df = join_results(
        sizes, targets, {"source": col("source")}, col("doc_id")
    ).withColumns(
        {
            "expected": rate.cast(_COPIES_TYPE),
            "words": words,
            "draw": xxhash64(lit(seed), "doc_id"),
        }
    )
    cumulative_df = with_running_totals(
        expected_df,
        ["words", "draw", "text_hash"],
        {"reach": col("expected")},
        within=["source"],
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(_OFFSETS)) / _OFFSETS
    end = col("reach") + offset.cast(_COPIES_TYPE)
    copies = (floor(end) - floor(end - col("expected"))).cast("int")
    return cumulative_df.select(
        *key, "size", "rows", "source_size", "target", copies.alias("copies")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan, adding a 1-based ``copy`` index.

    Any existing ``copy`` column is overwritten; all other columns are preserved.
    """
    key = _mix_join_key()
    copy_counts = materialize_to_scratch(
        plan.filter("copies > 0").select(*key, col("copies").alias("copy"))
    )
    joined = join_results(documents, copy_counts, key)
    return joined.withColumn("copy", explode(sequence(lit(1), col("copy"))))


def _mix_join_key() -> dict[str, Column]:
    return document_key() | {"source": col("source")}


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap, using water-filling.

    Sources saturate in order of cap-to-weight ratio. Assuming a prefix of them is saturated gives a
    candidate level, in words per unit weight, for the rest. The true level is the highest of these.
    """
    capped = materialize_to_scratch(
        sources.withColumn("cap", col("source_size") * max_copies)
    )
    weighted = capped.filter("weight > 0")
    total_words, total_weight = capped.agg(
        F.sum("source_size"), F.sum(greatest("weight", lit(0)))
    ).first()
    cumulative_df = with_running_totals(
        weighted.withColumn("room", col("cap") / col("weight")),
        ["room", "source"],
        {"caps": col("cap"), "weights": col("weight")},
    )
    remaining_words = share * (total_words or 0) - (col("caps") - col("cap"))
    remaining_weight = greatest(
        (total_weight or 0) - (col("weights") - col("weight")), "weight"
    )
    level = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(greatest("weight", lit(0)) * level, col("cap").cast("double"))
    return capped.select("source", "source_size", target.alias("target"))
