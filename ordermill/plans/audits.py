"""Audits that reconcile raw and cleaned rows and detect data quality issues that cleaning misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    min_by,
    regexp_replace,
    zeroifnull,
)

from ordermill import schema
from ordermill.functions.dates import parse_date
from ordermill.functions.numeric import as_double, exact_sum
from ordermill.operators.joins import (
    attach,
    fits_broadcast,
    split_by_bloom_filter,
    size_in_bytes,
)
from ordermill.plans import cleaning, features, totals
from ordermill.runtime.scratch import materialize


def build_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row with counts of duplicate, invalid (after deduplication) and retained rows."""
    order_stats_df = (
        cleaning.validate(raw)
        .groupBy("order_id")
        .agg(count("*").alias("copies"), min_by("is_valid", "row_no").alias("is_kept"))
    )
    return order_stats_df.selectExpr(
        "nvl(sum(copies), 0) AS rows_in",
        "nvl(sum(copies - 1), 0) AS duplicates_removed",
        "count_if(NOT is_kept) AS invalid_removed",
        "count_if(is_kept) AS rows_kept",
    ).withColumn("rows_removed", expr("rows_in - rows_kept"))


def get_rejected_rows(raw: DataFrame, date_patterns: Sequence[str] = ()) -> DataFrame:
    """Return every raw row rejected by cleaning, with all its columns and the rule it failed.

    Duplicates also include the ``first_row_no`` of their order.
    """
    dedup_rule = cleaning.build_dedup_rule("row_no = nvl(first_row_no, row_no)")
    rejected_df = cleaning.set_aside(_with_first_row_no(raw), dedup_rule, date_patterns)
    return rejected_df.selectExpr(
        "* EXCEPT (first_row_no)", "nullif(first_row_no, row_no) AS first_row_no"
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Count each duplicated order's versions, and flag orders dropped despite a valid version."""
    duplicates_df = cleaning.nan_to_null(
        _with_first_row_no(raw).filter("first_row_no IS NOT NULL")
    )
    versions_df = duplicates_df.groupBy(*schema.ORDER).agg(
        count("*").alias("copies"),
        F.min("row_no").alias("first"),
        F.max("row_no").alias("last"),
    )
    return (
        cleaning.validate(versions_df)
        .groupBy("order_id")
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS versions"),
            expr("min(first) AS first_row_no"),
            expr("max(last) AS last_row_no"),
            expr("sum(if(is_valid, copies, 0)) AS valid_copies"),
            expr("bool_or(is_valid) AND NOT min_by(is_valid, first) AS lost"),
        )
    )


def source_file_quality(raw: DataFrame) -> DataFrame:
    """Summarize cleaning outcomes and malformed dates per source file.

    ``blocking_dates`` counts malformed dates on otherwise retained rows, which fail the transform.
    """
    is_malformed = col("order_date").isNotNull() & parse_date("order_date").isNull()
    raw_stats_df = raw.groupBy("source_file").agg(
        count("*").alias("rows_landed"), count_if(is_malformed).alias("malformed_dates")
    )
    deduped_stats_df = (
        cleaning.first_rows(raw)
        .groupBy("source_file")
        .agg(
            expr("count_if(NOT is_valid) AS invalid"),
            expr("count_if(is_valid) AS kept"),
            expr("count_if(meets_rules AND NOT is_valid) AS blocking_dates"),
            expr("min(order_date) FILTER (WHERE is_valid) AS first_date"),
            expr("max(order_date) FILTER (WHERE is_valid) AS last_date"),
            exact_sum("if(is_valid, total_revenue, NULL)").alias("kept_revenue"),
        )
    )
    return raw_stats_df.join(deduped_stats_df, "source_file", "left").selectExpr(
        "source_file",
        "rows_landed",
        "rows_landed - nvl(invalid + kept, 0) AS duplicates",
        "nvl(invalid, 0) AS invalid",
        "nvl(kept, 0) AS kept",
        "malformed_dates",
        "nvl(blocking_dates, 0) AS blocking_dates",
        "first_date",
        "last_date",
        "double(kept_revenue) AS kept_revenue",
    )


def find_price_inconsistencies(orders: DataFrame) -> DataFrame:
    """Return products whose net prices do not match price and discount, with the total discrepancy."""
    priced_df = features.with_pricing(orders.filter("product_id IS NOT NULL"))
    discrepancy = exact_sum("if(price_coherent, NULL, gap * quantity_sold)")
    return (
        priced_df.withColumn("gap", features.net_price_gap())
        .groupBy("product_id", "product_category")
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(NOT price_coherent) AS incoherent_orders"),
            expr("count_if(discounted_price IS NULL) AS missing_net_price"),
            zeroifnull(as_double(discrepancy)).alias("amount_at_stake"),
        )
        .filter("incoherent_orders > 0")
    )


def find_label_variants(orders: DataFrame) -> DataFrame:
    """Find variants of a more common label, which split its totals across rows in the marts.

    Two labels are variants if they differ only in case, Unicode form, internal whitespace or
    invisible characters. ``usual_label`` is the spelling with the most orders.
    """
    metrics = {"order_count": totals.ORDERS, "revenue": totals.REVENUE}
    aggregated_df = totals.aggregate_by(orders, schema.LABEL_COLUMNS, metrics.values())
    unpivoted_df = aggregated_df.unpivot(
        totals.get_total_names(metrics.values()),
        schema.LABEL_COLUMNS,
        "column_name",
        "label",
    )
    labels_df = totals.roll_up(
        unpivoted_df.dropna(subset="label"), ["column_name", "label"], metrics.values()
    )
    normalized_label = collate(regexp_replace("label", r"(?U)\s+", " "), "UNICODE_CI")
    window = Window.partitionBy("column_name", normalized_label).orderBy(
        desc("order_rows"), "label"
    )
    canonical_label = first("label").over(window).alias("usual_label")
    variants_df = labels_df.select(
        "column_name", "label", canonical_label, *totals.columns(metrics)
    )
    return variants_df.filter("label <> usual_label")


def detect_daily_volume_anomalies(
    orders: DataFrame, max_gap_days: int = 366
) -> DataFrame:
    """Flag days with anomalous order volume, e.g. promotions, placeholder dates or missing files.

    Every day of a trading period is checked, including days with no orders. A gap of more than
    ``max_gap_days`` ends a period, so an outlier date does not create a false gap. Each day is
    compared with the medians of the four preceding and four following working days on the same
    weekday. A working day has at least 10% of the period's median orders, so an outage of any
    length cannot become the baseline. A day must deviate from both medians by over 50% and four
    Poisson standard deviations, so seasonal shifts and the end of the data are not flagged.
    """
    daily_df = orders.groupBy("order_date").agg(count("*").alias("orders"))
    gap_sql = "datediff(order_date, lag(order_date) OVER (ORDER BY order_date))"
    gaps_df = daily_df.selectExpr(
        "*", f"if({gap_sql} <= {max_gap_days}, {gap_sql}, NULL) AS pause"
    )
    periods_df = gaps_df.selectExpr(
        "*", "count_if(pause IS NULL) OVER (ORDER BY order_date) AS period"
    )
    days_df = periods_df.selectExpr(
        "*", "orders * 10 >= median(orders) OVER (PARTITION BY period) AS is_working"
    ).withColumn("back", expr("explode(sequence(0, nvl(pause, 1) - 1))"))
    calendar_df = days_df.selectExpr(
        "period",
        "date_sub(order_date, back) AS order_date",
        "if(back = 0, orders, 0) AS order_count",
        "if(back = 0 AND is_working, orders, NULL) AS working_count",
    )

    def build_median_sql(offset_function: str) -> str:
        window_sql = "(PARTITION BY period, weekday(order_date) ORDER BY order_date)"
        counts = [
            f"nvl({offset_function}(working_count, {offset}) IGNORE NULLS OVER {window_sql}, 0)"
            for offset in range(1, 5)
        ]
        sorted_counts = f"sort_array(array({', '.join(counts)}))"
        return f"({sorted_counts}[1] + {sorted_counts}[2]) / 2"

    baselines_df = calendar_df.selectExpr(
        "order_date",
        "order_count",
        f"{build_median_sql('lag')} AS usual_before",
        f"{build_median_sql('lead')} AS usual_after",
    )
    low, high = (f"{func}(usual_before, usual_after)" for func in ("least", "greatest"))
    anomaly_type_sql = f"""
        CASE WHEN order_count - {high} > greatest({high} / 2, 4 * sqrt({high} + 1)) THEN 'spike'
             WHEN {low} - order_count > greatest({low} / 2, 4 * sqrt({low}))
             THEN if(order_count = 0, 'gap', 'dip')
        END
    """
    return baselines_df.withColumn("kind", expr(anomaly_type_sql)).filter(
        "kind IS NOT NULL"
    )


def _with_first_row_no(raw: DataFrame) -> DataFrame:
    """Add the order's minimum ``row_no`` as ``first_row_no``, for orders with multiple rows.

    A window over ``order_id`` would send all duplicates of an order to one task. Aggregating
    reduces them before the shuffle, and only duplicated orders take part in the join. If there are
    too many to broadcast, a Bloom filter limits the shuffle to candidate rows.
    """
    order_stats_df = raw.groupBy("order_id").agg(
        F.min("row_no").alias("first_row_no"), count("*").alias("copies")
    )
    duplicates_df = materialize(order_stats_df.filter("copies > 1").drop("copies"))
    size_bytes = size_in_bytes(duplicates_df)
    if fits_broadcast(raw.sparkSession, size_bytes):
        return attach(
            raw, duplicates_df, ["order_id"], spread_by="row_no", lookup_size=size_bytes
        )
    candidates_df, unique_df = split_by_bloom_filter(raw, duplicates_df, "order_id")
    joined_df = attach(
        candidates_df,
        duplicates_df,
        ["order_id"],
        spread_by="row_no",
        lookup_size=size_bytes,
    )
    return joined_df.unionByName(unique_df, allowMissingColumns=True)
