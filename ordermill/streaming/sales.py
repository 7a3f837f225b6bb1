"""Streaming jobs that maintain sales metrics. Deliveries must arrive in ``row_no`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ordermill import schema
from ordermill.incremental.marts import IncrementalMart, IncrementalProductTotals
from ordermill.incremental.orders import FeedRules, DeduplicatedOrders
from ordermill.operators.dedup import keep_first
from ordermill.operators.ordering import top_k
from ordermill.plans import marts, totals
from ordermill.sources.batch_table import BatchTable
from ordermill.streaming.job import StreamJob


class DailySales(StreamJob):
    """Maintains the daily sales table. Late-arriving orders always count on their order date."""

    def __init__(
        self, spark: SparkSession, job_dir: str, rules: FeedRules = FeedRules()
    ):
        super().__init__(spark, job_dir)
        self.orders = DeduplicatedOrders(spark, f"{job_dir}/orders", rules)
        self.days = IncrementalMart(spark, f"{job_dir}/daily_sales", marts.DAILY_SALES)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.orders.merge(batch_id, batch_df)
        self.days.follow(self.orders)

    def result(self) -> DataFrame:
        """Return the daily sales, ordered by date."""
        return self.days.read()


class TopProducts(StreamJob):
    """Maintains a ranking of the top (product, category) pairs by cumulative revenue.

    Totals are kept for all pairs, so a pair that enters the ranking includes its earlier revenue.
    Revenue never decreases, so only the previous top pairs and those the batch changed are ranked.
    """

    _KEYS = marts.BY_PRODUCT.keys
    _FIGURES = {
        "total_revenue": totals.REVENUE,
        "total_units": totals.UNITS,
        "nb_orders": totals.ORDERS_WITH_ID,
    }

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: FeedRules = FeedRules(),
        count: int = marts.TOP_PRODUCT_COUNT,
    ):
        super().__init__(spark, job_dir)
        self._count = count
        self.orders = DeduplicatedOrders(spark, f"{job_dir}/orders", rules)
        self.products = IncrementalProductTotals(spark, f"{job_dir}/product_totals")
        metric_types = {name: metric.kind for name, metric in self._FIGURES.items()}
        ranking_schema = {
            **schema.get_column_types(*self._KEYS),
            "rank": "int",
            **metric_types,
        }
        self.ranking = BatchTable(spark, f"{job_dir}/ranking", ranking_schema)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.orders.merge(batch_id, batch_df)
        self.products.follow(self.orders)

        order_by = [desc("total_revenue"), *self._KEYS]
        changed_df = self.products.changed_totals(batch_id)
        top_changed_df = top_k(
            changed_df.select(*self._KEYS, *totals.columns(self._FIGURES)),
            order_by,
            self._count,
        )
        candidates_df = keep_first(
            top_changed_df.unionByName(self.ranking.read()), self._KEYS, order_by
        )
        self.ranking.replace(batch_id, top_k(candidates_df, order_by, self._count))

    def result(self) -> DataFrame:
        """Return the top products, ordered by rank."""
        return self.ranking.read().orderBy("rank")
