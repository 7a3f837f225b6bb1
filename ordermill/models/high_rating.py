"""Predict which orders will be rated highly, using a model trained on earlier orders.

Ratings depend far more on the product than on the order, and most products have few orders, so
this uses a beta-binomial model. A product's rate of high ratings is shrunk towards the rate of the
order's category, which is in turn shrunk towards the overall rate. Unseen products fall back to
the category rate, and unseen categories to the overall rate.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from ordermill.operators.joins import attach
from ordermill.plans.features import with_fixed_segments
from ordermill.runtime.scratch import materialize

#: Pseudo-count, in orders, given to the overall rate when smoothing a category's rate.
_CATEGORY_PRIOR_ORDERS = 20

#: Bounds the learned weight of the category prior to roughly 0.01 to 100 orders.
_AGREEMENT_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class HighRatingModel:
    """Rating counts per product and category, and the weight of the category prior in orders."""

    products: DataFrame
    categories: DataFrame
    overall_share: float
    prior_orders: float

    @classmethod
    def fit(cls, orders: DataFrame) -> "HighRatingModel":
        """Fit the model on materialized orders with an ``is_high_rating`` column."""
        products = _count_ratings(
            orders.filter("product_id IS NOT NULL"), "product_id", "product"
        )
        categories = _count_ratings(orders, "product_category", "category")
        base_rate = categories.selectExpr(
            "(nvl(sum(category_high), 0) + 0.5D) / (nvl(sum(category_orders), 0) + 1)"
        ).first()[0]

        # The more ratings disagree within a product, the less informative a single order is.
        product_rate = "product_high / product_orders"
        disagreement = products.selectExpr(
            f"avg({product_rate} * try_divide(product_orders - product_high, product_orders - 1))"
        ).first()[0]
        agreement = (
            0.5
            if disagreement is None
            else 1 - disagreement / (base_rate * (1 - base_rate))
        )
        agreement = min(max(agreement, _AGREEMENT_RANGE[0]), _AGREEMENT_RANGE[1])
        return cls(products, categories, base_rate, 1 / agreement - 1)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the ``probability`` of a high rating, without using the orders' own ratings."""
        enriched = attach(orders, self.products, ["product_id"], spread_by="row_no")
        enriched = attach(
            enriched, self.categories, ["product_category"], spread_by="row_no"
        )
        category_rate = _smoothed_rate_sql(
            "category", f"{self.overall_share}D", _CATEGORY_PRIOR_ORDERS
        )
        probability = _smoothed_rate_sql("product", category_rate, self.prior_orders)
        return enriched.selectExpr(*orders.columns, f"{probability} AS probability")


def score_holdout_orders(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on the clean orders dated before ``cutoff``, and score all others."""
    examples = materialize(
        with_fixed_segments(orders).selectExpr(
            "row_no",
            "product_id",
            "product_category",
            "is_high_rating",
            f"order_date < DATE '{cutoff}' AS is_earlier",
        )
    )
    model = HighRatingModel.fit(examples.filter("is_earlier"))
    scored = model.score(examples.filter("NOT is_earlier"))
    return scored.select("row_no", "is_high_rating", "probability")


def _count_ratings(orders: DataFrame, key: str, level: str) -> DataFrame:
    return materialize(
        orders.groupBy(key).agg(
            count("*").alias(f"{level}_orders"),
            count_if("is_high_rating").alias(f"{level}_high"),
        )
    )


def _smoothed_rate_sql(level: str, prior_rate: str, prior_orders: float) -> str:
    """Return SQL for a level's rate of high ratings, smoothed towards ``prior_rate``."""
    high_count = f"nvl({level}_high, 0)"
    order_count = f"nvl({level}_orders, 0)"
    return f"({high_count} + {prior_orders}D * ({prior_rate})) / ({order_count} + {prior_orders}D)"
