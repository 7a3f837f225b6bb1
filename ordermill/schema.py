"""The data dictionary: names and types of the columns in each layer."""

from collections.abc import Mapping

Columns = Mapping[str, str]

#: Source schema of a shop's order export, in file column order. The date is an unparsed string.
ORDER: Columns = {
    "order_id": "bigint",
    "order_date": "string",
    "product_id": "bigint",
    "product_category": "string",
    "price": "double",
    "discount_percent": "double",
    "quantity_sold": "bigint",
    "customer_region": "string",
    "payment_method": "string",
    "rating": "double",
    "review_count": "bigint",
    "discounted_price": "double",
    "total_revenue": "double",
}

#: Free-text columns used as reporting dimensions.
LABEL_COLUMNS = ("product_category", "customer_region", "payment_method")

LINEAGE: Columns = {"extracted_at": "timestamp_ntz", "source_file": "string"}

#: An ingested order. ``row_no`` is its position in the source, with lower values being earlier.
RAW: Columns = {"row_no": "bigint", **ORDER, **LINEAGE}

#: A rejected raw row, with the rule and column that caused the rejection.
SET_ASIDE: Columns = {**RAW, "reason": "string", "column_name": "string"}

CLEAN_ORDER: Columns = {**ORDER, "order_date": "date"}

CALENDAR: Columns = {
    "year": "int",
    "month": "int",
    "month_name": "string",
    "quarter": "string",
    "week": "int",
    "day_of_week": "string",
    "is_weekend": "boolean",
}

PRICING: Columns = {
    "revenue_per_unit": "double",
    "discount_amount": "double",
    "has_discount": "boolean",
    "effective_margin": "double",
    "price_coherent": "boolean",
}

SEGMENTS: Columns = {
    "price_segment": "string",
    "discount_segment": "string",
    "rating_segment": "string",
    "volume_segment": "string",
    "is_top_revenue": "boolean",
    "is_high_rating": "boolean",
}

PROCESSED: Columns = {**RAW, **CLEAN_ORDER, **CALENDAR, **PRICING, **SEGMENTS}


def get_column_types(*names: str) -> Columns:
    """Map the given column names to their types in the processed schema."""
    return {name: PROCESSED[name] for name in names}


#: Order-level detail for the dashboard, in the column order that downstream consumers expect.
STAGING: Columns = get_column_types(
    "order_id",
    "order_date",
    *CALENDAR,
    "product_id",
    "product_category",
    "price",
    "discount_percent",
    "discount_amount",
    "has_discount",
    "discounted_price",
    "effective_margin",
    "quantity_sold",
    "total_revenue",
    "revenue_per_unit",
    "customer_region",
    "payment_method",
    "rating",
    "review_count",
    *SEGMENTS,
)

FILE_NAME: Columns = {"file_name": "string"}

#: CSV files stored as one row per line. ``line_id`` is unique and orders the lines within a file.
FILE_LINES: Columns = {"line_id": "bigint", **FILE_NAME, "line_text": "string"}

#: A CSV line that could not be loaded.
REJECTED_LINE: Columns = {
    **FILE_NAME,
    "line_no": "bigint",
    "reason": "string",
    "column_name": "string",
    "line_text": "string",
}

#: A saved selection of dashboard slicers. A null or empty array means the slicer is not set.
DASHBOARD_VIEW: Columns = {
    "view_id": "bigint",
    "view_name": "string",
    "pick_years": "array<int>",
    "pick_quarters": "array<string>",
    "pick_categories": "array<string>",
    "pick_regions": "array<string>",
    "pick_payments": "array<string>",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
