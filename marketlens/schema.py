"""Declared schemas of the eight marketplace datasets and the bundle that carries them.

Every dataset is read by column name against these schemas, so a source with extra
columns still loads and a source with a wrong type fails instead of being guessed.
Ids and zip prefixes are strings (leading zeros matter), money is DECIMAL(12,2) so
sums do not depend on partitioning, and timestamps carry no zone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, INT, DBL = StringType(), TimestampNTZType(), IntegerType(), DoubleType()

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SCHEMAS: dict[str, StructType] = {
    "store_orders": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        *[(name, TS) for name in ORDER_TIMESTAMPS],
    ),
    "customers": _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_items": _struct(
        ("order_id", S),
        ("order_item_id", INT),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _struct(
        ("order_id", S),
        ("payment_sequential", INT),
        ("payment_type", S),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", INT),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _struct(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    "product_category_name_translation": _struct(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
}

DATASETS: tuple[str, ...] = tuple(SCHEMAS)

# The analysis name of each dataset, used when the tables are exposed to SQL.
SQL_NAMES: dict[str, str] = {name: name for name in DATASETS} | {"store_orders": "orders"}


class Tables:
    """The eight datasets of one load, resolved lazily by attribute name.

    A query touches only the datasets it reads, so only those are listed and scanned.
    Build it from a loader (``dataset name -> DataFrame``) or from ready DataFrames.
    """

    def __init__(
        self,
        frames: Mapping[str, DataFrame] | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ) -> None:
        unknown = set(frames or {}) - set(DATASETS)
        if unknown:
            raise ValueError(f"unknown datasets: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"dataset {name} was not supplied")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """A bundle with some datasets swapped, for example pre-filtered orders."""
        merged = Tables({**self._frames, **frames}, self._loader)
        return merged

    @property
    def store_orders(self) -> DataFrame:
        return self["store_orders"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def order_payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def order_reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def product_category_name_translation(self) -> DataFrame:
        return self["product_category_name_translation"]

    @property
    def geolocation(self) -> DataFrame:
        return self["geolocation"]
