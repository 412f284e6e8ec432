"""Declared layout of the four donation tables.

A provider (donor) offers food as listings; a receiver (recipient) claims listings.
Each table has a single-column key, and three nullable references tie them together:

    food_listings.provider_id -> providers.provider_id
    claims.food_id            -> food_listings.food_id
    claims.receiver_id        -> receivers.receiver_id

The specs below drive type conversion of upload batches, key and reference checks,
table creation and the loaders, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Kinds of declared column. Text columns may carry a length limit.
ID = "id"  # 64-bit integer
INT = "int"  # 32-bit integer
DATE = "date"
TIMESTAMP = "timestamp"  # date and time without a zone
TEXT = "text"

# Longest accepted value of a limited text column, in characters (code points).
TEXT_LIMIT = 255

_SPARK_TYPES = {
    ID: T.LongType(),
    INT: T.IntegerType(),
    DATE: T.DateType(),
    TIMESTAMP: T.TimestampNTZType(),
    TEXT: T.StringType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    limit: int | None = None  # only for TEXT

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str
    references: tuple[Reference, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def text_schema(self) -> T.StructType:
        """The same columns, all as text: the shape of an upload batch."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _text(name: str, limited: bool = True) -> ColumnSpec:
    return ColumnSpec(name, TEXT, TEXT_LIMIT if limited else None)


PROVIDERS = TableSpec(
    "providers",
    (
        ColumnSpec("provider_id", ID),
        _text("name"),
        _text("type"),
        _text("address", limited=False),
        _text("city"),
        _text("contact"),
    ),
    key="provider_id",
)

RECEIVERS = TableSpec(
    "receivers",
    (
        ColumnSpec("receiver_id", ID),
        _text("name"),
        _text("type"),
        _text("city"),
        _text("contact"),
    ),
    key="receiver_id",
)

FOOD_LISTINGS = TableSpec(
    "food_listings",
    (
        ColumnSpec("food_id", ID),
        _text("food_name"),
        ColumnSpec("quantity", INT),
        ColumnSpec("expiry_date", DATE),
        ColumnSpec("provider_id", ID),
        _text("provider_type"),
        _text("location"),
        _text("food_type"),
        _text("meal_type"),
    ),
    key="food_id",
    references=(Reference("provider_id", "providers", "provider_id"),),
)

CLAIMS = TableSpec(
    "claims",
    (
        ColumnSpec("claim_id", ID),
        ColumnSpec("food_id", ID),
        ColumnSpec("receiver_id", ID),
        _text("status"),
        ColumnSpec("timestamp", TIMESTAMP),
    ),
    key="claim_id",
    references=(
        Reference("food_id", "food_listings", "food_id"),
        Reference("receiver_id", "receivers", "receiver_id"),
    ),
)

# Load order: parents before the tables that refer to them.
MANIFEST: tuple[TableSpec, ...] = (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS)
SPECS: dict[str, TableSpec] = {s.name: s for s in MANIFEST}

# Default upload file of each table.
UPLOAD_FILES: dict[str, str] = {
    "providers": "providers_data.csv",
    "receivers": "receivers_data.csv",
    "food_listings": "food_listings_data.csv",
    "claims": "claims_data.csv",
}

# Status value that marks a claim as fulfilled; compared exactly, case and spaces included.
COMPLETED = "Completed"

# Listing columns under the capitalised names the analyses and listing views show.
LISTING_DISPLAY_NAMES: dict[str, str] = {
    "food_id": "Food_ID",
    "food_name": "Food_Name",
    "quantity": "Quantity",
    "expiry_date": "Expiry_Date",
    "provider_id": "Provider_ID",
    "provider_type": "Provider_Type",
    "location": "Location",
    "food_type": "Food_Type",
    "meal_type": "Meal_Type",
}
