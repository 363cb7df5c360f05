"""Column names and schemas for order lines, from the uploaded file to the curated table.

A *title* is a column name as it appears in CSV headers (``Order_Date``). The library and
its Parquet tables use the lower-case form (``order_date``).
"""

from collections.abc import Iterable, Mapping, Sequence

# Standard upload columns, in their default order.
TITLES = (
    "Row_ID",
    "Order_ID",
    "Order_Date",
    "Ship_Date",
    "Ship_Mode",
    "Customer_ID",
    "Customer_Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal_Code",
    "Region",
    "Product_ID",
    "Category",
    "Sub_Category",
    "Product_Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)
# Columns required to validate an order line.
REQUIRED_TITLES = ("Sales", "Profit", "Quantity", "Discount", "Order_Date", "Ship_Date")
# Derived columns added by curation, in output order.
FEATURE_TITLES = (
    "Order_Year",
    "Order_Month",
    "Order_Quarter",
    "Order_DayOfWeek",
    "Delivery_Days",
    "Profit_Margin_Pct",
    "Revenue_Band",
    "Is_Loss",
    "Discount_Band",
    "Revenue_Per_Unit",
    "Profit_Per_Unit",
)

FIELDS = tuple(title.lower() for title in TITLES)
REQUIRED_FIELDS = tuple(title.lower() for title in REQUIRED_TITLES)
FEATURES = tuple(title.lower() for title in FEATURE_TITLES)

MEASURES = ("sales", "quantity", "discount", "profit")
CLIPPED_MEASURES = ("sales", "profit", "quantity")
DATES = ("order_date", "ship_date")
# Business key of an order line, shared by its corrected versions.
LINE_ID = ("order_id", "row_id")

_ORIGIN_TYPES = {
    "upload_id": "bigint",
    "record_no": "bigint",
    "landed_at": "timestamp_ntz",
}
_CLEAN_TYPES = dict.fromkeys(DATES, "date") | dict.fromkeys(MEASURES, "double")
_CURATED_TYPES = _CLEAN_TYPES | {
    "quantity": "int",
    "order_year": "int",
    "order_month": "int",
    "order_quarter": "int",
    "delivery_days": "int",
    "profit_margin_pct": "double",
    "is_loss": "boolean",
    "revenue_per_unit": "double",
    "profit_per_unit": "double",
}

# Lineage columns of a raw line: upload ID, position within the upload and arrival time.
ORIGIN = tuple(_ORIGIN_TYPES)

# Latin-1 maps every byte to a character, so no upload fails to decode.
UPLOAD_ENCODING = "ISO-8859-1"
# The column that holds the path of an uploaded file.
SOURCE_FILE = "source_file"


def _build_ddl(names: Iterable[str], types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {types.get(name, 'string')}" for name in names)


ORIGIN_SCHEMA = _build_ddl(ORIGIN, _ORIGIN_TYPES)
TEXT_SCHEMA = _build_ddl(FIELDS, {})
RAW_SCHEMA = f"{ORIGIN_SCHEMA}, {TEXT_SCHEMA}"
CLEAN_SCHEMA = _build_ddl(FIELDS, _CLEAN_TYPES)
CURATED_SCHEMA = _build_ddl(FIELDS + FEATURES, _CURATED_TYPES)
POLL_SCHEMA = "poll_id bigint, run_id string, polled_at timestamp_ntz, state string"


class SchemaError(ValueError):
    """Raised when the input's columns fail schema validation."""


def require_columns(
    columns: Sequence[str], required: Sequence[str] = REQUIRED_FIELDS
) -> None:
    """Fail fast if required columns are absent, listing the missing and available columns."""
    if missing := [name for name in required if name not in columns]:
        raise SchemaError(
            f"the input lacks the columns {missing}; it has {list(columns)}"
        )
