"""Fixed schemas of the terminal extracts and the widths the staging
database declares for them."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, T = StringType(), LongType(), TimestampNTZType()

ITEM = _schema(
    ("ITEM_KEY", L), ("ITEM_NO", S), ("SITE_ID", S), ("ARR_BY", S), ("ARR_TS", T),
    ("FEL", S), ("DEP_TS", T), ("DEP_BY", S), ("LENGTH", L),
    ("PLACE_OF_DELIVERY", S), ("PLACE_OF_RECEIPT", S), ("ITEM_TYPE", S), ("HIST_FLG", S),
)
PREGATE_TRANSACT = _schema(
    ("ITEM_KEY", L), ("ITEM_NO", S), ("R_D", S), ("AREA", S), ("RECEIVAL_PLACE", S),
    ("PLACE_OF_DELIVERY", S), ("FEL", S), ("HIST_FLG", S),
)
ITEM_LOCATION = _schema(("ITEM_KEY", L), ("STACK", S), ("EXEC_TS", T))
KEY_LIST = _schema(("ITEM_KEY", L))
YARD_AREA = _schema(("AREA", S), ("STACK", S), ("REGION", S))

# Extract name -> schema, in the order the staging load processes them.
TERMINAL_SCHEMAS: dict[str, StructType] = {
    "item": ITEM,
    "item_location": ITEM_LOCATION,
    "item_reefer": KEY_LIST,
    "item_oog": KEY_LIST,
    "item_dangerous": KEY_LIST,
    "pregate_transact": PREGATE_TRANSACT,
    "yard_area": YARD_AREA,
}

# Extract name -> staging table name.
STAGING_NAMES: dict[str, str] = {
    "item": "stg_ITEM",
    "item_location": "stg_ITEM_LOCATION",
    "item_reefer": "stg_ITEM_REEFER",
    "item_oog": "stg_ITEM_OOG",
    "item_dangerous": "stg_ITEM_DANGEROUS",
    "pregate_transact": "stg_ITEM_PREGATE_TRANSACT",
    "yard_area": "stg_ITEM_YARD_AREA",
}

# Declared widths of the staging tables: CHAR(n) for text, NUMERIC(p) digits
# for numbers.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "item": {
        "ITEM_NO": 12, "SITE_ID": 6, "ARR_BY": 1, "FEL": 1, "DEP_BY": 1,
        "PLACE_OF_DELIVERY": 8, "PLACE_OF_RECEIPT": 8, "ITEM_TYPE": 2, "HIST_FLG": 1,
    },
    "pregate_transact": {
        "ITEM_NO": 12, "R_D": 1, "AREA": 5, "RECEIVAL_PLACE": 5,
        "PLACE_OF_DELIVERY": 8, "FEL": 1, "HIST_FLG": 1,
    },
    "item_location": {"STACK": 3},
    "yard_area": {"AREA": 5, "STACK": 3, "REGION": 3},
}
NUMBER_DIGITS: dict[str, dict[str, int]] = {
    "item": {"ITEM_KEY": 9, "LENGTH": 9},
    "pregate_transact": {"ITEM_KEY": 9},
    "item_location": {"ITEM_KEY": 9},
    "item_reefer": {"ITEM_KEY": 9},
    "item_oog": {"ITEM_KEY": 9},
    "item_dangerous": {"ITEM_KEY": 9},
}

# Declared widths of dim_location.
DIM_LOCATION_WIDTHS = {"LOC_KEY": 6, "AREA": 3, "REGION": 3}
