"""Constants of the property-sale register: schema, required fields, codes and defaults."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "transaction_id"
LABEL = "property_type"

# The 16 positional columns of a register record, in file order.
SALES_COLUMNS = [
    "transaction_id", "price", "date", "postcode", "property_type", "new_property",
    "duration", "PAON", "SAON", "street", "locality", "town", "district", "county",
    "ppd", "record_status",
]

_TYPES = {"price": T.DoubleType(), "date": T.TimestampType()}

SALES_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in SALES_COLUMNS]
)

# All columns as text: the shape a CSV line has before typing.
SALES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS])

# A null in any of these drops the record during cleaning; PAON, SAON, ppd and
# record_status are optional.
REQUIRED_COLUMNS = [
    "transaction_id", "price", "date", "postcode", "property_type", "new_property",
    "duration", "street", "locality", "town", "district", "county",
]

# Categorical model features in formula order (price comes first in the vector).
FEATURE_COLUMNS = ["new_property", "duration", "district", "county"]
NUMERIC_FEATURES = ["price"]

# Property type codes used for clustering: D, S, T, F, O get 0 to 4, anything else 5.
PROPERTY_TYPE_CODES = {"D": 0, "S": 1, "T": 2, "F": 3, "O": 4}
OTHER_PROPERTY_TYPE_CODE = 5

PRICE_CAP = 1_000_000.0
QUARTILE_PROBS = (0.25, 0.5, 0.75)
SUMMARY_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)

SEED = 2023
SWEEP_ITERATIONS = (3, 6, 10, 50, 100)
CV_FOLDS = 4

# Extract lines as landed: one row per line of a CSV extract file.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

# Monthly change records: the 16 columns plus the month of the batch that carried them.
UPDATES_SCHEMA = T.StructType(
    SALES_SCHEMA.fields + [T.StructField("batch_month", T.TimestampType(), True)]
)

# record_status values of a change record: add, change (replace) and delete.
VALID_STATUSES = ("A", "C", "D")

# Columns whose distinct counts are estimated over all sales.
ADDRESS_COLUMNS = ["postcode", "street", "locality", "town", "district", "county"]
