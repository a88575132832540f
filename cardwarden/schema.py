"""The payment schema, source column name mappings and related table schemas."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

KEY = "trans_num"
CARD = "cc_num"
LABEL = "is_fraud"
PREDICTION = "fraud_predict"

HISTORY_TABLE = "payments"
SCORING_TABLE = "payment_predictions"

PAYMENT_SCHEMA = (
    StructType()
    .add("trans_num", StringType())
    .add("cc_num", LongType())
    .add("merchant", StringType())
    .add("category", StringType())
    .add("amount", DecimalType(10, 2))
    .add("first_name", StringType())
    .add("last_name", StringType())
    .add("gender", StringType())
    .add("street", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("zip", StringType())
    .add("lat", DecimalType(9, 6))
    .add("long", DecimalType(9, 6))
    .add("city_pop", IntegerType())
    .add("job", StringType())
    .add("dob", DateType())
    .add("merch_lat", DecimalType(9, 6))
    .add("merch_long", DecimalType(9, 6))
    .add("is_fraud", BooleanType())
    .add("fraud_predict", BooleanType())
    .add("cur_time", LongType())
)
PAYMENT_COLUMNS = tuple(PAYMENT_SCHEMA.names)
# Upstream sources provide every column except the prediction, which is populated by scoring.
DELIVERED_COLUMNS = tuple(name for name in PAYMENT_COLUMNS if name != PREDICTION)

# Maximum string lengths in the payment tables, in code points.
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMITS = {"gender": 1, "zip": 10}

# Table column names mapped to their names in history files and topic messages, where they differ.
CSV_NAMES = {
    "amount": "amt",
    "first_name": "first",
    "last_name": "last",
    "cur_time": "unix_time",
}
MESSAGE_NAMES = {
    "amount": "amt",
    "first_name": "first",
    "last_name": "last",
    "cur_time": "current_time",
}

# The usual column order in messages; any other order is also accepted.
_MESSAGE_ORDER = (
    "cc_num merchant category amount first_name last_name gender street city state zip lat long city_pop job dob "
    "trans_num merch_lat merch_long is_fraud cur_time"
).split()
MESSAGE_FIELDS = {name: MESSAGE_NAMES.get(name, name) for name in _MESSAGE_ORDER}

# History files also include a row index and the payment timestamp as a string; neither is stored.
CSV_ONLY_COLUMNS = ("row_index", "trans_date_trans_time")
HISTORY_FILE_COLUMNS = CSV_ONLY_COLUMNS + tuple(
    "cc_num merchant category amt first last gender street city state zip lat long city_pop job dob "
    "trans_num unix_time merch_lat merch_long is_fraud".split()
)

# Features for the production model and for the research model, which uses every descriptive column.
TEXT_FEATURES = ("category", "merchant", "gender", "city", "state", "job")
MODEL_FEATURES = ("amount", *TEXT_FEATURES)
RESEARCH_FEATURES = tuple(
    name for name in DELIVERED_COLUMNS if name not in (KEY, LABEL, "cur_time")
)

FOREST_NODE_SCHEMA = (
    "model_run_id string, tree_no int, node_no bigint, feature string, threshold double, match_value string, "
    "n_rows bigint, fraud_share double"
)

RUN_LOG_SCHEMA = (
    StructType()
    .add("model_run_id", StringType())
    .add("logged_at", TimestampType())
    .add("entry_kind", StringType())
    .add("entry_name", StringType())
    .add("param_value", StringType())
    .add("metric_value", DoubleType())
)
