"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

NEIGHBOR = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)
NEIGHBOR_LIST = T.ArrayType(NEIGHBOR)

# Stored tables: every cell carries the version it was written at.
RATING_CELLS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
TITLE_CELLS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)
MODEL_CELLS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("top_items", NEIGHBOR_LIST),
        T.StructField("version", T.LongType()),
    ]
)

# Incoming raw lines, one row per line of a delivered file.
RATING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
TITLE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Rows accepted by the importers, as appended to the cell tables.
IMPORTED_RATINGS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("version", T.LongType()),
    ]
)
IMPORTED_TITLES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)
CART_LINES = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

# The model size and the number of rated neighbours a prediction uses.
MODEL_SIZE = 50
PREDICTION_NEIGHBORS = 20
