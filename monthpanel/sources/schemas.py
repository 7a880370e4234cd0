"""Declared schemas of the input tables.

Files are read by column name and cast to these types, so a shard that stores
``mon`` as a timestamp or a code as a bigint still yields the documented types,
and a shard missing a column fails loudly instead of silently reading nulls.
"""

from pyspark.sql import types as T

TARGET_COLS = ["target_1", "target_2", "target_3", "target_4"]

LABELS = T.StructType(
    [T.StructField("client_id", T.StringType()), T.StructField("mon", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in TARGET_COLS]
)

# Frozen validation/test keys: the date arrives as text and is parsed later.
HOLDOUT_PAIRS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("report_next_end", T.StringType()),
    T.StructField("split", T.StringType()),
])

TRX_CODE_COLS = ["src_type11", "src_type12", "dst_type11", "dst_type12",
                 "src_type21", "src_type22", "src_type31", "src_type32"]

BANK_TRX = T.StructType(
    [T.StructField("client_id", T.StringType()),
     T.StructField("amount", T.DoubleType()),
     T.StructField("event_time", T.TimestampNTZType()),
     T.StructField("event_type", T.IntegerType()),
     T.StructField("event_subtype", T.IntegerType()),
     T.StructField("currency", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in TRX_CODE_COLS]
)

PRICE_INDEX = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("cumulative_inflation", T.DoubleType()),
])

GEO_LEVELS = (4, 5, 6)

GEO_EVENTS = T.StructType(
    [T.StructField("client_id", T.StringType()),
     T.StructField("event_time", T.TimestampNTZType())]
    + [T.StructField(f"geohash_{lvl}", T.IntegerType()) for lvl in GEO_LEVELS]
)

DIALOGS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SEQUENCE_VECTORS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("report_next_end", T.DateType()),
    T.StructField("emb_trx", T.ArrayType(T.FloatType())),
])

TOPIC_EXAMPLES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("polarity", T.StringType()),
    T.StructField("text", T.StringType()),
])

TEXT_VECTORS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "train_targets": LABELS,
    "test_targets": LABELS,
    "holdout_pairs": HOLDOUT_PAIRS,
    "bank_trx": BANK_TRX,
    "price_index": PRICE_INDEX,
    "geo_events": GEO_EVENTS,
    "dialogs": DIALOGS,
    "trx_sequence_vectors": SEQUENCE_VECTORS,
    "geo_sequence_vectors": SEQUENCE_VECTORS,
    "topic_examples": TOPIC_EXAMPLES,
    "text_vectors": TEXT_VECTORS,
}
