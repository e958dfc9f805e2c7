"""Shared constants: class codes, thresholds and the review table layout."""

from pyspark.sql import types as T

# Class codes used everywhere (labels, predictions, lexicon word classes).
# They are not ordinal: 0 negative, 1 positive, 2 neutral.
NEGATIVE = 0.0
POSITIVE = 1.0
NEUTRAL = 2.0
CLASS_CODES = (NEGATIVE, POSITIVE, NEUTRAL)
CLASS_NAMES = {"negative": NEGATIVE, "positive": POSITIVE, "neutral": NEUTRAL}

# Star thresholds: at least 4 is positive, at most 2 negative, exactly 3 neutral.
POSITIVE_MIN_STARS = 4.0
NEGATIVE_MAX_STARS = 2.0
NEUTRAL_STARS = 3.0

# Lexicon polarity dead band: above +0.1 positive, below -0.1 negative.
POLARITY_BAND = 0.1

# The only accepted review date layout.
DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"

POSITIVE_COUNT = "positive_word_counts"
NEGATIVE_COUNT = "negative_word_counts"
NEUTRAL_COUNT = "neutral_word_counts"
COUNT_COLUMNS = (NEUTRAL_COUNT, POSITIVE_COUNT, NEGATIVE_COUNT)

REVIEW_KEY = ("review_id", "date", "business_id")

RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

REVIEW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("business_id", T.StringType()),
        T.StructField(NEUTRAL_COUNT, T.LongType()),
        T.StructField(POSITIVE_COUNT, T.LongType()),
        T.StructField(NEGATIVE_COUNT, T.LongType()),
    ]
)
REVIEW_TABLE_COLUMNS = tuple(f.name for f in REVIEW_TABLE_SCHEMA.fields)

LEXICON_FIELDS = ("word", "polarity", "std_dev", "scores_raw")

# Defaults of the training workload.
VOCAB_SIZE = 20000
MAX_DOC_FREQ = 0.9
TRAIN_FRACTION = 0.8
SPLIT_SEED = 12345
BALANCE_FACTOR = 0.8
WEIGHT_EPSILON = 1e-6
PUBLISH_ACCURACY = 0.9
