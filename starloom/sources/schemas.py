"""Schemas of the two feeds and the seven stored tables.

Feeds are read with explicit schemas, never inferred: inference costs a pass over the
input, and a list that is NULL throughout a batch would infer as text and break the
load. Every feed scalar is read as text and typed afterwards by the lenient casts of
``starloom.functions``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The twelve profile categories of a user, in stored order.
CATEGORY_COLUMNS = (
    "activity",
    "ambience",
    "budget",
    "dress_preference",
    "drink_level",
    "hijos",
    "interest",
    "marital_status",
    "personality",
    "religion",
    "smoker",
    "transport",
)
INT_COLUMNS = ("birth_year", "weight")
FLOAT_COLUMNS = ("height", "latitude", "longitude")
NUMBER_COLUMNS = INT_COLUMNS + FLOAT_COLUMNS
PROFILE_COLUMNS = CATEGORY_COLUMNS + NUMBER_COLUMNS

# Place bridges: list column of the place feed -> (table, stored tag column).
PLACE_BRIDGES = {
    "acceptedPayments": ("place_payment_methods", "acceptedPayments"),
    "servedCuisines": ("place_cuisines", "servedCuisines"),
    "parkingType": ("place_parking", "parkingType"),
}
# User bridges: list column of the user feed -> (table, stored tag column).
USER_BRIDGES = {
    "userPaymentMethods": ("user_payment_methods", "userPaymentMethods"),
    "favCuisine": ("user_cuisines", "favCuisine"),
}

VISIT_FIELDS = ("placeID", "foodRating", "restRating", "serviceRating", "salesAmount", "visitDate")
VISIT_SCHEMA = T.StructType([T.StructField(f, S) for f in VISIT_FIELDS])

PLACE_FEED_SCHEMA = T.StructType(
    [T.StructField("placeId", S)]
    + [T.StructField(c, T.ArrayType(S)) for c in PLACE_BRIDGES]
)

USER_FEED_SCHEMA = T.StructType(
    [T.StructField("userId", S)]
    + [T.StructField(c, S) for c in PROFILE_COLUMNS]
    + [T.StructField(c, T.ArrayType(S)) for c in USER_BRIDGES]
    + [T.StructField("placeInteractionDetails", T.ArrayType(VISIT_SCHEMA))]
)

# Delivery provenance carried next to every feed record.
DELIVERY_FIELDS = T.StructType(
    [T.StructField("source_file", S), T.StructField("landed_at", T.TimestampType())]
)

USERS_SCHEMA = T.StructType(
    [T.StructField("userId", S)]
    + [T.StructField(c, S) for c in CATEGORY_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in INT_COLUMNS]
    + [T.StructField(c, T.FloatType()) for c in FLOAT_COLUMNS]
)
USERS_COLUMNS = tuple(USERS_SCHEMA.fieldNames())

PARTITION_COLUMNS = ("year", "month", "day")
FACT_KEY = ("userId", "placeID", "visitDate")
FACT_SCHEMA = T.StructType(
    [
        T.StructField("userId", S),
        T.StructField("placeID", T.LongType()),
        T.StructField("foodRating", T.IntegerType()),
        T.StructField("restRating", T.IntegerType()),
        T.StructField("serviceRating", T.IntegerType()),
        T.StructField("salesAmount", T.DoubleType()),
        T.StructField("visitDate", T.DateType()),
        T.StructField("visitDateTime", T.TimestampType()),
        T.StructField("insertedDateTime", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())


def bridge_schema(key: str, key_type: T.DataType, tag: str) -> T.StructType:
    """A two-column (key, tag) bridge schema."""
    return T.StructType([T.StructField(key, key_type), T.StructField(tag, S)])


# Every stored table by name.
TABLE_SCHEMAS = {
    "users": USERS_SCHEMA,
    "fct_user_place_interaction": FACT_SCHEMA,
    **{
        table: bridge_schema("placeId", T.LongType(), tag)
        for table, tag in PLACE_BRIDGES.values()
    },
    **{table: bridge_schema("userId", S, tag) for table, tag in USER_BRIDGES.values()},
}
