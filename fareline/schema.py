"""The ordered trip record schema, shared by the column count check, the projection and all sinks."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PICKUP_TEXT_COLUMN = "tpep_pickup_datetime"
DROPOFF_TEXT_COLUMN = "tpep_dropoff_datetime"

# The trip columns, in the order in which vendors deliver them.
TRIP_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField(PICKUP_TEXT_COLUMN, StringType()),
        StructField(DROPOFF_TEXT_COLUMN, StringType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

# The trip history also records the date of the run that appended each row.
HISTORY_SCHEMA = StructType([*TRIP_SCHEMA, StructField("load_date", DateType())])

TRIP_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in TRIP_SCHEMA
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
INTEGER_COLUMNS = tuple(
    field.name for field in TRIP_SCHEMA if field.dataType == LongType()
)
FLOAT_COLUMNS = tuple(
    field.name for field in TRIP_SCHEMA if field.dataType == DoubleType()
)
TEXT_COLUMNS = tuple(
    field.name for field in TRIP_SCHEMA if field.dataType == StringType()
)

# The amounts that should add up to total_amount.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
