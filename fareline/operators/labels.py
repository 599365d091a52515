"""Map payment codes to labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

UNMAPPED_CODE_LABEL = "Other"
MISSING_CODE_LABEL = "Unknown"

# The payment codes that every meter vendor uses.
CARD, CASH, NO_CHARGE = 1, 2, 3
DEFAULT_PAYMENT_LABELS = {CARD: "Credit Card", CASH: "Cash", NO_CHARGE: "No Charge"}


def build_default_labels(spark: SparkSession) -> DataFrame:
    """Build the default payment label lookup table for sites that do not provide one."""
    return spark.createDataFrame(
        list(DEFAULT_PAYMENT_LABELS.items()),
        "payment_type bigint, payment_label string",
    )


def with_payment_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a non-null ``payment_label``. Reports call this after aggregating to one row per code."""
    fallback = when(col("payment_type").isNull(), MISSING_CODE_LABEL).otherwise(
        UNMAPPED_CODE_LABEL
    )
    return df.join(labels, "payment_type", "left").select(
        *df.columns, coalesce("payment_label", fallback).alias("payment_label")
    )
