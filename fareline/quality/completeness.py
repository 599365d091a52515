"""Completeness checks for landing files: missing deliveries, skipped files and revised batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    median,
    signum,
    stack,
    try_divide,
    when,
)

from fareline.functions.money import to_amount, to_cents
from fareline.operators import cleaning
from fareline.operators.calendars import collect_distinct_days
from fareline.operators.trips import filter_valid_pickup_times
from fareline.schema import TRIP_COLUMNS
from fareline.session import broadcast_if_small, checkpoint
from fareline.sources.landing import Landing, is_trip_file

# Below this expected count, a day may have no trips purely by chance.
MIN_EXPECTED_TRIPS = 10


def find_low_volume_vendor_days(trips: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Return the days on which a vendor has under ``min_share`` of its expected trips, suggesting a missing delivery.

    A vendor's baseline is its median trip count over the days it has data for. The baseline is scaled by the relative
    volume of the other vendors with data that day, so neither a storm nor an outage of any length skews the estimate.
    """
    actual, baseline = col("trips"), col("usual")
    valid_trips = filter_valid_pickup_times(trips).filter(col("vendorid").isNotNull())
    counts = checkpoint(
        valid_trips.groupBy("vendorid", "pickup_date").agg(count("*").alias("trips"))
    )
    baselines = counts.groupBy("vendorid").agg(median(actual).alias("usual"))
    daily_aggs = F.sum(actual).alias("all_trips"), F.sum(baseline).alias("all_usual")
    daily_totals = (
        counts.join(baselines, "vendorid").groupBy("pickup_date").agg(*daily_aggs)
    )

    date_spine = baselines.withColumn("days", collect_distinct_days(counts)).withColumn(
        "pickup_date", explode("days")
    )
    filled = (
        date_spine.join(counts, ["vendorid", "pickup_date"], "left")
        .fillna(0, ["trips"])
        .join(daily_totals, "pickup_date")
    )
    expected = try_divide(
        baseline * (col("all_trips") - actual),
        col("all_usual") - signum(actual) * baseline,
    )
    volumes = filled.select(
        "vendorid", "pickup_date", actual, expected.alias("expected_trips")
    )
    return volumes.filter(
        (col("expected_trips") >= MIN_EXPECTED_TRIPS)
        & (actual < min_share * col("expected_trips"))
    )


def find_skipped_files(all_files: Landing) -> DataFrame:
    """Return the files excluded from the load by the file name filter, with their row counts.

    ``batch_loaded`` indicates whether a loaded file has the same batch key; if not, the skipped records are lost.
    """
    skipped_files = all_files.files.filter(~is_trip_file())
    counts = cleaning.count_valid_and_rejected(
        Landing(skipped_files, all_files.lines).data_lines(), "file_id"
    )
    loaded_batches = (
        all_files.files.filter(is_trip_file())
        .select("batch_key", lit(True).alias("batch_loaded"))
        .distinct()
    )
    report = skipped_files.join(counts, "file_id", "left").join(
        loaded_batches, "batch_key", "left"
    )
    return (
        report.select("file_name", "batch_key", "good_rows", "bad_rows", "batch_loaded")
        .fillna(0)
        .fillna(False)
    )


def diff_batch_revisions(landing: Landing) -> DataFrame:
    """Diff each redelivery of a batch against the previous delivery: rows added, rows removed and revenue change.

    Only files from batches delivered more than once are parsed and shuffled. Each record counts +1 for its own file and
    -1 for the next one, so a single aggregation compares every file with its predecessor.
    """
    batch_window = Window.partitionBy("batch_key").orderBy("arrived_at", "file_id")
    batch_versions = landing.files.filter(col("batch_key").isNotNull()).withColumns(
        {
            "replaces": lag("file_name").over(batch_window),
            "next_id": lead("file_id").over(batch_window),
        }
    )
    is_revision = col("replaces").isNotNull()
    files_to_diff = broadcast_if_small(
        batch_versions.filter(is_revision | col("next_id").isNotNull())
    )

    deltas = stack(
        lit(2), when(is_revision, col("file_id")), lit(1), col("next_id"), lit(-1)
    )
    change = col("change")
    changes = (
        Landing(files_to_diff, landing.lines)
        .records("replaces", "next_id")
        .select(*TRIP_COLUMNS, deltas.alias("revision_id", "change"))
        .filter(col("revision_id").isNotNull())
        .groupBy("revision_id", *TRIP_COLUMNS)
        .agg(F.sum(change).alias("change"))
        .groupBy(col("revision_id").alias("file_id"))
        .agg(
            F.sum(greatest(change, lit(0))).alias("added_rows"),
            F.sum(greatest(-change, lit(0))).alias("removed_rows"),
            to_amount(
                F.sum(change.cast("decimal(18,0)") * to_cents(col("total_amount")))
            ).alias("revenue_change"),
        )
    )
    report = batch_versions.filter(is_revision).join(changes, "file_id", "left")
    return report.select(
        "batch_key",
        "file_name",
        "replaces",
        "added_rows",
        "removed_rows",
        "revenue_change",
    ).fillna(0)
