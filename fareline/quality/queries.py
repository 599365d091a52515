"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import headers
from fareline.quality import audits, completeness, deliveries, validation
from fareline.quality.profile import profile_columns
from fareline.quality.sampling import stratified_sample
from fareline.schema import TRIP_COLUMNS
from fareline.session import make_work_path
from fareline.sources.landing import Landing
from fareline.sources.tables import trip_records


def header_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the column order the load expects."""
    return headers.compare_with_expected_columns(
        headers.parse_header_layouts(Landing.read(spark, data_dir).first_lines())
    )


def coercion_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric fields that the load silently coerces to null, per file and column."""
    return deliveries.count_coercion_losses(Landing.read(spark, data_dir))


def duplicate_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that were redelivered under a different name."""
    return deliveries.find_duplicate_files(Landing.read(spark, data_dir))


def delivery_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each landing file's code distributions drift from the trip history."""
    return deliveries.measure_code_drift(
        Landing.read(spark, data_dir), trip_records(spark, data_dir)
    )


def reconcile_landing_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records found only in the landing files or only in the trip history, per pickup date."""
    records = Landing.read(spark, data_dir).records()
    return deliveries.reconcile(records, trip_records(spark, data_dir))


def missing_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with abnormally low trip volume for a vendor, across the history and the landing files combined."""
    landing_trips = Landing.read(spark, data_dir).records().select(*TRIP_COLUMNS)
    return completeness.find_low_volume_vendor_days(
        landing_trips.union(trip_records(spark, data_dir).select(*TRIP_COLUMNS))
    )


def skipped_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files that the load skips because of their names, with their row counts."""
    return completeness.find_skipped_files(Landing.read_all(spark, data_dir))


def batch_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added, rows removed and revenue change for each redelivery of a batch."""
    return completeness.diff_batch_revisions(Landing.read(spark, data_dir))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid trips, quarantine invalid ones, and return every trip with its rule violations."""
    trips = trip_records(spark, data_dir)
    validation.publish_valid_trips(trips, make_work_path(spark, "validated"))
    return validation.validate_trip_rules(trips)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct count and range of each trip column."""
    return profile_columns(trip_records(spark, data_dir).select(*TRIP_COLUMNS))


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose total does not equal the sum of their fare components."""
    return audits.find_mismatched_totals(trip_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between pickup and first load for each vendor."""
    return audits.compute_arrival_lags(trip_records(spark, data_dir))


def rerun_inflation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate daily trip counts and revenue."""
    return audits.measure_rerun_inflation(trip_records(spark, data_dir))


def match_refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips, excluding refunds and the trips they cancel."""
    return audits.count_trips_net_of_refunds(trip_records(spark, data_dir))


def debug_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 trips per vendor and payment type."""
    return stratified_sample(
        trip_records(spark, data_dir), ["vendorid", "payment_type"]
    )
