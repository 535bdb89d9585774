"""Reports on pending and archived files. These reports never parse workbooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.functions import names
from sheetdock.functions.times import retention_cutoff_date, utc_day
from sheetdock.operators import deliveries
from sheetdock.operators.deliveries import WATCH_KEY, WATCH_CONFIG_COLUMNS
from sheetdock.operators.feed_checks import validate_feeds
from sheetdock.operators.joins import join_summary
from sheetdock.plans import DEFAULT_RUN_DATE
from sheetdock.plans.dataset import Dataset
from sheetdock.scratch import materialize
from sheetdock.sources.files import FileStore
from sheetdock.sources.listings import parse_lines
from sheetdock.warehouse import Warehouse


def list_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's pending files with size and modification time, ranked newest first."""
    data = Dataset(spark, data_dir)
    pending = deliveries.get_all_deliveries(
        data.feeds.select(*WATCH_CONFIG_COLUMNS), data.drop_files
    )
    ranked = deliveries.with_recency_rank(
        pending.drop("base_path", "file_pattern", "pattern")
    )
    return ranked.select(
        "feed_id",
        "file_id",
        names.file_path().alias("path"),
        "length",
        "modified_at",
        "recency",
    )


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file each feed would load next and the number of older pending files."""
    data = Dataset(spark, data_dir)
    latest = deliveries.get_latest_deliveries(data.feeds, data.drop_files).where(
        "n_files > 0"
    )
    return latest.selectExpr(
        "feed_id", "file_id", "file_name", "modified_at", "n_files - 1 AS older_files"
    )


def build_latest_file_report(feeds: DataFrame, store: FileStore) -> DataFrame:
    """Return each feed's delivery count and the name, size and digest of its latest file."""
    latest = materialize(
        deliveries.get_latest_deliveries(feeds.select(*WATCH_CONFIG_COLUMNS), store)
    )
    return deliveries.with_digests(latest, store).selectExpr(
        "feed_id", "n_files AS n_deliveries", "file_name", "length", "digest"
    )


def missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds with no delivery and count the other files in their drop folders."""
    data = Dataset(spark, data_dir)
    watches = deliveries.build_drop_folder_watches(data.feeds)
    listing = data.drop_files.listing()
    matched = deliveries.matches(
        watches.select(*WATCH_KEY).distinct(),
        deliveries.filter_deliverable_files(listing),
    )
    missing = join_summary(
        watches, matched.select(*WATCH_KEY).distinct(), WATCH_KEY, "left_anti"
    )
    file_counts = listing.groupBy("folder").agg(F.count("*").alias("n_files"))
    return join_summary(missing, file_counts, ["folder"], "left").selectExpr(
        *WATCH_CONFIG_COLUMNS, "coalesce(n_files, 0) AS files_in_folder"
    )


def unchanged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds whose latest delivery is byte-identical to their latest archived file."""
    data = Dataset(spark, data_dir)
    digest_pairs = deliveries.with_latest_archived(
        data.feeds, *data.listings_with_digests
    )
    unchanged = digest_pairs.where("digest = archived_digest")
    return unchanged.select("feed_id", "file_id", "archive_id", "digest")


def unclaimed_and_contested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that no feed will load and files that match multiple feeds."""
    data = Dataset(spark, data_dir)
    return deliveries.check_file_assignments(
        data.feeds, data.drop_files.listing()
    ).where("reason IS NOT NULL")


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate file contents across drop folders and archives, with the bytes wasted."""
    return deliveries.find_duplicate_contents(
        *Dataset(spark, data_dir).listings_with_digests
    )


def archive_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery's archive name for collisions with archived files or other deliveries."""
    data = Dataset(spark, data_dir)
    return deliveries.find_archive_name_collisions(
        data.feeds, *data.listings_with_digests
    )


def feed_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed configuration errors that would fail a load or prevent its notifications."""
    data = Dataset(spark, data_dir)
    return validate_feeds(data.feeds, data.layouts)


def parse_listing_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Parse captured directory listings, flagging each listing's newest file and expired entries.

    Lines that don't parse as a file or directory entry are written to ``listing_rejects``.
    """
    data = Dataset(spark, data_dir, warehouse)
    lines = parse_lines(data.table("listing_lines"))
    rejects = lines.where("NOT is_entry").select("listing_id", "line_no", "line_text")
    data.warehouse.publish("listing_rejects", rejects)

    entries = lines.where("is_entry")
    files = entries.where("NOT is_dir")
    latest_files = files.groupBy("listing_id").agg(
        F.expr(
            "min(struct(-unix_seconds(modified_at), path, line_no)).line_no AS line_no"
        ),
        F.lit(True).alias("is_newest"),
    )
    return entries.join(latest_files, ["listing_id", "line_no"], "left").select(
        "listing_id",
        "line_no",
        "path",
        "is_dir",
        "length",
        "modified_at",
        (utc_day("modified_at") <= retention_cutoff_date(run_date)).alias("expired"),
        F.isnotnull("is_newest").alias("is_newest"),
    )
