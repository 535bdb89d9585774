"""Match files to feeds.

A *watch* is a feed row with the ``folder`` to scan and the glob ``pattern`` file names must match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.functions import names
from sheetdock.operators.joins import join_summary
from sheetdock.operators.series import RunningSum, OrderedGroups, row_number
from sheetdock.scratch import materialize
from sheetdock.sources.files import FileStore

WATCH_CONFIG_COLUMNS = ["feed_id", "base_path", "file_pattern"]
WATCH_KEY = ["folder", "pattern"]
# A feed reconfigured to use another sheet or table starts with no load history for it.
FEED_IDENTITY_COLUMNS = ["feed_id", "db_prefix", "target_table", "sheet_name"]
# A later delivery that reuses a name is a new file. File ids are store-specific, so are excluded.
FILE_IDENTITY_COLUMNS = ["folder", "file_name", "modified_at", "length"]
_PATTERN_SHAPE_COLUMNS = ["folder", "_head_length", "_tail_length", "_core_length"]
_ANCHOR_JOIN_KEYS = [*_PATTERN_SHAPE_COLUMNS, "_head", "_tail", "_core", "_salt"]
_SALT_COUNT_SQL = "IF(_head_length = 0, 32, 1)"


def build_drop_folder_watches(feeds: DataFrame, subfolder: str = "") -> DataFrame:
    """Add the folder (base path or a subfolder of it) and pattern for each feed's new files."""
    return feeds.withColumns(
        {"folder": names.subfolder_path(subfolder), "pattern": F.col("file_pattern")}
    )


def build_archive_watches(feeds: DataFrame) -> DataFrame:
    """Add the folder and pattern for each feed's archived copies."""
    folder = names.subfolder_path(names.ARCHIVE_FOLDER)
    return feeds.withColumns(
        {"folder": folder, "pattern": names.archive_name("file_pattern")}
    )


def filter_deliverable_files(listing: DataFrame) -> DataFrame:
    """Filter out empty files, lock files and hidden files."""
    return listing.where("length > 0").where(~names.is_hidden())


def newest_first_sort_key(tie_breaker: str = "file_name") -> Column:
    """Return a key that orders files newest first when sorted ascending."""
    return F.expr(
        f"struct(-unix_micros(modified_at) AS age, {tie_breaker} AS tie, file_id)"
    )


def candidates(watches: DataFrame, listing: DataFrame) -> DataFrame:
    """Join each watch to the files in its folder whose names contain its pattern's literal parts.

    Joining on folder alone would test every pattern in a shared folder against every file in it.
    To avoid that, a pattern's literal prefix, suffix and longest infix (``_IN_`` in ``*_IN_*``)
    are also join keys. For each combination of those lengths used in its folder, a file is exploded
    into one row per distinct n-gram of its name, along with its prefix and suffix. Patterns with no
    literal prefix may share a join key, so their files are salted to avoid skew.
    """
    extractors = {
        "_head": names.literal_head,
        "_tail": names.literal_tail,
        "_core": names.literal_core,
    }
    keyed_watches = watches.select(
        "*", *(extract("pattern").alias(part) for part, extract in extractors.items())
    )
    keyed_watches = keyed_watches.selectExpr(
        "*", *(f"length({part}) AS {part}_length" for part in extractors)
    )
    ngrams_sql = """IF(_core_length BETWEEN 1 AND length(file_name),
                  array_distinct(transform(sequence(1, length(file_name) - _core_length + 1),
                                           start -> substr(file_name, start, _core_length))),
                  array(''))"""
    keyed_files = listing.join(
        keyed_watches.select(*_PATTERN_SHAPE_COLUMNS).distinct(), "folder"
    ).selectExpr(
        "*",
        "left(file_name, _head_length) AS _head",
        "right(file_name, _tail_length) AS _tail",
        f"explode({ngrams_sql}) AS _core",
        f"pmod(hash(file_name), {_SALT_COUNT_SQL}) AS _salt",
    )
    salted_watches = keyed_watches.select(
        "*",
        names.glob_to_regex("pattern").alias("_regex"),
        F.expr(f"explode(sequence(0, {_SALT_COUNT_SQL} - 1)) AS _salt"),
    )
    return keyed_files.join(salted_watches, _ANCHOR_JOIN_KEYS).drop(
        *_ANCHOR_JOIN_KEYS[1:]
    )


def matches(watches: DataFrame, listing: DataFrame) -> DataFrame:
    """Join each watch to the files directly in its folder whose full names match its pattern."""
    return (
        candidates(watches, listing)
        .where("regexp_like(file_name, _regex)")
        .drop("_regex")
    )


def get_latest_matches(
    watches: DataFrame, listing: DataFrame, tie_breaker: str = "file_name"
) -> DataFrame:
    """Return each watch with its latest matching file (nulls if none) and its match count.

    Matches are aggregated once per folder and pattern, which avoids a feeds-by-files fan-out when
    feeds share both.
    """
    file_columns = [name for name in listing.columns if name != "folder"]
    latest_files = (
        matches(watches.select(*WATCH_KEY).distinct(), listing)
        .groupBy(*WATCH_KEY)
        .agg(
            F.min_by(F.struct(*file_columns), newest_first_sort_key(tie_breaker)).alias(
                "newest"
            ),
            F.count("*").alias("n_files"),
        )
        .select(*WATCH_KEY, "newest.*", "n_files")
    )
    return join_summary(watches, latest_files, WATCH_KEY, "left").fillna(0, ["n_files"])


def get_latest_unconsumed(
    watches: DataFrame,
    listing: DataFrame,
    consumed: DataFrame,
    tie_breaker: str = "file_name",
) -> DataFrame:
    """Return each watch with the latest file its feed has not ``consumed`` (nulls if none).

    Files are ranked once per folder and pattern, and each feed takes the lowest rank it has not
    consumed. The cost therefore scales with the number of files plus consumed records, rather than
    with feeds times files.
    """
    files = materialize(matches(watches.select(*WATCH_KEY).distinct(), listing))
    ranked_files = (
        OrderedGroups.of(files, WATCH_KEY, [newest_first_sort_key(tie_breaker)])
        .annotate(place=row_number())
        .rows
    )
    consumed_ranks = (
        consumed.select(*FEED_IDENTITY_COLUMNS, *FILE_IDENTITY_COLUMNS)
        .join(watches.select(*FEED_IDENTITY_COLUMNS, "pattern"), FEED_IDENTITY_COLUMNS)
        .join(ranked_files, ["pattern", *FILE_IDENTITY_COLUMNS])
    )
    candidate_ranks = consumed_ranks.selectExpr(
        "feed_id", "stack(2, place, true, place + 1, false) AS (place, is_used)"
    ).union(watches.selectExpr("feed_id", "1L", "false"))
    rank_usage = candidate_ranks.groupBy("feed_id", "place").agg(
        F.max("is_used").alias("is_used")
    )
    first_unused = (
        rank_usage.where("NOT is_used")
        .groupBy("feed_id")
        .agg(F.min("place").alias("place"))
    )
    watches_with_rank = watches.join(first_unused, "feed_id")
    return join_summary(
        watches_with_rank, ranked_files, [*WATCH_KEY, "place"], "left"
    ).drop("place")


def get_all_deliveries(
    feeds: DataFrame, store: FileStore, subfolder: str = ""
) -> DataFrame:
    """Return one row per feed and pending file."""
    watches = build_drop_folder_watches(feeds, subfolder)
    return matches(watches, filter_deliverable_files(store.listing(watches)))


def get_latest_deliveries(
    feeds: DataFrame, store: FileStore, subfolder: str = ""
) -> DataFrame:
    """Return each feed with the file it would load next; ``file_id`` is null if there is none."""
    watches = build_drop_folder_watches(feeds, subfolder)
    return get_latest_matches(
        watches, filter_deliverable_files(store.listing(watches)), store.tie_break
    )


def with_digests(
    files: DataFrame, store: FileStore, condition: Column | None = None
) -> DataFrame:
    """Add each file's SHA-256 ``digest``. Contents are read once; ``files`` is evaluated twice."""
    files_to_hash = files if condition is None else files.where(condition)
    file_keys = files_to_hash.where("file_id IS NOT NULL").select(*store.key).distinct()
    digests = store.fetch(file_keys).selectExpr(
        "file_id", "sha2(content, 256) AS digest"
    )
    return join_summary(files, digests, ["file_id"], "left")


def get_latest_archived(feeds: DataFrame, archive_listing: DataFrame) -> DataFrame:
    """Return the latest archived copy of each feed that has one. The listing needs digests."""
    latest_files = get_latest_matches(
        build_archive_watches(feeds), archive_listing
    ).where("file_id IS NOT NULL")
    return latest_files.selectExpr(
        "feed_id",
        "file_id AS archive_id",
        "length AS archived_length",
        "digest AS archived_digest",
    )


def with_latest_archived(
    feeds: DataFrame, listing: DataFrame, archive_listing: DataFrame
) -> DataFrame:
    """Join each feed's latest delivery to its latest archived copy, for feeds that have both."""
    latest_files = get_latest_matches(
        build_drop_folder_watches(feeds), filter_deliverable_files(listing)
    ).where("file_id IS NOT NULL")
    return latest_files.join(get_latest_archived(feeds, archive_listing), "feed_id")


def with_recency_rank(deliveries: DataFrame) -> DataFrame:
    """Add ``recency``, which ranks each feed's deliveries from newest to oldest."""
    groups = OrderedGroups.of(
        materialize(deliveries), ["feed_id"], [newest_first_sort_key()]
    )
    return groups.annotate(recency=row_number()).rows.withColumn(
        "recency", F.col("recency").cast("int")
    )


def count_deliveries_after(
    feeds: DataFrame, listing: DataFrame, since_column: str
) -> DataFrame:
    """Add ``waiting_files``, the number of each feed's deliveries newer than ``since_column``.

    Files and feeds are unioned and sorted newest first within each folder and pattern, so a running
    count of files gives each feed's result. Feeds with a null ``since_column`` sort last.
    """
    watches = build_drop_folder_watches(feeds)
    files = matches(
        watches.select(*WATCH_KEY).distinct(), filter_deliverable_files(listing)
    )
    events = files.selectExpr(
        *WATCH_KEY, "modified_at AS instant", "file_id"
    ).unionByName(
        watches.withColumn("instant", F.col(since_column)), allowMissingColumns=True
    )
    order_by = [F.desc_nulls_last("instant"), F.asc_nulls_last("feed_id"), "file_id"]
    running_counts = OrderedGroups.of(
        materialize(events), WATCH_KEY, order_by
    ).annotate(waiting_files=RunningSum(F.expr("IF(feed_id IS NULL, 1, 0)")))
    return running_counts.rows.where("feed_id IS NOT NULL").select(
        *feeds.columns, "waiting_files"
    )


def check_file_assignments(feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """Count the feeds that would load each file, with a ``reason`` unless the count is one."""
    patterns = (
        build_drop_folder_watches(feeds)
        .groupBy(*WATCH_KEY)
        .agg(F.expr("count(*) AS n_feeds"), F.expr("min(feed_id) AS first_feed_id"))
    )
    match_counts = (
        matches(patterns, listing.select("file_id", "folder", "file_name"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(n_feeds) AS n_feeds"),
            F.expr("min(first_feed_id) AS first_feed_id"),
        )
    )
    feed_folders = feeds.selectExpr(
        "base_path AS folder", "true AS is_watched"
    ).distinct()
    files = join_summary(listing, feed_folders, ["folder"], "left").join(
        match_counts, "file_id", "left"
    )
    is_assigned_sql = "n_feeds IS NOT NULL AND length > 0 AND NOT is_hidden"
    return files.select("*", names.is_hidden().alias("is_hidden")).select(
        "file_id",
        names.file_path().alias("path"),
        F.expr(f"IF({is_assigned_sql}, n_feeds, 0) AS n_feeds"),
        F.expr(f"""
            CASE WHEN {is_assigned_sql} THEN IF(n_feeds > 1, 'contested', NULL)
                 WHEN is_watched IS NULL THEN 'no_feed_folder'
                 WHEN is_hidden THEN 'hidden'
                 WHEN length = 0 THEN 'empty'
                 ELSE 'no_pattern' END AS reason"""),
        F.expr(f"IF({is_assigned_sql}, first_feed_id, NULL) AS first_feed_id"),
    )


def find_archive_name_collisions(
    feeds: DataFrame, listing: DataFrame, archive_listing: DataFrame
) -> DataFrame:
    """Return each delivery's archive name, any archived file already using it, and whether another
    delivery of the same feed maps to it too. Both listings need digests."""
    deliveries = materialize(
        matches(
            build_drop_folder_watches(feeds), filter_deliverable_files(listing)
        ).select(
            "feed_id",
            "file_id",
            "digest",
            names.subfolder_path(names.ARCHIVE_FOLDER).alias("folder"),
            names.archive_name().alias("archive_name"),
        )
    )
    duplicate_flags = deliveries.groupBy("feed_id", "archive_name").agg(
        F.expr("count(*) > 1 AS shared")
    )
    existing_files = archive_listing.groupBy(
        "folder", F.col("file_name").alias("archive_name")
    ).agg(
        F.min_by(F.struct("file_id", "digest"), newest_first_sort_key()).alias("holder")
    )
    flagged = join_summary(
        deliveries, duplicate_flags.where("shared"), ["feed_id", "archive_name"], "left"
    )
    return join_summary(
        flagged, existing_files, ["folder", "archive_name"], "left"
    ).selectExpr(
        "feed_id",
        "file_id",
        "archive_name",
        "holder.file_id AS taken_by",
        "holder.digest = digest AS same_bytes",
        "shared IS NOT NULL AS shared",
    )


def find_duplicate_contents(
    listing: DataFrame, archive_listing: DataFrame
) -> DataFrame:
    """Return one row per digest shared by multiple non-empty files. Both listings need digests."""
    files = listing.withColumn("is_archived", F.lit(False)).unionByName(
        archive_listing.withColumn("is_archived", F.lit(True))
    )
    folder_counts = (
        files.where("length > 0")
        .groupBy("digest", "length", "folder")
        .agg(
            F.expr("count_if(NOT is_archived) AS drop_copies"),
            F.expr("count_if(is_archived) AS archive_copies"),
            F.min(F.struct("modified_at", names.file_path().alias("path"))).alias(
                "oldest"
            ),
        )
    )
    return (
        folder_counts.groupBy("digest", "length")
        .agg(
            F.expr("sum(drop_copies) AS drop_copies"),
            F.expr("sum(archive_copies) AS archive_copies"),
            F.expr("count(*) AS n_folders"),
            F.expr("min(oldest).path AS first_path"),
        )
        .where("drop_copies + archive_copies > 1")
        .selectExpr("*", "length * (drop_copies + archive_copies - 1) AS wasted_bytes")
    )
