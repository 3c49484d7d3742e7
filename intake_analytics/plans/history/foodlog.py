"""Food log history across uploads: deduplicated entries, latest submissions and daily totals."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_get,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    size,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.functions.dates import parse_timestamp_date, week_start
from intake_analytics.functions.numeric import exact_sum
from intake_analytics.operators.dedup import deduplicate, deduplicate_new_keys
from intake_analytics.operators.upsert import read_affected_rows, upsert
from intake_analytics.plans.weekly.cleaning import (
    nullify_non_finite_amounts,
    repair_calories,
)
from intake_analytics.schemas import (
    NUTRIENT_COLUMNS,
    BOOLEAN,
    DATE,
    DOUBLE,
    FOODLOG_UPLOADS_SCHEMA,
    LONG,
    STRING,
    schema,
)
from intake_analytics.sources.partitions import get_partition_values
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import read_table

# Duplicates of an entry share the same event week (the week it was eaten). Partitioning by that
# week lets a merge skip the stored rows except when matching an upload's late-arriving entries.
HISTORY = Table(
    "history",
    "entries",
    schema(
        log_id=STRING,
        user_id=STRING,
        timestamp_text=STRING,
        meal_type=STRING,
        food_item=STRING,
        **dict.fromkeys(NUTRIENT_COLUMNS, DOUBLE),
        calories_from_macros=DOUBLE,
        macro_mismatch=BOOLEAN,
        date=DATE,
        upload_date=DATE,
        week_start=DATE,
    ),
    partition_by="week_start",
)
HISTORY_KEY = ("user_id", "timestamp_text", "food_item")
_WORD_BITS = 64


def _latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each ``log_id``, with the dates of all uploads containing it.

    The dates are aggregated as a bitmap with one bit per upload. Collecting a set per ID would make
    Spark hold each task's rows in two concurrent sorts, which spill on a large log.
    """
    occurrences = versions.select(
        (-unix_date("upload_date")).alias("age"),
        *FOODLOG_UPLOADS_SCHEMA.names,
        explode("upload_dates").alias("seen"),
    )
    dates = sorted(get_partition_values(occurrences, "seen") - {None})
    all_dates = lit(dates).cast("array<date>")
    word, bit = _bitmap_position(array_position(all_dates, col("seen")) - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    words = (bit_or(when(word == i, mask)) for i in range(len(dates) // _WORD_BITS + 1))
    aggs = [
        array(*words).alias("words"),
        (F.min("seen") == F.max("seen")).alias("once"),
    ]

    def is_bit_set(_day: Column, index: Column) -> Column:
        word, bit = _bitmap_position(index)
        return bit_get(col("words")[word], bit) == 1

    seen_dates = when(col("once"), array("seen")).otherwise(
        F.filter(all_dates, is_bit_set)
    )
    latest = deduplicate(
        occurrences, ["log_id"], ["age"], also=aggs, mostly_unique=True
    )
    return latest.withColumn("upload_dates", seen_dates)


def _bitmap_position(index: Column) -> tuple[Column, Column]:
    """Return the word index and bit offset for a zero-based bitmap index."""
    return floor(index / _WORD_BITS).cast("int"), (index % _WORD_BITS).cast("int")


SUBMISSIONS = Table(
    "history",
    "submissions",
    schema(FOODLOG_UPLOADS_SCHEMA, upload_dates=ArrayType(DATE)),
    partition_by="upload_date",
    merge=_latest_versions,
)
SUBMISSIONS_WITHOUT_ID = Table(
    "quarantine",
    "submissions_without_id",
    FOODLOG_UPLOADS_SCHEMA,
    partition_by="upload_date",
)

DAILY_AMOUNTS = ("daily_calories", "daily_protein", "daily_carbs", "daily_fat")
DAILY_TOTALS = Table(
    "history",
    "daily_totals",
    schema(
        user_id=STRING, date=DATE, entries=LONG, **dict.fromkeys(DAILY_AMOUNTS, DOUBLE)
    ),
)

# Process a backlog in small batches: a failure loses at most one batch, and stored partitions
# are not re-read for every upload.
UPLOADS_PER_BATCH = 4


def upload_dates(uploads: DataFrame) -> list[date]:
    """Return the distinct dates of the weekly uploads in ascending order."""
    return sorted(
        row.upload_date for row in uploads.select("upload_date").distinct().collect()
    )


@contextmanager
def new_uploads(store: Store, table: Table, uploads: DataFrame) -> Iterator[DataFrame]:
    """Yield the uploads not yet processed for ``table``, and mark them processed on success.

    This lets a weekly job process the full archive incrementally. An upload with a new or modified
    file is reprocessed in full. ``uploads`` must come from a file-based source.
    """
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("name", "size", "modification_time"))
    )
    files = uploads.select("upload_date", file_hash.alias("file")).distinct()
    fingerprints = (
        files.groupBy("upload_date").agg(bit_xor("file").cast("string")).collect()
    )
    markers = {
        day: store.marker(f"uploads_in/{table}/{day}") for day, _ in fingerprints
    }
    pending = {
        day: current
        for day, current in fingerprints
        if markers[day].read_text() != current
    }
    yield uploads.filter(col("upload_date").isin(list(pending)))
    for day, fingerprint in pending.items():
        markers[day].write_text(fingerprint)


def merge_entries(uploads: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Deduplicate entries, keeping the row from the earliest upload, and repair their calories.

    Entries already in ``existing`` are excluded.
    """
    incoming = nullify_non_finite_amounts(uploads.select(FOODLOG_UPLOADS_SCHEMA.names))
    incoming = incoming.withColumnRenamed("timestamp", "timestamp_text")
    if existing is None:
        entries = deduplicate(
            incoming, HISTORY_KEY, first=["upload_date"], mostly_unique=True
        )
    else:
        entries = deduplicate_new_keys(
            incoming, existing, HISTORY_KEY, first=["upload_date"], mostly_unique=True
        )
    dated = repair_calories(entries).withColumn(
        "date", parse_timestamp_date("timestamp_text")
    )
    return dated.withColumn("week_start", week_start("date"))


def insert_new_entries(
    store: Store,
    uploads: DataFrame,
    history: Table = HISTORY,
    batch_id: int | None = None,
) -> int:
    """Append the entries missing from the stored history and return the number added.

    Stored rows are never updated, so a retry adds only the entries that are still missing.
    Rerunning with the same ``batch_id`` overwrites that batch's entries.
    """
    existing = None
    if store.exists(history):
        incoming = uploads.withColumn(
            "week_start", week_start(parse_timestamp_date("timestamp"))
        )
        keys = incoming.withColumnRenamed("timestamp", "timestamp_text")
        existing = read_affected_rows(store, history, keys, HISTORY_KEY, batch_id)
    # Rebalance the few entries from other weeks to avoid writing a small file per task and week.
    on_time = _is_on_time(uploads)
    out_of_range = merge_entries(uploads.filter(~on_time), existing).hint(
        "rebalance", "week_start"
    )
    entries = merge_entries(uploads.filter(on_time), existing).union(out_of_range)
    return store.append(history, entries, batch_id)


def merge_uploads(
    store: Store, uploads: DataFrame, per_step: int = UPLOADS_PER_BATCH
) -> int:
    """Merge uploads into the stored history, oldest first, and return the number of new entries."""
    return sum(
        insert_new_entries(store, batch)
        for batch in _iter_upload_batches(uploads, per_step)
    )


def upsert_submissions(store: Store, uploads: DataFrame) -> None:
    """Upsert submissions by ``log_id``; complete uploads may be replayed or arrive out of order.

    Edits are appended as new versions, so stored uploads do not need to be rewritten.
    """
    store.replace_partitions(SUBMISSIONS_WITHOUT_ID, uploads.filter(isnull("log_id")))
    with_id = uploads.filter(isnotnull("log_id"))
    upsert(store, SUBMISSIONS, with_id.withColumn("upload_dates", array("upload_date")))


def read_submissions(store: Store) -> DataFrame:
    """Read the latest version of each submission, with its first upload date and upload count."""
    return store.read_or_empty(SUBMISSIONS).select(
        *FOODLOG_UPLOADS_SCHEMA.names,
        array_min("upload_dates").alias("first_upload_date"),
        size("upload_dates").cast("long").alias("uploads_seen"),
    )


def dated_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a non-null ``user_id`` and ``date``."""
    return entries.withColumn("date", with_pushdown_barrier("date")).dropna(
        subset=["user_id", "date"]
    )


def aggregate_daily_totals(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Count entries and sum calories and macros, grouped by user, date and ``extra_keys``."""
    return entries.groupBy("user_id", "date", *extra_keys).agg(
        count("*").alias("entries"),
        *(
            exact_sum(nutrient).alias(name)
            for name, nutrient in zip(DAILY_AMOUNTS, NUTRIENT_COLUMNS)
        ),
    )


def archived_entries(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the merged entries of all uploads in a source directory.

    With a ``store``, merge only new uploads and read the stored history, which supports partition
    pruning on ``week_start``. Without one, return a lazy plan over the full archive.
    """
    archive = read_table(spark, sf_dir, "foodlog_uploads")
    if store is None:
        return merge_entries(archive)
    with new_uploads(store, HISTORY, archive) as uploads:
        merge_uploads(store, uploads)
    return store.read_or_empty(HISTORY)


def archived_daily_totals(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Return daily totals for the ``archived_entries`` that have a user and a date."""
    return aggregate_daily_totals(dated_entries(archived_entries(spark, sf_dir, store)))


def foodlog_history_merge(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Build the stored history of cleaned entries from all uploads, oldest first.

    Returns one row per entry, taken from the earliest upload containing it. Multi-week analyses
    use these rows to avoid double-counting resent entries.
    """
    return archived_entries(spark, sf_dir, store or Store.scratch(spark)).drop(
        "week_start"
    )


def foodlog_edit_upsert(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply member edits by upserting the latest raw version of each ``log_id``.

    Returns one row per ID, with its first upload date and upload count. Rows without an ID cannot
    be matched to an edit and are quarantined.
    """
    store = store or Store.scratch(spark)
    with new_uploads(
        store, SUBMISSIONS, read_table(spark, sf_dir, "foodlog_uploads")
    ) as uploads:
        upsert_submissions(store, uploads)
    return read_submissions(store)


def daily_totals(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Store entry counts, calories and macros per user and day across all uploads.

    Entries are grouped by event date, however late they arrive. Entries without a user or a date
    are grouped under null.
    """
    totals = aggregate_daily_totals(archived_entries(spark, sf_dir, store))
    store = store or Store.scratch(spark)
    store.replace(DAILY_TOTALS, totals)
    return store.read(DAILY_TOTALS)


def _is_on_time(uploads: DataFrame) -> Column:
    """Check whether the timestamp, compared as a string, is within the weeks the uploads cover."""
    bounds = date_sub(F.min("upload_date"), 7), F.max("upload_date")
    start, end = uploads.agg(*(bound.cast("string") for bound in bounds)).first()
    return coalesce(col("timestamp").between(start, end), lit(False))


def _iter_upload_batches(uploads: DataFrame, per_step: int) -> Iterator[DataFrame]:
    for batch_dates in batched(upload_dates(uploads), per_step):
        yield uploads.filter(
            col("upload_date").between(batch_dates[0], batch_dates[-1])
        )
