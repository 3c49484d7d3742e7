"""Erasure of archived food logs for closed accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, when, zeroifnull

from intake_analytics.operators.dedup import keep_latest
from intake_analytics.operators.joins import lookup
from intake_analytics.plans.history.foodlog import new_uploads, upload_dates
from intake_analytics.plans.history.members import CHANGE_ORDER, is_closure
from intake_analytics.schemas import DATE, FOODLOG_UPLOADS_SCHEMA, STRING, schema
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import read_table

ARCHIVE = Table(
    "archive", "foodlog_uploads", FOODLOG_UPLOADS_SCHEMA, partition_by="upload_date"
)
# Hashed IDs of the users erased from each upload, so re-ingesting it does not restore their rows.
ERASED = Table("archive", "erased", schema(upload_date=DATE, account=STRING))


def closed_accounts(updates: DataFrame) -> DataFrame:
    """Return the users whose latest change is a closure, which excludes reopened accounts."""
    changes = updates.select("user_id", *CHANGE_ORDER, "change_type")
    return (
        keep_latest(changes, ["user_id"], CHANGE_ORDER)
        .filter(is_closure())
        .select("user_id")
    )


def erase_users(store: Store, users: DataFrame) -> DataFrame:
    """Delete the users' rows from the stored archive and return audit counts per upload.

    Only affected partitions are rewritten. The next call completes an interrupted erasure.
    """
    store.recover(ARCHIVE)
    users_to_erase = lookup(
        users.select("user_id", lit(True).alias("erased")).distinct()
    )
    counts_before = materialize(
        store.read_or_empty(ARCHIVE)
        .groupBy("upload_date", "user_id")
        .agg(count("*").alias("rows"))
        .join(users_to_erase, "user_id", "left")
        .groupBy("upload_date")
        .agg(
            F.sum("rows").alias("rows_before"),
            F.sum(when(col("erased"), col("rows")).otherwise(0)).alias("rows_erased"),
            count("erased").alias("users_erased"),
        )
    )
    if affected_dates := upload_dates(counts_before.filter(col("rows_erased") > 0)):
        erased = store.read(ARCHIVE).join(users_to_erase, "user_id", "left_semi")
        store.append(
            ERASED,
            _with_account_hash(erased.select("upload_date", "user_id").distinct()),
        )
        store.rewrite_partitions(
            ARCHIVE,
            affected_dates,
            lambda df: df.join(users_to_erase, "user_id", "left_anti"),
        )
    counts_after = store.read_or_empty(ARCHIVE).groupBy("upload_date").count()
    rows_after = zeroifnull("count").alias("rows_after")
    audit = counts_before.join(counts_after, "upload_date", "left")
    return materialize(
        audit.select(
            "upload_date", "rows_before", "rows_erased", rows_after, "users_erased"
        )
    )


def closed_account_erasure(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Delete the food logs of closed accounts from the stored archive.

    Returns one audit row per upload, with row counts before and after and the number of accounts
    erased. The source table is not modified.
    """
    store = store or Store.scratch(spark)
    with new_uploads(
        store, ARCHIVE, read_table(spark, sf_dir, "foodlog_uploads")
    ) as uploads:
        if store.exists(ERASED):
            erased = lookup(store.read(ERASED))
            uploads = _with_account_hash(uploads).join(
                erased, ERASED.schema.names, "left_anti"
            )
        store.replace_partitions(ARCHIVE, uploads)
    return erase_users(
        store, closed_accounts(read_table(spark, sf_dir, "member_updates"))
    )


def _with_account_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("account", sha2("user_id", 256))
