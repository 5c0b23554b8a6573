"""Join issues and demand into offerings, and compute the upsert of a new batch into the existing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from firstbell.operators.bids import clean_bids, pivot_demand_by_symbol
from firstbell.operators.issues import clean_issues
from firstbell.operators.joins import lookup_join
from firstbell.operators.ordering import get_first_n_per_key, with_row_number
from firstbell.operators.rows import nans_to_nulls
from firstbell.schemas import MERGED_COLUMNS, RETURN_COLUMNS
from firstbell.scratch import checkpoint

# The business key used to match batch rows to stored offerings.
MATCH_KEY = ("symbol", "start_date")


def merge_offerings(issues_raw: DataFrame, bids_raw: DataFrame) -> DataFrame:
    """Return one typed row per staged issue, joined to the demand reported for its symbol."""
    demand_df = pivot_demand_by_symbol(clean_bids(bids_raw))
    return lookup_join(clean_issues(issues_raw), demand_df, ["symbol"]).select(
        "issue_seq", *MERGED_COLUMNS
    )


def _has_match_key() -> Column:
    return col("symbol").isNotNull() & col("start_date").isNotNull()


def get_rows_missing_match_key(batch: DataFrame) -> DataFrame:
    """Return the batch rows with a null symbol or start date."""
    return batch.filter(~_has_match_key())


def compute_upsert_changes(offerings: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows that a batch inserts into or updates in ``offerings``, labelled by ``action``.

    The batch is deduplicated to the latest row per match key. An updated row keeps its returns only if the issue
    price and listing date they were computed from are unchanged. Inserted rows are numbered in batch order,
    continuing from the maximum stored ``issue_seq``. ``offerings`` is scanned once, reading only the required columns.
    """
    latest_df = get_first_n_per_key(
        batch.filter(_has_match_key()), MATCH_KEY, [desc("issue_seq")]
    )
    stored_columns = ("issue_seq", "issue_price", "listing_date", *RETURN_COLUMNS)
    existing_df = checkpoint(offerings.select(*MATCH_KEY, *stored_columns))
    stored_df = nans_to_nulls(existing_df.filter(_has_match_key())).select(
        *MATCH_KEY, struct(*stored_columns).alias("stored")
    )

    same_price = col("issue_price").eqNullSafe(col("stored.issue_price"))
    same_listing_date = col("listing_date").eqNullSafe(col("stored.listing_date"))
    updates_df = lookup_join(stored_df, latest_df, MATCH_KEY, "inner").select(
        lit("updated").alias("action"),
        "stored.issue_seq",
        *MERGED_COLUMNS,
        *(
            when(same_price & same_listing_date, col("stored")[name]).alias(name)
            for name in RETURN_COLUMNS
        ),
    )
    unmatched_df = latest_df.join(
        stored_df.select(*MATCH_KEY).distinct(), list(MATCH_KEY), "left_anti"
    )
    max_issue_seq = existing_df.agg(F.max("issue_seq")).first()[0] or 0
    inserts_df = with_row_number(unmatched_df, ["issue_seq"]).select(
        lit("inserted").alias("action"),
        (col("row_no") + max_issue_seq).alias("issue_seq"),
        *MERGED_COLUMNS,
    )
    return updates_df.unionByName(inserts_df, allowMissingColumns=True)
