"""Incrementally maintain an exact top-N risk leaderboard.

A shortlist, many times larger than the leaderboard, holds every high-risk customer ranked at or
above a cutoff (stored as ``floor``). Updates can only add, reorder or remove shortlist entries. The
full customer table is scanned only when the shortlist becomes too small to fill the leaderboard.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from holdfast.functions.risk import is_high_risk
from holdfast.operators.reports import risk_leaderboard
from holdfast.operators.risk_table import RiskTable
from holdfast.sources.snapshots import SnapshotStore
from holdfast.sources.storage import Location, new_scratch_path

SHORTLIST_SIZE_FACTOR = 50

_SHORTLIST_TABLE = "shortlist"


def _select_shortlist(
    customers_df: DataFrame, n_rows: int, cutoff: list | None
) -> tuple[DataFrame, list | None]:
    """Return the top high-risk rows within ``cutoff``, and the cutoff they are complete down to."""
    probability = col("churn_probability")
    customer_id = col("customer_id")
    high_risk_df = customers_df.filter(is_high_risk())
    if cutoff:
        passes_tiebreak = (probability == cutoff[0]) & (customer_id <= cutoff[1])
        high_risk_df = high_risk_df.filter((probability > cutoff[0]) | passes_tiebreak)
    shortlist = (
        high_risk_df.orderBy(probability.desc(), customer_id).limit(n_rows).toArrow()
    )
    if len(shortlist) == n_rows:
        cutoff = [
            shortlist[name][-1].as_py() for name in ("churn_probability", "customer_id")
        ]
    return (
        customers_df.sparkSession.createDataFrame(shortlist, high_risk_df.schema),
        cutoff,
    )


def update_leaderboard(
    updates_df: DataFrame, state_path: str, top_rows: int
) -> DataFrame:
    """Upsert ``current_risk`` rows and return the leaderboard across all customers seen so far.

    The update is idempotent, so replaying a micro-batch does not change the result.
    """
    spark = updates_df.sparkSession
    shortlist_size = SHORTLIST_SIZE_FACTOR * top_rows
    risk_table = RiskTable(spark, f"{state_path}/customers")
    shortlist_store = SnapshotStore(spark, f"{state_path}/{_SHORTLIST_TABLE}")
    staging_dir = Location(spark, new_scratch_path(spark, "changed")).create_folder()
    try:
        updates_df.write.parquet(f"{staging_dir.path}/rows")
        updates_df = spark.read.schema(updates_df.schema).parquet(
            f"{staging_dir.path}/rows"
        )
        risk_table.merge(updates_df)
        candidates_df, cutoff = updates_df, None
        if snapshot := shortlist_store.latest():
            previous_df, cutoff = (
                snapshot.tables[_SHORTLIST_TABLE],
                snapshot.properties["floor"],
            )
            matched_df = updates_df.join(
                broadcast(previous_df), "customer_id", "left_semi"
            )
            unchanged_df = previous_df.join(
                broadcast(matched_df), "customer_id", "left_anti"
            )
            candidates_df = updates_df.unionByName(unchanged_df)
        shortlist_df, cutoff = _select_shortlist(candidates_df, shortlist_size, cutoff)
    finally:
        staging_dir.remove()
    if cutoff and shortlist_df.count() < top_rows:
        shortlist_df, cutoff = _select_shortlist(
            risk_table.read(), shortlist_size, None
        )
    shortlist_store.publish({_SHORTLIST_TABLE: shortlist_df.coalesce(1)}, floor=cutoff)
    return risk_leaderboard(shortlist_df, top_rows)
