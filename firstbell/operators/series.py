"""Select among the responses fetched for a symbol in its two possible trading series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from firstbell.functions.market import MAIN_SERIES, SME_SERIES


def get_first_response_per_series(
    responses: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per key, with a struct column per series holding the response with the lowest ``payload_id``.

    Pivoting both series into one row keeps the join from issues many-to-one, however often a symbol was polled.
    """
    response = struct("payload_id", "series", *columns)
    series_names = (MAIN_SERIES, SME_SERIES)
    agg_exprs = (
        F.min(when(col("series") == name, response)).alias(name)
        for name in series_names
    )
    return (
        responses.filter(col("series").isin(*series_names))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
