"""Helpers for joining per-document decisions back to the document texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

BROADCAST_BYTES = 64 << 20
# Estimated size of a row (an id, a hash and a few numbers) in a join's hash table.
ROW_BYTES = 128


def broadcast_if_small(
    decisions: DataFrame, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to staged `decisions` if their estimated size fits `BROADCAST_BYTES`.

    The other side of the join holds full texts and is hundreds of times larger, so broadcasting is
    worthwhile well above Spark's default threshold. Larger tables fall back to a shuffle join,
    with the same results.
    """
    (estimated_bytes,) = decisions.agg(F.sum(lit(ROW_BYTES) + extra_row_bytes)).first()
    return (
        broadcast(decisions) if (estimated_bytes or 0) <= BROADCAST_BYTES else decisions
    )
