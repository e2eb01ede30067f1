"""Single-pass column profiling. Each task emits a fixed-size sketch; no input rows are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

# The HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of about 1.2%.
SKETCH_BITS = 13


def profile_columns(
    df: DataFrame, columns: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Return the exact `row_count` and `null_count` for each column.

    With `distinct`, also return `distinct_values`, an approximate distinct count excluding nulls.
    """
    if distinct:
        # Hash in a projection to use codegen; the sketch would interpret the expression per row.
        df = df.select(*(when(isnotnull(c), xxhash64(c)).alias(c) for c in columns))
    summaries = []
    for name in columns:
        metrics = [
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        ]
        if distinct:
            sketch = hll_sketch_agg(name, SKETCH_BITS)
            metrics.append(hll_sketch_estimate(sketch).alias("distinct_values"))
        summaries.append(struct(*metrics))
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return every `value` whose relative frequency among non-null rows is at least `min_support`.

    Less frequent values may be included, but none below half of `min_support`. A frequent-items
    sketch with m counters overcounts by at most 3.5 / m of `total_rows`. It is sized to keep that
    error under a quarter of `min_support`, and the threshold lies between the two bounds.
    """
    threshold = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    num_counters = math.ceil(3.5 / (min_support / 4))
    summary = df.filter(isnotnull(column)).agg(
        expr(f"approx_top_k(`{column}`, {top_k}, {num_counters})").alias("top"),
        count("*").alias("total_rows"),
    )
    value_counts = summary.select(
        inline("top").alias("value", "estimated_rows"), "total_rows"
    )
    return value_counts.filter(col("estimated_rows") >= threshold * col("total_rows"))
