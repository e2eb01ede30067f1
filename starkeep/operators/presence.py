"""Bitmap-based semi joins, anti joins and lookups that allow duplicate keys on either side.

The right side is first reduced to its distinct keys. Integer keys are packed into a bitmap with
one 64-bit word per row, which shrinks a dense key set by up to 64x, often enough to broadcast it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    expr,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, LongType, StringType, StructField

from starkeep.operators.joins import KeyRange, covering_ranges, in_ranges, look_up
from starkeep.operators.rows import union_all

# Maximum number of bitmap words to broadcast (about 50 MB as a hash table).
BROADCAST_WORDS = 1_000_000
# Minimum row count worth packing, and maximum packed size to broadcast. With dense keys, the size
# limit fits about ten million integers or two million short strings.
PACK_FROM_ROWS = 2**16
BROADCAST_BYTES = 100_000_000
# Larger tables use a shuffle hash join, up to this many bytes per shuffle partition.
HASHED_BYTES = 50_000_000


def having_match(
    rows: DataFrame, other_df: DataFrame, on: str, small: bool = False
) -> DataFrame:
    """Return rows whose key is in `other_df` (semi join). Set `small` to broadcast its key set."""
    return _filter_by_bitmap(rows, other_df, on, wanted=True, broadcast=small)


def lacking_match(
    rows: DataFrame, other_df: DataFrame, on: str, small: bool = False
) -> DataFrame:
    """Return rows whose key is null or not in `other_df` (anti join).

    Set `small` to broadcast the key set of `other_df`.
    """
    return _filter_by_bitmap(rows, other_df, on, wanted=False, broadcast=small)


def has_small_key_set(rows: DataFrame, on: str) -> bool:
    """Check whether `rows` has integer keys whose bitmap is small enough to broadcast.

    Spark estimates the key set to be about as large as `rows`, and has already shuffled the other
    side of the join by the time runtime statistics are available.
    """
    return _has_integral_keys(rows, rows, on) and _is_bitmap_broadcastable(
        covering_ranges(rows, on)
    )


def prefilter_by_keys(rows: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Drop rows whose integer key cannot match `other_df`, without shuffling `rows`.

    The key ranges are pushed down to the scan and also give an upper bound on the bitmap size.
    If the bitmap is small enough to broadcast, only exact matches are kept.
    """
    ranges = covering_ranges(other_df, on)
    candidates = rows.filter(in_ranges(on, ranges))
    if _is_bitmap_broadcastable(ranges):
        return _filter_by_bitmap(candidates, other_df, on, wanted=True, broadcast=True)
    return candidates


def look_up_integer_keys(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Look up integer keys in a `table` of integers and strings, avoiding a shuffle if possible.

    Values are packed into arrays per bitmap word, using far less memory than one row per key.
    A key's array index is the number of set bits below its own. Tables that have duplicate keys
    or are still too large to broadcast are joined unpacked. The latter use a shuffle hash join
    where size permits, since sorting `rows` would spill to disk.
    """
    non_null = table.dropna(subset=on)
    packed_bytes = (
        _packed_size(non_null, on) if _has_integral_keys(rows, table, on) else None
    )
    if packed_bytes is None:
        return look_up(rows, table, on)
    if packed_bytes > BROADCAST_BYTES:
        partition_bytes = packed_bytes / int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return look_up(
            rows,
            table.hint("shuffle_hash") if partition_bytes <= HASHED_BYTES else table,
            on,
        )
    (word, bit), value_cols = _word_and_bit(on), table.drop(on).columns
    entries = sort_array(collect_list(struct(on, *value_cols))).alias("entries")
    bitmap = non_null.groupBy(word).agg(bit_or(bit).alias("_bits"), entries)
    value_arrays = (col("entries")[name].alias(f"_{name}") for name in value_cols)
    packed = F.broadcast(bitmap.select("_word", "_bits", *value_arrays))
    bit_rank = expr(f"bit_count(_bits & ~shiftleft(-1L, int(`{on}` & 63)))")
    array_index = when(col("_bits").bitwiseAND(bit) != 0, bit_rank)
    values = (get(f"_{name}", array_index).alias(name) for name in value_cols)
    joined = look_up(rows.select("*", word), packed, "_word")
    return joined.select(on, *rows.drop(on).columns, *values)


def find_missing_keys(
    rows: DataFrame, other_df: DataFrame, on: str, *within: str
) -> DataFrame:
    """Return the distinct non-null keys in `rows` that are missing from `other_df`.

    For integer keys, only bitmaps are shuffled. If `within` is given, keys are compared within
    groups defined by those non-null columns.
    """
    keys = rows.select(*within, on).dropna()
    if not _has_integral_keys(rows, other_df, on):
        return keys.subtract(other_df.select(*within, on))
    word, bit = _word_and_bit(on)
    used_bit = bit.alias("used")
    known_bit = bit.alias("known")
    combined = union_all(
        [
            keys.select(*within, word, used_bit),
            other_df.select(*within, word, known_bit),
        ]
    )
    missing_mask = expr("bit_or(used) & ~coalesce(bit_or(known), 0) AS absent")
    bitmap = combined.groupBy(*within, "_word").agg(missing_mask).filter("absent <> 0")
    bits = bitmap.withColumn("bit", expr("explode(sequence(0, 63))"))
    return bits.filter("bit_get(absent, bit) = 1").selectExpr(
        *within, f"_word * 64L + bit `{on}`"
    )


def left_join_skewed(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join `parents` to `children`, which may be heavily skewed on the join key.

    Spark cannot split a hot key on the nullable side of an outer join, but can in an inner join.
    """
    return union_all([children.join(parents, on), lacking_match(parents, children, on)])


def _filter_by_bitmap(
    rows: DataFrame, other_df: DataFrame, on: str, wanted: bool, broadcast: bool = False
) -> DataFrame:
    word, bit = col(on).alias("_word"), lit(1)
    if _has_integral_keys(rows, other_df, on):
        word, bit = _word_and_bit(on)
    bitmap = other_df.groupBy(word).agg(bit_or(bit).alias("_bits"))
    if broadcast:
        bitmap = F.broadcast(bitmap)
    has_match = zeroifnull(col("_bits").bitwiseAND(bit)) != 0
    joined = look_up(rows.select("*", word), bitmap, "_word")
    return joined.filter(has_match == wanted).drop("_word", "_bits")


def _is_bitmap_broadcastable(ranges: Sequence[KeyRange]) -> bool:
    return (
        sum(min(count, (high - low) // 64 + 2) for low, high, count in ranges)
        <= BROADCAST_WORDS
    )


def _packed_size(table: DataFrame, on: str) -> int | None:
    """Estimate the packed size of `table` in bytes, or return None if it should not be packed.

    Packing requires auto-broadcast to be enabled, only integer and string columns, unique keys
    and at least `PACK_FROM_ROWS` rows.
    """
    broadcast_disabled = table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    dtypes = (field.dataType for field in table.schema)
    if broadcast_disabled or not all(
        isinstance(dtype, IntegralType | StringType) for dtype in dtypes
    ):
        return None
    word, bit = _word_and_bit(on)
    value_fields = [field for field in table.schema if field.name != on]
    word_stats = table.groupBy(word).agg(
        bit_count(bit_or(bit)).alias("keys"),
        F.count("*").alias("rows"),
        F.sum(sum(map(_value_size_bytes, value_fields), lit(0))).alias("size"),
    )
    num_words, num_keys, num_rows, value_bytes = word_stats.agg(
        F.count("*"), *map(F.sum, word_stats.columns[1:])
    ).first()
    if not num_words or num_keys != num_rows or num_rows < PACK_FROM_ROWS:
        return None
    return num_words * (48 + 24 * len(value_fields)) + value_bytes


def _value_size_bytes(field: StructField) -> Column:
    """Return an array element's size in bytes; strings include an offset and 8-byte alignment."""
    if isinstance(field.dataType, StringType):
        return ceil(zeroifnull(octet_length(field.name)) / 8) * 8 + 8
    return lit(8 if isinstance(field.dataType, LongType) else 4)


def _has_integral_keys(rows: DataFrame, other_df: DataFrame, on: str) -> bool:
    return all(
        isinstance(df.schema[on].dataType, IntegralType) for df in (rows, other_df)
    )


def _word_and_bit(key: str) -> tuple[Column, Column]:
    return expr(f"shiftright(`{key}`, 6) AS _word"), expr(
        f"shiftleft(1L, int(`{key}` & 63))"
    )
