"""Rule-based quality filtering, with boilerplate detected by per-host document frequency.

Uses only built-in Spark functions. Lines are shuffled as 64-bit hashes, counts are partially
aggregated before the shuffle, and texts are shuffled only if the list of affected documents is too
large to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starkeep.llm.columns import (
    let,
    quoted,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from starkeep.llm.decisions import broadcast_if_small
from starkeep.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CONTROL_WHITESPACE_PATTERN = r"[\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Compare lines by letters only, so dates, counters and punctuation do not prevent a match.
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\n]+"
NGRAM_SIZE = 3
# An n-gram key holds a 32-bit hash in its high bits and the start index in this many low bits.
START_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the base checks if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them in repeated n-grams. A line is boilerplate if it appears in more
    than `max_line_docs` of a host's documents, regardless of host size. If `max_line_share` is set,
    it must also appear in more than that fraction of them. A document is `depleted` if boilerplate
    removal leaves fewer than `min_words_left` words or less than `min_share_left` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 5
    max_line_share: float | None = None
    min_words_left: int = 25
    min_share_left: float = 0.3


def apply_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add the `with_text_metrics` and `remove_boilerplate` columns, plus `depleted` and `kept`."""
    cleaned = _apply_line_removals(
        with_text_metrics(docs, rules),
        _find_lines_to_remove(docs, rules, host_col),
        host_col,
    )
    words_left = col("n_words") - col("n_removed_words")
    is_depleted = (col("n_removed_lines") > 0) & _too_few_words_left(words_left, rules)
    return cleaned.withColumns(
        {"depleted": is_depleted, "kept": ~col("base_failed") & ~is_depleted}
    )


def filter_and_clean(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the passing rows with their original columns and boilerplate removed from `text`."""
    other_columns = struct(*map(quoted, docs.drop("text").columns)).alias("others")
    evaluated = apply_rules(
        docs.select("doc_id", col(host_col).alias("source"), "text", other_columns),
        rules,
    )
    valid_docs = evaluated.filter("kept").select(
        "others.*", col("clean_text").alias("text")
    )
    return valid_docs.select(*map(quoted, docs.columns))


def with_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add per-document text metrics; all counts are 0 for null or empty text.

    `n_words` and `word_chars` count the words delimited by ASCII whitespace and their code points.
    `n_symbols` counts markup characters, and `n_dup_lines` counts non-blank lines that duplicate
    an earlier line. `n_repeat_words` counts the words in trigrams that occur more than once.
    `base_failed` flags text that is too short or too repetitive.
    """
    text = sanitized_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    with_metrics = with_struct_fields(docs, let(_split_words(text), build_metrics))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return with_metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def remove_boilerplate(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add `clean_text` (the text without boilerplate), `n_removed_lines` and `n_removed_words`.

    Identical texts are counted once, so exact duplicates do not become boilerplate and are left
    to deduplication. Rows with a null host are treated as one host. Lines without letters are
    never removed, and null text stays null.

    Near-duplicates share most of their lines, so all of them could end up depleted. Their common
    lines are therefore kept in one representative: the depleted document with the smallest `doc_id`
    that passes the base checks. Lines repeated by the host's other documents are still removed.
    """
    return _apply_line_removals(
        docs, _find_lines_to_remove(docs, rules, host_col), host_col
    )


def _row_key(host_col: str) -> Column:
    return struct("doc_id", xxhash64(host_col, sanitized_text()).alias("content"))


def _too_few_words_left(words_left: Column, rules: QualityRules) -> Column:
    return words_left < greatest(
        lit(rules.min_words_left), col("n_words") * rules.min_share_left
    )


def _find_lines_to_remove(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return the key of each row with boilerplate and the indices of the `lines` to remove."""
    summaries = stage(
        docs.select(
            _row_key(host_col).alias("row"),
            xxhash64(host_col).alias("host"),
            xxhash64(sanitized_text()).alias("digest"),
            _line_hashes(sanitized_text()).alias("line"),
            _line_word_counts(sanitized_text()).alias("words"),
        )
    )
    doc_columns = ["row", "host", "digest", "n_words"]
    indexed_lines = posexplode(arrays_zip("line", "words")).alias("number", "each")
    lines = summaries.withColumn("n_words", _total(col("words"))).select(
        *doc_columns, indexed_lines
    )
    lines = lines.select(*doc_columns, "number", "each.*").dropna(subset="line")
    hits = lines.join(
        _find_boilerplate_lines(summaries, lines, rules), ["host", "line"], "left_semi"
    )
    hit_set = collect_set(struct("number", "line", "words")).alias("hits")
    words_left = col("n_words") - _total(col("hits.words"))
    affected = stage(
        hits.groupBy(*doc_columns).agg(hit_set).withColumn("words_left", words_left)
    )

    exemptions = _find_exempt_lines(
        docs,
        affected.select(*doc_columns, "words_left", inline("hits")),
        rules,
        host_col,
    )
    lines_to_remove = array_except("hits.number", coalesce("spared", array())).alias(
        "lines"
    )
    removals = affected.join(exemptions, "row", "left").select("row", lines_to_remove)
    removals = stage(removals.filter(size("lines") > 0))
    return broadcast_if_small(removals, 4 * size("lines").cast("bigint"))


def _find_exempt_lines(
    docs: DataFrame, hits: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return each near-duplicate group's representative `row` and exempt line indices (`spared`)."""
    duplicate_hits = _filter_near_duplicate_hits(hits, rules)
    candidates = broadcast_if_small(stage(duplicate_hits.select("row").distinct()))
    texts = docs.select(_row_key(host_col).alias("row"), "text").join(
        candidates, "row", "left_semi"
    )
    valid_rows = (
        with_text_metrics(texts, rules).filter(~col("base_failed")).select("row")
    )
    first_digest = F.min(struct(isnull("row.doc_id"), "row.doc_id", "digest"))["digest"]
    hits_by_line = duplicate_hits.join(valid_rows, "row", "left_semi").groupBy(
        "host", "line"
    )
    representatives = stage(hits_by_line.agg(first_digest.alias("digest")))
    representative_hits = duplicate_hits.join(
        representatives, ["host", "line", "digest"], "left_semi"
    )
    restored = representative_hits.groupBy("row", "n_words", "words_left").agg(
        collect_set("number").alias("spared"), F.sum("words").alias("regained")
    )
    exemptions = restored.filter(
        ~_too_few_words_left(col("words_left") + col("regained"), rules)
    )
    return exemptions.select("row", "spared")


def _filter_near_duplicate_hits(hits: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `hits` in depleted documents whose line is near-duplicate content.

    A line qualifies if most documents containing it are depleted and the rest are too few to make
    it boilerplate.
    """
    is_depleted = _too_few_words_left(col("words_left"), rules)
    line_docs = hits.select(
        "host", "line", "digest", is_depleted.alias("depleted")
    ).distinct()
    counts = line_docs.groupBy("host", "line").agg(
        count_if("depleted").alias("lost"), count_if(~col("depleted")).alias("others")
    )
    is_content = (col("others") < col("lost")) & (col("others") <= rules.max_line_docs)
    content_lines = stage(counts.filter(is_content).select("host", "line"))
    return stage(
        hits.filter(is_depleted).join(content_lines, ["host", "line"], "left_semi")
    )


def _apply_line_removals(
    docs: DataFrame, removals: DataFrame, host_col: str
) -> DataFrame:
    key_col = unique_column_name(docs, "row")
    removal_col = unique_column_name(docs, "removal")
    joined = docs.withColumn(key_col, _row_key(host_col)).join(
        removals.toDF(key_col, removal_col), key_col, "left"
    )
    removed_indices = col(removal_col)
    lines = split(sanitized_text(), "\n")

    def join_remaining_lines(arr: Column) -> Column:
        return _join_lines(
            arr, array_except(sequence(lit(0), size(arr) - 1), removed_indices)
        )

    removed_word_count = size(
        _split_words(let(lines, lambda arr: _join_lines(arr, removed_indices)))
    )
    new_columns = {
        "clean_text": when(removed_indices.isNull(), col("text")).otherwise(
            let(lines, join_remaining_lines)
        ),
        "n_removed_lines": coalesce(array_size(removed_indices), lit(0)).cast("bigint"),
        "n_removed_words": when(removed_indices.isNull(), 0)
        .otherwise(removed_word_count)
        .cast("bigint"),
    }
    return joined.withColumns(new_columns).drop(key_col, removal_col)


def _find_boilerplate_lines(
    summaries: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the `host` and `line` hashes that exceed the document frequency thresholds."""
    counts = lines.groupBy("host", "line").agg(count_distinct("digest").alias("docs"))
    frequent = counts.filter(col("docs") > rules.max_line_docs)
    if rules.max_line_share is not None:
        host_counts = stage(
            summaries.groupBy("host").agg(count_distinct("digest").alias("host_docs"))
        )
        exceeds_max_share = col("docs") > col("host_docs") * rules.max_line_share
        frequent = frequent.join(host_counts, "host").filter(exceeds_max_share)
    return stage(frequent.select("host", "line"))


def _split_words(text: Column) -> Column:
    """Split text into words, using a literal space delimiter to avoid a regex match per word."""
    return array_remove(
        split(regexp_replace(text, CONTROL_WHITESPACE_PATTERN, " "), " "), ""
    )


def _line_hashes(text: Column) -> Column:
    """Hash the lowercased letters of each line; lines without letters yield null."""
    without_spaces = replace(text, lit(" "))
    lines = split(lower(regexp_replace(without_spaces, NON_LETTER_PATTERN, "")), "\n")
    return transform(lines, lambda letters: when(letters != "", xxhash64(letters)))


def _line_word_counts(text: Column) -> Column:
    return transform(split(text, "\n"), lambda line: size(_split_words(line)))


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0), lambda total, n: total + n)


def _join_lines(lines: Column, indices: Column) -> Column:
    return array_join(transform(indices, lambda index: lines[index]), "\n")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting within each row to avoid a shuffle.

    N-grams are first sorted by hash. Only those with a duplicate hash are built as strings and
    sorted again, so a hash collision costs a comparison but never changes the count.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + step] for step in range(NGRAM_SIZE)]

    def encode_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("bigint"), START_BITS) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(NGRAM_SIZE))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda total, n: total + n
        )

    keys = transform(sequence(lit(0), size(words) - NGRAM_SIZE), encode_key)
    candidates = _filter_duplicate_prefixes(
        keys, lambda key: shiftright(key, START_BITS)
    )
    repeated = _filter_duplicate_prefixes(
        transform(candidates, decode_key), lambda ngram: ngram["words"]
    )
    count = let(sort_array(repeated["start"]), count_covered_words)
    return when(size(words) > NGRAM_SIZE, count).otherwise(0)


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the `values` whose prefix is not unique. The prefix must be their leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            return get_prefix(value).isin(
                *(get_prefix(get(sorted_values, index + step)) for step in (-1, 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), filter_duplicates)
