"""Format multimodal conversations as training text, with loss masks and attachment metadata.

A visitor renders each content part as a string: escaped text for a text part, and a placeholder
for an image, audio or document part. Each placeholder is recorded with its URI and the number of
tokens that a model's encoder will expand it to. Only built-in Spark functions are used (no UDFs).

Positions are zero-based UTF-8 byte offsets, matching those of a byte-level tokenizer.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from starkeep.llm.columns import let, sanitized_text, with_struct_fields

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that start a conversation and delimit the turns of each role.

    A turn whose role is not in `roles` is rendered as `other[0] role other[1] content other[2]`.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    placeholders: Mapping[str, str] = field(default_factory=PLACEHOLDERS.copy)
    trained_role: str = "assistant"

    def markers(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing markers for a turn with the given role."""
        opening = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        closing = lit(self.other[2])
        for name, (prefix, suffix) in self.roles.items():
            opening = when(role == name, prefix).otherwise(opening)
            closing = when(role == name, suffix).otherwise(closing)
        return opening, closing

    def escape(self, text: Column) -> Column:
        """Replace the first character of each special token with an escape such as `&#60;`.

        Existing escape sequences are escaped too, which makes this reversible. So is a partial
        token at the end of the text, which the next part could otherwise complete.
        """
        escapes = self._references()
        special_tokens = [*self._controls(), *escapes.values()]
        for char, escaped in escapes.items():
            suffixes = [token[1:] for token in special_tokens if token[0] == char]
            partials = sorted(
                {suffix[:end] for suffix in suffixes for end in range(len(suffix))}
            )
            pattern = rf"{re.escape(char)}(?={_alternation_pattern(suffixes)}|{_alternation_pattern(partials)}\z)"
            text = regexp_replace(text, pattern, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`. Also works on a concatenation of escaped texts."""
        for char, escaped in reversed(self._references().items()):
            text = replace(text, lit(escaped), lit(char))
        return text

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of `role` and unescaped `text` structs."""
        openings, closings = zip(*self.roles.values())
        custom_role_pattern = (
            f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        )
        turn_pattern = f"(?s)(?:{_alternation_pattern(openings)}|{custom_role_pattern})(.*?){_alternation_pattern([*closings, self.other[2]])}"

        def parse_turn(raw_turn: Column) -> Column:
            role = self.unescape(regexp_extract(raw_turn, turn_pattern, 1))
            for name, (opening, _) in self.roles.items():
                role = when(raw_turn.startswith(opening), name).otherwise(role)
            text = self.unescape(regexp_extract(raw_turn, turn_pattern, 2))
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn
        )

    def _controls(self) -> list[str]:
        markers = [marker for pair in self.roles.values() for marker in pair]
        return [self.start, *markers, *self.other, *self.placeholders.values()]

    def _references(self) -> dict[str, str]:
        first_chars = ["&", *(token[0] for token in self._controls())]
        return {char: f"&#{ord(char)};" for char in first_chars}


@dataclass(frozen=True)
class PartVisitor:
    """Renders each content part as `text`, plus `type`, `uri` and `tokens` for attachments.

    Subclass it to match another encoder's token counts. An attachment with a null or non-positive
    size counts as one patch, second or page. A part with a null or unknown type is treated as text.
    """

    template: ChatTemplate = field(default_factory=ChatTemplate)
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the type of `part`."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render the escaped text, treating null as an empty string."""
        null_string = lit(None).cast("string")
        return _rendered_part(
            self.template.escape(sanitized_text(part["text"])),
            null_string,
            null_string,
            lit(0),
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per full or partial patch."""
        patches_x, patches_y = (
            _ceil_to_positive_int(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._attachment("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens by duration rounded up to whole seconds."""
        return self._attachment(
            "audio",
            part,
            _ceil_to_positive_int(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting tokens per page."""
        return self._attachment(
            "document",
            part,
            _ceil_to_positive_int(part["pages"]) * self.tokens_per_page,
        )

    def _attachment(self, part_type: str, part: Column, tokens: Column) -> Column:
        return _rendered_part(
            lit(self.template.placeholders[part_type]),
            lit(part_type),
            part["uri"],
            tokens,
        )


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Render each row of `conv_id`, `turn`, `role` and `parts` independently, without a shuffle.

    Returns `conv_id`, `turn`, `role`, the turn's `text` including markers, and its `pieces`: the
    `type`, `uri`, `tokens`, `start` and `length` of each part. A null `role` or `parts` is treated
    as empty.
    """
    turns = turns.select(
        "conv_id", "turn", sanitized_text("role").alias("role"), "parts"
    )
    rendered_parts = transform(coalesce("parts", array()), visitor.visit)
    opening, closing = visitor.template.markers(col("role"))

    def append_with_offset(acc: Column, piece: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        start = coalesce(previous["start"] + previous["length"], octet_length(opening))
        length = octet_length(piece["text"]).cast("bigint")
        metadata = (
            piece.withField("start", start)
            .withField("length", length)
            .dropFields("text")
        )
        return array_append(acc, metadata)

    def render_turn(pieces: Column) -> Column:
        text = concat(opening, concat_ws("", pieces["text"]), closing)
        empty_pieces = array().cast(
            "array<struct<type: string, uri: string, tokens: long, start: long, length: long>>"
        )
        return struct(
            text.alias("text"),
            aggregate(pieces, empty_pieces, append_with_offset).alias("pieces"),
        )

    return with_struct_fields(turns, let(rendered_parts, render_turn)).drop("parts")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int | None = 1_024,
) -> DataFrame:
    """Build training examples with `text`, `loss_spans`, `attachments` and `attachment_tokens`.

    Returns one row per `conv_id` and `segment`, a range of `segment_turns` turn numbers. A typical
    conversation is one example, while a very long one is split and distributed across the cluster.
    If `segment_turns` is None, each conversation is a single example and must fit in one value.

    The loss spans are the `start` and `length` of the trained role's text parts, excluding markers
    and placeholders. Attachments are listed in placeholder order.

    Turns are ordered by `turn`, then by role and text; a null `turn` sorts last in segment 0.
    Duplicate rows are kept as separate turns, rows with a null `conv_id` form one conversation,
    and other columns are ignored.
    """
    segment = expr(
        f"coalesce(turn, 0) DIV {segment_turns:d}" if segment_turns else "0L"
    )
    group_keys = ["conv_id", "segment"]
    start_token = visitor.template.start
    sort_keys = (col("turn").asc_nulls_last(), "role", "text", "pieces")
    running_window = Window.partitionBy(*group_keys).orderBy(*sort_keys)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    byte_length = octet_length("text")
    offset = (
        F.sum(byte_length).over(running_window)
        - byte_length
        + len(start_token.encode())
    )
    formatted = format_turns(turns, visitor).withColumn("segment", segment)
    formatted = formatted.withColumn("offset", offset)
    pieces = transform(
        "pieces", lambda piece: piece.withField("start", piece["start"] + col("offset"))
    )
    is_trained_role = col("role") == visitor.template.trained_role
    spans = transform(
        F.filter(pieces, lambda piece: is_trained_role & piece["type"].isNull()),
        lambda piece: piece.dropFields("type", "uri", "tokens"),
    )
    attachments = F.filter(pieces, lambda piece: piece["type"].isNotNull())
    turn = struct(
        "offset", "text", spans.alias("spans"), attachments.alias("attachments")
    )
    grouped = formatted.groupBy(*group_keys).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    all_attachments = flatten("turns.attachments")
    tokens = aggregate(
        all_attachments["tokens"], lit(0).cast("bigint"), lambda total, n: total + n
    )
    return grouped.select(
        *group_keys,
        concat_ws("", lit(start_token), "turns.text").alias("text"),
        flatten("turns.spans").alias("loss_spans"),
        all_attachments.alias("attachments"),
        tokens.alias("attachment_tokens"),
    )


def extract_span_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the given `spans` from a formatted text, then concatenate and unescape them."""

    def slice_spans(content: Column) -> Column:
        return transform(
            spans, lambda span: content.substr(span["start"] + 1, span["length"])
        )

    return template.unescape(
        concat_ws("", let(text.cast("binary"), slice_spans).cast("array<string>"))
    )


def _rendered_part(
    text: Column, part_type: Column, uri: Column, tokens: Column
) -> Column:
    fields = {
        "text": text,
        "type": part_type,
        "uri": uri,
        "tokens": tokens.cast("bigint"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _ceil_to_positive_int(size: Column) -> Column:
    """Round `size` up, falling back to 1 if the result is not a positive 32-bit integer."""
    return greatest(ceil(size).try_cast("int"), lit(1)).cast("bigint")


def _alternation_pattern(strings: list[str] | tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"
