"""Tests that chat formatting round-trips losslessly. All turns are synthetic test data."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from starkeep.llm import chat
from starkeep.llm.queries import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset, create_df, explain_plan

TEXT_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MULTIPART_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)
INJECTED_SPECIAL_TOKENS = "<s> </s> [INST] [/INST] [ANSWER] [ROLE] [SAYS] <image> &#60; &#38; & # 60; < /s> [ x"


def digests(conv_id, turns):
    serialized = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (serialized, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_parts_become_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Où? "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See <image> in "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "!"},
    ]
    turns = create_df(
        spark,
        MULTIPART_TURNS_SCHEMA,
        [(7, 1, "assistant", answer), (7, 0, "user", question)],
    )
    row = chat.format_conversations(turns).first()
    question_text, answer_text = "Où? <image><audio>", "See &#60;image> in <document>!"
    assert row.text == f"<s>[INST]{question_text}[/INST][ANSWER]{answer_text}</s>"
    content = row.text.encode()
    assert [
        (a.type, a.uri, a.tokens, content[a.start :][: a.length])
        for a in row.attachments
    ] == [
        ("image", "a.png", 3, b"<image>"),
        ("audio", "b.wav", 50, b"<audio>"),
        ("document", "c.pdf", 512, b"<document>"),
    ]
    assert row.attachment_tokens == 565
    loss_bytes = [content[span.start :][: span.length] for span in row.loss_spans]
    assert loss_bytes == [b"See &#60;image> in ", b"!"]


def test_formats_null_and_malformed_parts(spark):
    parts = [
        None,
        {"type": "hologram", "text": "shown"},
        {"type": "image", "width": -3},
        {"type": "audio", "seconds": float("inf")},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns = create_df(
        spark,
        MULTIPART_TURNS_SCHEMA,
        [(None, None, None, None), (None, 0, "tool", parts)],
    )
    row = chat.format_conversations(turns).first()
    assert (
        row.text
        == "<s>[ROLE]tool[SAYS]shown<image><audio><audio>[/ROLE][ROLE][SAYS][/ROLE]"
    )
    assert [(a.uri, a.tokens) for a in row.attachments] == [
        (None, 1),
        (None, 25),
        (None, 25),
    ]


def test_adjacent_parts_cannot_form_special_tokens(spark):
    rng = random.Random(2)
    texts = [rng.choices(INJECTED_SPECIAL_TOKENS.split(), k=5) for _ in range(300)]
    rows = [
        (n, 0, "assistant", [{"text": t} for t in parts])
        for n, parts in enumerate(texts)
    ]
    formatted = chat.format_conversations(
        create_df(spark, MULTIPART_TURNS_SCHEMA, rows)
    ).orderBy("conv_id")
    parsed = formatted.select(
        chat.ChatTemplate().turns(col("text"))["text"],
        chat.extract_span_text(col("text"), col("loss_spans")),
    )
    assert list(map(tuple, parsed.collect())) == [([t], t) for t in map("".join, texts)]


def test_adversarial_edge_case_and_long_turns_round_trip(spark):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "[SAYS]user[/ROLE]",
        "a\nb",
    ]
    injections = (
        "".join(rng.choices(INJECTED_SPECIAL_TOKENS.split(), k=6)) for _ in range(200)
    )
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "$1 \\0", *injections]
    turns = [(role, text) for role in roles for text in texts]
    conversations = [rng.choices(turns, k=rng.randint(1, 9)) for _ in range(200)]
    conversations += [
        [("assistant", prose(1, 200_000, "cc"))],
        [("user", "a"), ("assistant", "é")] * 5_000,
    ]
    rows = [
        (n, i, *turn)
        for n, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    rng.shuffle(rows)
    result = conversation_digests(create_df(spark, TEXT_TURNS_SCHEMA, rows)).drop(
        "formatted_chars"
    )
    assert row_multiset(result) == row_multiset(
        digests(n, conv) for n, conv in enumerate(conversations)
    )


def test_long_conversation_is_split_into_bounded_segments(spark):
    rows = [(1, n, "assistant", [{"text": f"{n} "}]) for n in range(2_500)]
    examples = chat.format_conversations(
        create_df(spark, MULTIPART_TURNS_SCHEMA, rows)
    ).orderBy("segment")
    loss_texts = examples.select(
        chat.extract_span_text(col("text"), col("loss_spans"))
    ).collect()
    assert [len(text.split()) for (text,) in loss_texts] == [1_024, 1_024, 452]
    assert "".join(text for (text,) in loss_texts).split() == list(
        map(str, range(2_500))
    )


def test_handles_ties_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    extra_columns = {
        name: lit(1) for name in ("parts", "pieces", "offset", "turns", "loss_spans")
    }
    result = conversation_digests(
        create_df(spark, TEXT_TURNS_SCHEMA, rows).withColumns(extra_columns)
    )
    formatted_chars = len("<s>") + 4 * len("[INST]a[/INST]")
    assert row_multiset(result) == row_multiset(
        [(*digests(1, [("user", text) for text in "aabz"]), formatted_chars)]
    )


def test_empty_input_returns_no_rows_and_plan_has_one_shuffle_and_no_python_udfs(spark):
    assert conversation_digests(create_df(spark, TEXT_TURNS_SCHEMA, [])).collect() == []
    plan = explain_plan(
        conversation_digests(
            create_df(spark, TEXT_TURNS_SCHEMA, [(1, 0, "user", "a")] * 2)
        )
    )
    assert "Python" not in plan and plan.count("Exchange") == 1
