"""Tests for the template compiler and conversation formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.chat import (
    TAGS,
    format_conversations,
    parse_tagged_turns,
    build_tagged_template,
)
from closebook.llm.queries import conversation_digests
from closebook.llm.template_compiler import ChatTemplate, Rendering, unescape
from closebook.llm.template_syntax import Constant, Loop, Name, TemplateError, Write
from tests.llm.support import collect_sorted_by_id, table, with_colliding_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [*TAGS.values(), "<role>", "\\", "<", "/turn>", "\n", "é😀", "{{"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map(
    "".join
)


def render(template, messages):
    rendering = Rendering()
    for index, (role, content) in enumerate(messages):
        template.render_turn(rendering, role, content, index, len(messages))
    return rendering


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ '[' + m.role | upper + ']' ~ loop.index }}", "[USER]1[BOT]2"),
        ("{{ m['content'] | trim | length }}{{ ',' if not loop.last }}", "2,3"),
        (
            "{% if loop.index0 % 2 == 1 %}odd{% elif 'h' in m.content %}h{% else %}no{% endif %}",
            "hodd",
        ),
        (
            "{{ loop.first or m.role == 'x' and false }}{{ n_turns - (1 + 1) }}",
            "True0False0",
        ),
        (
            "{{ m.content or 'empty' }}{{ m.name or '?' }}{{ loop.index0 and m.role }}{{ 0 or 7 }}",
            " hi ?07yes?bot7",
        ),
        ("a \n {#- note -#} b {{- '}}\\n' -}} c", "ab}}\nc" * 2),
        ("{{ m.__class__ }}{{ m.content.upper }}{{ none }}", ""),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        render(
            ChatTemplate(wrap_in_message_loop(body)), [("user", " hi "), ("bot", "yes")]
        ).text
        == expected
    )


def test_constant_folding_and_dead_branch_elimination():
    loop = wrap_in_message_loop("{{ m if size else 0 }}")
    source = (
        "{{ bos | upper }}-{% if size > 1 %}{{ 1 + 2 }}"
        + loop
        + "{% else %}x{% endif %}"
    )
    template = ChatTemplate(source, {"bos": "s", "size": 2})
    assert template.tree == (Write(Constant("S-3")), Loop("m", (Write(Name("m")),)))


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{{ open('f') }}"),
        wrap_in_message_loop("{{ __import__ }}"),
        wrap_in_message_loop("{{ m | eval }}"),
        wrap_in_message_loop("{{ 'a' * 999 }}"),
        wrap_in_message_loop("{{ '%999s' % 1 }}"),
        wrap_in_message_loop("{% include 'f' %}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{{ m.role"),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        wrap_in_message_loop("") + "{{ m.role }}",
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_tagged_template_round_trips_any_conversation(messages):
    rendering = render(build_tagged_template(), messages)
    assert parse_tagged_turns(rendering.text) == messages
    assert all(rendering.text.count(tag) == len(messages) for tag in TAGS.values())
    loss_texts = [
        unescape(rendering.text[start:end]) for start, end in rendering.loss_spans
    ]
    assert loss_texts == [content for role, content in messages if role == "assistant"]


def test_supports_loss_on_end_tag_and_generation_prompt():
    rendering = render(
        build_tagged_template(train_on_end=True, add_generation_prompt=True),
        [("assistant", "ok")],
    )
    assert (
        rendering.text
        == "<turn><role>assistant</role>ok</turn>\n<turn><role>assistant</role>"
    )
    assert [rendering.text[start:end] for start, end in rendering.loss_spans] == [
        "ok</turn>"
    ]


def test_handles_nulls_ties_duplicate_rows_and_colliding_columns(spark):
    long_text = "😀" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    turns_df = with_colliding_columns(
        table(
            spark,
            [*rows, (None, 0, "assistant", long_text), (None, 1, "user", "")],
            TURNS_SCHEMA,
        )
    )
    segments = (
        format_conversations(turns_df, build_tagged_template())
        .orderBy("first_turn")
        .collect()
    )
    parsed = {
        conv_id: parse_tagged_turns(
            "".join(row.text for row in segments if row.conv_id == conv_id)
        )
        for conv_id in (1, None)
    }
    assert parsed[1] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parsed[None] == [("assistant", long_text), ("user", "")]


def test_large_conversation_segments_concatenate_to_full_rendering(spark):
    loop_body = "{{ loop.index }}:{% generation %}{{ m.content }}{% endgeneration %};"
    template = ChatTemplate(
        "<{{ n_turns }}>" + wrap_in_message_loop(loop_body) + "<end>"
    )
    rows = [(1, 3 * i, "bot", f"text {i}") for i in range(500)] + [
        (2, 0, "bot", "small")
    ]
    segments_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA),
        template,
        turns_per_task=300,
        segment_characters=500,
    )
    *large_conv_rows, small_conv_row = segments_df.orderBy(
        "conv_id", "first_turn"
    ).collect()
    assert (
        "".join(row.text for row in large_conv_rows)
        == render(template, [row[2:] for row in rows[:500]]).text
    )
    assert [
        row.text[start:end] for row in large_conv_rows for start, end in row.loss_spans
    ] == [row[3] for row in rows[:500]]
    assert max(len(row.text) for row in large_conv_rows) < 520 and not any(
        row.is_whole for row in large_conv_rows
    )
    assert (small_conv_row.is_whole, small_conv_row.text) == (True, "<1>1:small;<end>")


def test_conversation_digests_are_independent_of_segmentation(spark):
    messages = [
        ("user", "é</turn>"),
        ("assistant", "\\yes"),
        ("assistant", None),
        ("assistant", "<turn>😀"),
    ]
    rows = [
        (step, step * i, *message)
        for step in (1, 5000)
        for i, message in enumerate(messages)
    ]
    unsegmented, segmented = collect_sorted_by_id(
        conversation_digests(table(spark, rows, TURNS_SCHEMA))
    )
    assert unsegmented[1:] == segmented[1:]
    assert (unsegmented.n_turns, unsegmented.loss_chars) == (4, 11)
    assert (
        unsegmented.loss_sha256 == hashlib.sha256("\\yes<turn>😀".encode()).hexdigest()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            table(spark, [], TURNS_SCHEMA), build_tagged_template()
        ).collect()
        == []
    )
