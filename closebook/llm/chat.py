"""Format conversations for fine-tuning as rendered text with loss spans."""

import re
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.batches import over_rows
from closebook.llm.columns import to_utf8_bytes
from closebook.llm.template_compiler import ChatTemplate, Rendering, unescape

TURNS_PER_TASK = 1024
SEGMENT_CHARACTERS = 1 << 22

TAGS = {"turn_start": "<turn>", "role_end": "</role>", "turn_end": "</turn>"}
TAGGED_TEMPLATE_SOURCE = """\
{%- for message in messages -%}
    {{ turn_start }}<role>{{ message.role | escape }}{{ role_end }}
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.content | escape }}{{ turn_end if train_on_end }}{% endgeneration %}
        {{- turn_end if not train_on_end }}
    {%- else -%}
        {{ message.content | escape }}{{ turn_end }}
    {%- endif -%}
    {{ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start }}<role>{{ trained_role | escape }}{{ role_end }}{% endif -%}
"""

_SEGMENT_SCHEMA = "first_turn long, is_whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
_TAGGED_TURN_PATTERN = re.compile(
    "{turn_start}<role>(.*?){role_end}(.*?){turn_end}\n".format(**TAGS), re.DOTALL
)


def build_tagged_template(
    trained_role: str = "assistant",
    train_on_end: bool = False,
    add_generation_prompt: bool = False,
) -> ChatTemplate:
    """Build a template that wraps each turn in tags. Its output round-trips through ``parse_tagged_turns``.

    The loss covers the content of ``trained_role`` turns, plus their closing tag if ``train_on_end``.
    ``add_generation_prompt`` appends an open turn for that role to each conversation.
    """
    options = dict(
        trained_role=trained_role,
        train_on_end=train_on_end,
        add_generation_prompt=add_generation_prompt,
    )
    return ChatTemplate(
        TAGGED_TEMPLATE_SOURCE, TAGS | options, control_strings=list(TAGS.values())
    )


def parse_tagged_turns(text: str) -> list[tuple[str, str]]:
    """Return (role, text) for each complete turn in text rendered with ``build_tagged_template``."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TAGGED_TURN_PATTERN.findall(text)
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    turns_per_task: int = TURNS_PER_TASK,
    segment_characters: int = SEGMENT_CHARACTERS,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as rows of (conv_id, first_turn, is_whole, text, loss_spans).

    A conversation usually produces one row, with ``is_whole`` true. Longer ones are split into segments
    that concatenate to the full text in ``first_turn`` order: each range of ``turns_per_task`` turn numbers
    is rendered separately, and a segment ends once it reaches ``segment_characters``. This handles any
    skew in conversation size. ``loss_spans`` are (start, end) character offsets into the row's text.

    Rows are ordered by turn (nulls last), then by role and text; duplicate rows are all rendered. A null
    role or text is treated as empty. Rows with a null id form one conversation. Empty input gives empty
    output, and other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_task).alias("part"),
        "turn",
        to_utf8_bytes("role").cast("string").alias("role"),
        to_utf8_bytes("text").cast("string").alias("text"),
    )
    conv_window = Window.partitionBy("conv_id")
    # Prefix each part with a header row holding its offset in the conversation, to avoid joining the text rows.
    headers = rows.groupBy("conv_id", "part").count()
    headers = headers.select(
        "conv_id",
        "part",
        (
            F.sum("count").over(conv_window.orderBy(F.asc_nulls_last("part")))
            - F.col("count")
        ).alias("first_turn"),
        F.sum("count").over(conv_window).alias("n_turns"),
    )
    sorted_rows = (
        headers.unionByName(rows, allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", F.isnull("n_turns"), "turn", "role", "text"
        )
        .select("conv_id", "part", "first_turn", "n_turns", "role", "text")
    )

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), part in groupby(rows, lambda row: row[:2]):
            first_turn, n_turns = next(part)[2:4]
            segment = Rendering()
            for index, (*_, role, text) in enumerate(part, first_turn):
                if segment.length >= segment_characters:
                    yield conv_id, first_turn, False, segment.text, segment.loss_spans
                    first_turn, segment = index, Rendering()
                template.render_turn(segment, role, text, index, n_turns)
            yield conv_id, first_turn, (first_turn, index + 1) == (
                0,
                n_turns,
            ), segment.text, segment.loss_spans

    return over_rows(
        render,
        sorted_rows,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_SEGMENT_SCHEMA}",
    )
