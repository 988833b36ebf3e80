"""Format conversations for fine-tuning, with a loss mask, and parse them back for validation."""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.batches import map_rows
from turnout.llm.template_compiler import ChatTemplate, Transcript

TAGGED_TURNS_TEMPLATE = ChatTemplate(
    """{{ opening }}
    {%- for message in messages -%}
        <turn>### {{ message.role | escape }}{{ ":" ~ "\\n" }}
        {%- if message.role == trained_role -%}
            {% generation %}{{ message.text | escape }}{% endgeneration %}
        {%- else -%}
            {{ message.text | escape }}
        {%- endif -%}
        </turn>{{ "\\n" }}
    {%- endfor -%}
    {% if add_generation_prompt %}<turn>### {{ trained_role | escape }}:{{ "\\n" }}{% endif %}""",
    controls=("<turn>", "</turn>", "###", ":\n"),
    settings={
        "opening": "",
        "trained_role": "assistant",
        "add_generation_prompt": False,
    },
)
_TAGGED_TURN_RE = re.compile(r"<turn>### (.*?):\n(.*?)</turn>\n", re.DOTALL)

PARTS_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, is_whole boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TURNS_TEMPLATE,
    part_turns: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a compiled template.

    Each conversation produces one row, or several consecutive parts if its turn numbers span more than
    ``part_turns``. Parts are rendered across tasks, so conversation length is unbounded. The output columns
    are ``conv_id``, ``first_turn`` (1-based), ``n_turns``, ``is_whole``, ``text`` and ``loss_spans``,
    the ``[start, end)`` code point ranges emitted by ``generation`` blocks.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by
    role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("A part holds at least one turn.")

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        write_turn = template.compile()
        for (conv_id, first_turn, total), part in groupby(rows, itemgetter(0, 1, 2)):
            transcript, n_turns = Transcript(), 0
            for *_, index, role, text in part:
                write_turn((role, text, index, index == 1, index == total), transcript)
                n_turns += 1
            yield conv_id, first_turn, n_turns, n_turns == total, "".join(
                transcript.pieces
            ), transcript.spans

    return map_rows(_number_turns(turns, part_turns), render, PARTS_SCHEMA)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse and hash conversations rendered with ``TAGGED_TURNS_TEMPLATE`` to verify a lossless round trip.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256``, over each role and text followed by
    a newline; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and
    ``formatted_chars``. Hashing is sequential, so all parts of a long conversation stream through
    one task. Single-part conversations are processed without a shuffle.
    """
    multipart = (
        parts.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return map_rows(
        parts.filter("is_whole")
        .union(multipart)
        .select("conv_id", "text", "loss_spans"),
        _compute_digests,
        DIGESTS_SCHEMA,
    )


def _number_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Number and sort turns, using row numbers within range buckets of ``turn`` plus per-bucket offsets."""
    turn = F.col("turn").cast("long")
    rows = turns.dropna(subset=["conv_id"]).select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(turn / part_turns), F.lit(2**63 - 1)).alias("band"),
        turn,
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    conv_window = Window.partitionBy("conv_id")
    n_turns = F.sum("count")
    bucket_offsets = (
        rows.groupBy("conv_id", "band")
        .count()
        .select(
            "conv_id",
            "band",
            (n_turns.over(conv_window.orderBy("band")) - F.col("count")).alias(
                "before"
            ),
            n_turns.over(conv_window).alias("total"),
        )
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("conv_id", "band").orderBy("turn", "role", "text")
        )
        - 1
    )
    numbered = rows.join(bucket_offsets, ["conv_id", "band"]).withColumn(
        "place", index_in_bucket
    )
    index = F.col("before") + F.col("place") + 1
    first_turn = (index - F.col("place") % part_turns).alias("first_turn")
    indexed = numbered.select(
        "conv_id", first_turn, "total", index.alias("index"), "role", "text"
    )
    return indexed.sortWithinPartitions("conv_id", "index")


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, spans in parts:
            matches = _TAGGED_TURN_RE.findall(text)
            turns_hash.update(
                ChatTemplate.unescape(
                    "".join(f"{role}\n{content}\n" for role, content in matches)
                ).encode()
            )
            loss_text = "".join(
                ChatTemplate.unescape(text[span["start"] : span["end"]])
                for span in spans
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(matches)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
