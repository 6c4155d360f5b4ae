"""Format conversations as training text with a loss mask."""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from tillstar.llm.batches import slice_batches
from tillstar.llm.frames import null_to_empty, materialise
from tillstar.llm.templates import ChatTemplate, ControlStringEscaper, compile_template
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import prepare_ordered

TURNS_PER_PART = 1000
# The sort key is sampled to partition long conversations, so it must stay small regardless of text length.
_TURN_SORT_KEYS = {
    "unnumbered": "int(turn IS NULL)",
    "number": "turn",
    "tie_break": "struct(left(role, 32) AS role, left(text, 64) AS opening, xxhash64(role, text) AS rest)",
}

# A format that round-trips losslessly. Only assistant messages contribute to the loss.
TAGGED_TEMPLATE = compile_template(
    "{% for message in messages %}"
    "{{ open_turn }}{{ message.role | escape }}{{ open_text }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.content | escape }}{% endgeneration %}"
    "{% else %}{{ message.content | escape }}{% endif %}"
    "{{ close_turn }}\n"
    "{% endfor %}",
    control_strings=("<turn>", "<text>", "</turn>"),
    open_turn="<turn>",
    open_text="<text>",
    close_turn="</turn>",
)
_TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``: the end-exclusive code point offsets of
    the template's generation blocks in that text. Each conversation produces one row, unless it has more than
    ``turns_per_part`` turns. It is then split into parts, numbered from 0, that concatenate to the full text.

    Every row is a turn, including duplicates. Turns are sorted by number, nulls last, with ties broken by role, text
    prefix and then a hash. A null role or text is treated as empty, texts may have any length, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    df = df.withColumns({name: expr(sql) for name, sql in _TURN_SORT_KEYS.items()})
    turn_counts = df.groupBy("conv_id").agg(count("*").alias("length"))
    long_conversations = materialise(turn_counts.where(col("length") > turns_per_part))
    df = skew_aware_join(
        df, long_conversations, ["conv_id"], spread_by="turn", match_nulls=True
    )

    short_conversations = (
        df.where(isnull("length"))
        .groupBy("conv_id")
        .agg(_collect_sorted_messages(*_TURN_SORT_KEYS))
    )
    parts = short_conversations.withColumns(
        {"part": lit(0), "length": size("messages"), "n_parts": lit(1)}
    )
    if n_turns_to_split := long_conversations.agg(F.sum("length")).first()[0]:
        parts = parts.unionByName(
            _split_long_conversations(
                df.where(isnotnull("length")), n_turns_to_split, turns_per_part
            )
        )

    def render(
        messages: pa.Array, part_numbers: pa.Array, conversation_lengths: pa.Array
    ) -> pa.Array:
        part_messages = (
            [(turn["role"], turn["text"]) for turn in part.as_py()] for part in messages
        )
        turn_offsets = (
            part_number * turns_per_part for part_number in part_numbers.to_pylist()
        )
        return pa.array(
            map(
                template.render,
                part_messages,
                turn_offsets,
                conversation_lengths.to_pylist(),
            ),
            _RENDERED_TYPE,
        )

    render_udf = arrow_udf(
        render, "text string, loss_spans array<struct<start: int, end: int>>"
    )
    parts = parts.withColumn("rendered", render_udf("messages", "part", "length"))
    return parts.select("conv_id", "part", "n_parts", "rendered.*")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations rendered with ``TAGGED_TEMPLATE`` and hash their content to verify that nothing was lost.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``. Hashing is
    order-dependent, so the parts of a long conversation are streamed sequentially through a single task.
    """
    multi_part = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, {_DIGEST_SCHEMA}"
    single_part = formatted.where("n_parts = 1")
    return single_part.mapInArrow(_digest_batches, schema).union(
        multi_part.mapInArrow(_digest_batches, schema)
    )


def _collect_sorted_messages(*sort_keys: str) -> Column:
    message = struct("role", "text").alias("message")
    return sort_array(collect_list(struct(*sort_keys, message)))["message"].alias(
        "messages"
    )


def _split_long_conversations(
    turns: DataFrame, row_count: int, turns_per_part: int
) -> DataFrame:
    """Number the turns of long conversations across partitions and group them into parts."""
    ordered = prepare_ordered(turns, ["conv_id", *_TURN_SORT_KEYS], row_count)
    numbered = ordered.row_number("place", within=["conv_id"]).rows
    part = floor((col("place") - 1) / turns_per_part).cast("int")
    parts = numbered.groupBy("conv_id", "length", part.alias("part")).agg(
        _collect_sorted_messages("place")
    )
    return parts.withColumn("n_parts", ceil(col("length") / turns_per_part).cast("int"))


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        (conv_id, text.as_py(), spans.as_py())
        for batch in slice_batches(batches, "text")
        for conv_id, text, spans in zip(
            batch["conv_id"], batch["text"], batch["loss_spans"]
        )
    )
    digests = (
        (conv_id, *_digest_conversation(conv_parts))
        for conv_id, conv_parts in itertools.groupby(parts, itemgetter(0))
    )
    column_names = [
        "conv_id",
        *(column.split()[0] for column in _DIGEST_SCHEMA.split(",")),
    ]
    while rows := list(itertools.islice(digests, 1000)):
        yield pa.record_batch([pa.array(column) for column in zip(*rows)], column_names)


def _digest_conversation(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, spans in parts:
        for role, content in _TAGGED_TURN_PATTERN.findall(text):
            turns_hash.update(
                f"{ControlStringEscaper.unescape(role)}\n{ControlStringEscaper.unescape(content)}\n".encode()
            )
            n_turns += 1
        loss_text = "".join(
            ControlStringEscaper.unescape(text[span["start"] : span["end"]])
            for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
