"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate training example: all earlier turns are its context, and the
loss covers only that reply.

Each example is one row, and the last one contains the whole conversation, so aggregating a
conversation takes no more memory than writing it. The expansion, however, is quadratic in the
number of turns, so long conversations are split into batches and distributed across tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    length,
    lit,
    max_by,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from runrate.llm.columns import empty_if_null
from runrate.operators.frames import pushdown_barrier

TURNS_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``start``, role, ``body``, text, ``end``.

    These markers and the ``reserved`` strings are control strings. Inside a role or text, they are
    escaped with a backslash after the first character, in addition to any already there. Escaping
    is lossless, leaves ordinary text unchanged, and prevents content from being parsed as a marker.
    """

    start: str = "[ROLE]"
    body: str = "[/ROLE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        for control in self._controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"The control string {control!r} needs two characters or more, no backslash, "
                    "and nothing after its first character with which a control string begins"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.end, *self.reserved)

    def _inside_controls(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )

    def _replace_inside(self, text: Column, pattern: str, replacement: str) -> Column:
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self._controls})
        )
        regex = f"([{first_chars}])(?:{self._inside_controls(pattern)})"
        return regexp_replace(text, regex, f"$1{replacement}")

    def escape(self, text: Column) -> Column:
        """Text in which no control string occurs."""
        return self._replace_inside(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return self._replace_inside(text, r"\\", "")

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return concat(lit(self.start), self.escape(role), lit(self.body))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(rendered: Column) -> Column:
            role = substr(
                substring_index(rendered, self.body, 1), lit(len(self.start) + 1)
            )
            text = substring_index(rendered, self.body, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation with its sorted, rendered ``turns`` and their ``total``."""
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )

    def render_turn(turn: Column) -> Column:
        header = template.header(turn["role"])
        text = template.escape(turn["text"])
        return struct(
            concat(header, text, lit(template.end)).alias("written"),
            length(header).alias("header_chars"),
            turn["role"].alias("role"),
        )

    ordered = sort_array(collect_list(turn_struct))
    return turns.groupBy("conv_id").agg(
        transform(ordered, render_turn).alias("turns"),
        count("*").cast("int").alias("total"),
    )


def _batch_conversations(conversations: DataFrame) -> DataFrame:
    """Return one conversation prefix per batch of turns, with the batch offset in ``covered``."""
    prefix = F.slice("turns", 1, col("covered") + TURNS_PER_TASK)
    batch_offset = explode(sequence(lit(0), col("total") - 1, lit(TURNS_PER_TASK)))
    first_batch = conversations.withColumn("covered", lit(0)).withColumn(
        "turns", prefix
    )
    remaining = conversations.withColumn("covered", batch_offset).filter("covered > 0")
    # A batch is much smaller than its examples, so partitions must not be coalesced by size.
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shuffled = remaining.withColumn("turns", prefix).repartition(
        n_partitions, "conv_id", "covered"
    )
    return first_batch.unionByName(shuffled)


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per assistant turn from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Returns ``conv_id``, the example's ``n_turns`` and ``text``, and its loss mask: ``loss_chars``
    code points from the zero-based ``loss_start``. The mask covers the reply, plus its end marker
    if ``train_end_marker`` is set. With ``keep_unanswered``, a conversation that does not end in a
    reply produces an extra example with an empty mask, so that no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, other columns are ignored, and empty input produces no
    examples.
    """
    prefix_length = explode(sequence(col("covered") + 1, size("turns")))
    prefixes = _batch_conversations(_render_conversations(turns, template)).withColumn(
        "n_turns", prefix_length
    )
    last_turn = element_at("turns", col("n_turns"))
    is_reply = last_turn["role"] == trained_role
    should_emit = (
        is_reply | (col("n_turns") == col("total")) if keep_unanswered else is_reply
    )
    examples = prefixes.filter(should_emit).select(
        "conv_id",
        "n_turns",
        pushdown_barrier(
            text=array_join(F.slice(col("turns.written"), 1, col("n_turns")), ""),
            reply_chars=when(
                is_reply, length(last_turn["written"]) - last_turn["header_chars"]
            ),
        ),
    )
    excluded_chars = 0 if train_end_marker else len(template.end)
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (length("text") - zeroifnull("reply_chars")).alias("loss_start"),
        zeroifnull(col("reply_chars") - excluded_chars).alias("loss_chars"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and checksums to validate examples against their source.

    ``n_turns`` and ``turns_sha256`` (of role, newline, text and newline per turn) come from parsing
    the longest example. ``loss_chars`` and ``loss_sha256`` describe the unescaped text covered by
    all loss masks, in order. ``formatted_chars`` is the total length of all ``n_examples``.
    """
    loss_text = substring("text", col("loss_start") + 1, col("loss_chars"))
    reply = struct("n_turns", template.unescape(loss_text).alias("text"))
    conversations = examples.groupBy("conv_id").agg(
        max_by("text", "n_turns").alias("longest"),
        array_join(sort_array(collect_list(reply))["text"], "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return conversations.withColumn("turns", template.parse(col("longest"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
