"""Tests for prefix-target expansion. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from runrate.llm import chat
from tests.llm.corpora import documents, get_physical_plan, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def masked(example) -> str:
    return example.text[example.loss_start : example.loss_start + example.loss_chars]


def written(*turns: tuple[str, str]) -> str:
    return "".join(f"[ROLE]{role}[/ROLE]{text}</s>" for role, text in turns)


def test_each_reply_is_an_example_with_all_earlier_turns(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    messages += [("assistant", "4"), ("user", "Thanks")]
    turns = spark.createDataFrame(
        [(7, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )

    examples = sorted(chat.build_prefix_examples(turns).collect())
    assert [example.text for example in examples] == [
        written(*messages[:3]),
        written(*messages[:5]),
    ]
    assert list(map(masked, examples)) == ["Hello", "4"]

    all_examples_df = chat.build_prefix_examples(
        turns, train_end_marker=True, keep_unanswered=True
    )
    assert list(map(masked, sorted(all_examples_df.collect()))) == [
        "Hello</s>",
        "4</s>",
        "",
    ]
    assert "Python" not in get_physical_plan(chat.audit_examples(all_examples_df))


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("<|start|>", "<|message|>", "<|end|>", ())],
)
def test_control_strings_are_escaped_and_round_trip(spark, template):
    end = template.end
    parts = [
        template.start,
        end,
        end[0],
        end[1:],
        "\\",
        "\\\\",
        "[INST]",
        "a < b",
        "$1",
        "",
    ]
    texts = ["".join(combination) for combination in product(parts, repeat=3)]
    escaped = template.escape(col("text"))
    rows = (
        documents(spark, texts)
        .select("text", escaped, template.unescape(escaped))
        .collect()
    )
    for text, escaped_text, unescaped_text in rows:
        assert unescaped_text == text
        assert not any(
            marker in escaped_text
            for marker in (template.start, end, *template.reserved)
        )
    assert ("a < b\\$1",) * 3 in map(tuple, rows)


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(start="<<SYS>>")


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, "no role"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", "no id"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "turns", "total", "n_turns"
    )
    examples = {
        (e.conv_id, e.n_turns): e for e in chat.build_prefix_examples(turns).collect()
    }
    assert {key: masked(e) for key, e in examples.items()} == {
        (1, 5): "",
        (1, 6): "last",
        (None, 1): "no id",
    }
    user_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    assert examples[1, 5].text == written(
        *user_turns, ("", "no role"), ("assistant", "")
    )


def test_long_conversations_and_texts_round_trip_without_truncation(spark):
    messages = [
        ("assistant" if n % 2 else "user", f"turn {n} </s>") for n in range(101)
    ]
    messages[99] = ("assistant", "long [ROLE] " * 50_000)
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    (audit,) = chat.audit_examples(
        chat.build_prefix_examples(turns, keep_unanswered=True)
    ).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    assert (audit.n_turns, audit.n_examples, audit.loss_chars) == (
        101,
        51,
        len(loss_text),
    )
    assert audit.turns_sha256 == sha256(transcript.encode()).hexdigest()
    assert audit.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_empty_input_produces_no_examples(spark):
    assert chat.audit_examples(
        chat.build_prefix_examples(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
