"""End-to-end tests of the five pipeline stages on a synthetic corpus with a case for each."""

import pyarrow as pa
import pytest

import corpus_pipeline
from runrate.llm import queries
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    replace_words,
    generate_text,
    table,
    write_tables,
)

QUESTION = generate_text("question", 20)
OUTPUT_COLUMNS = ("score", "rejected", "removed_lines", "contaminated", "n_words")


def source(source_dir, rows: list[tuple[int | None, str | None, str | None]]) -> str:
    ids, texts, langs = ([row[n] for row in rows] for n in range(3))
    extra_columns = {
        name: [name] * len(rows) for name in (*CONFLICTING_COLUMNS, *OUTPUT_COLUMNS)
    }
    n_chars = pa.array([text and len(text) or 0 for text in texts], pa.int64())
    docs = table(texts, ids, lang=langs, source=[None] * len(rows), **extra_columns)
    benchmark = table([QUESTION]).rename_columns(["item_id", "text"])
    return write_tables(
        source_dir,
        documents=docs.append_column("n_chars", n_chars),
        benchmark=benchmark,
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    clean_rows += [
        (40, generate_text("unlabelled", 50), None),
        (None, generate_text("book", 200_000), "en"),
    ]
    unique_line = generate_text("own", 30)
    dirty_rows = [
        (50, None, "en"),
        (51, "", "en"),
        (52, "Αυτό είναι ένα ελληνικό κείμενο", None),
        (53, clean_rows[0][1], "en"),
        (54, f"{unique_line}\n{clean_rows[2][1]}", "en"),
        (55, replace_words(clean_rows[4][1], 30), "en"),
        (56, f"{generate_text(56, 80)} {QUESTION}", "en"),
        clean_rows[6],
    ]
    rows = corpus_pipeline.run(
        spark, source(tmp_path, clean_rows + dirty_rows)
    ).collect()
    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {54: unique_line}
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row.round_trip and row.n_tokens == len(row.token_ids) > 0
        assert row.n_chars == len(row.text)
        assert all(row[name] == name for name in OUTPUT_COLUMNS)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], [0, 0, 0, 0, 0]),
        ([(None, None, None), (1, "", None), (1, "", None)], [0, 3, 1, 3, 3]),
    ],
)
def test_stages_handle_empty_input_and_empty_documents(spark, tmp_path, rows, kept):
    source_dir = source(tmp_path, rows)
    docs = queries.read(spark, source_dir)
    results = [stage(spark, docs, source_dir) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == kept
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


def test_token_and_line_queries_cover_all_sample_documents(spark, sample_source):
    texts = collect_by_doc_id(queries.read(spark, sample_source), "text")
    counts = collect_by_doc_id(queries.token_counts(spark, sample_source), "n_tokens")
    sampled = collect_by_doc_id(
        queries.sampled_tokens(spark, sample_source), "n_tokens", "round_trip"
    )
    assert len(counts) == len(sampled) == len(texts) and all(
        round_trip for _, round_trip in sampled
    )
    assert sum(counts) < sum(n_tokens for n_tokens, _ in sampled) < 1.5 * sum(counts)

    deduplicated = collect_by_doc_id(
        queries.copied_lines(spark, sample_source), "text", "removed_lines"
    )
    for before, (after, removed_lines) in zip(texts, deduplicated, strict=True):
        assert after == "\n".join(
            x for n, x in enumerate(before.split("\n")) if n not in removed_lines
        )
