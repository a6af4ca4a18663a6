"""Queries that run each operator on a source directory's ``documents`` with production settings.

Each query is called as ``query(spark, source)`` and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    equal_null,
    length,
    octet_length,
    sha2,
    sort_array,
)

from runrate.llm import (
    decontamination,
    jaccard,
    language,
    line_dedup,
    repeats,
    segmentation,
)
from runrate.llm.columns import empty_if_null
from runrate.llm.lattice import load_vocabulary
from runrate.llm.token_counts import count_tokens

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'item' AS side, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT 'document', doc_id, text FROM documents
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT side, id, words, least(len(words), 10) AS width FROM split WHERE side = 'item'
    UNION ALL
    SELECT side, id, words, width
    FROM split, (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item')
    WHERE side = 'document'
), phrases AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[n : n + width - 1], ' ')
            FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM sized
    WHERE width > 0
), hits AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE d.side = 'document' AND i.side = 'item'
), summed AS (
    SELECT doc_id AS id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    summed.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN summed USING (id)
WHERE side = 'document'
"""


def read(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def _size(array_col: str) -> Column:
    return array_size(array_col).cast("long")


def token_counts(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    counts = count_tokens(read(spark, source), load_vocabulary(model_file))
    return counts.select("doc_id", "n_tokens")


def copied_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove blocks of lines that are duplicated from an earlier document."""
    return line_dedup.remove_copied_lines(read(spark, source)).select(
        "doc_id",
        "text",
        _size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, source).withColumn("held_out", held_out)
    predictions = language.identify_language(
        docs, language.train(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the rest."""
    n_bytes = octet_length(empty_if_null("text")).cast("long")
    return repeats.remove_repeats(read(spark, source)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sampled_tokens(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    vocabulary = load_vocabulary(model_file)
    decoded = segmentation.decode("token_ids", vocabulary)
    return segmentation.encode(read(spark, source), vocabulary).select(
        "doc_id",
        "token_ids",
        _size("token_ids").alias("n_tokens"),
        equal_null(decoded, "text").alias("round_trip"),
    )


def contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with a benchmark item."""
    benchmark = read(spark, source, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(read(spark, source), benchmark).select(
        "doc_id",
        "n_words",
        _size("hit_words").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    clusters = jaccard.cluster_near_duplicates(read(spark, source))
    return clusters.select("doc_id", "class_id", "n_links", "n_linked_texts")
