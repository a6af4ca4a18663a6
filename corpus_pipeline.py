"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output, and
texts are never truncated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, equal_null, lit, size, struct, when

from runrate.llm import decontamination, jaccard, language, line_dedup, segmentation
from runrate.llm.columns import stored
from runrate.llm.lattice import load_vocabulary
from runrate.llm.queries import read


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the other columns in ``row`` to avoid name collisions."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    return wrapped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training, but if no row is labelled, all rows are dropped. Duplicate rows get the same result.
    """
    classified_df = language.identify_language(
        _wrap_documents(docs), language.train(docs)
    )
    return _unwrap_documents(classified_df.filter(~col("rejected")))


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and update ``n_chars``.

    Documents left blank by the removal are dropped. Those that were already null or empty are
    kept, as are all duplicate rows of the document in which a text first appears.
    """
    has_removed_lines = size("removed_lines") > 0
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(has_removed_lines, length).otherwise(col("row.n_chars"))
    return _unwrap_documents(
        line_dedup.remove_copied_lines(_wrap_documents(docs))
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .withColumn("row", col("row").withField("n_chars", n_chars))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Repeated rows count as duplicates, and null and empty texts are duplicates of each other.
    Null ids sort last.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts never match."""
    flagged_df = decontamination.find_contamination(
        _wrap_documents(docs), read(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(decontamination.drop_contaminated_documents(flagged_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled ``token_ids``, the token count ``n_tokens``, and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. Null text produces null ids and
    empty text produces an empty array. Duplicate rows get identical ids.
    """
    vocabulary = load_vocabulary()
    decoded = segmentation.decode("token_ids", vocabulary)
    return segmentation.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": array_size("token_ids").cast("long"),
            "round_trip": equal_null(decoded, "text"),
        }
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_copied_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
