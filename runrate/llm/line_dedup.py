"""Line-level deduplication by aligning overlapping documents.

Two documents overlap if they share a line. A block is removed when patience diff aligns it with any
earlier overlapping document. Two passes give the same result as aligning all such pairs:

1. For each of its lines, a text is aligned with the earliest document containing that line and the
   earliest containing it exactly once. That is at most two pairs per line, however common it is.
2. Unmatched lines that could still match are checked against all earlier documents containing them.
   Those documents are hash-partitioned into tiles, so that common lines do not cause skew.

Only line hashes are shuffled until deletions are applied.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    equal_null,
    explode,
    first,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from runrate.llm.columns import (
    content_key,
    let,
    empty_if_null,
    document_sort_key,
    stored,
    with_lookup,
    remove_positions,
)
from runrate.llm.skeletons import (
    BLANK,
    InvertedLineIndex,
    copied,
    links,
    build_skeleton,
    find_matchable_positions,
)


def _hash_document_lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Return one row per distinct text, with its earliest ``doc`` and its line hashes."""
    key = content_key(empty_if_null(text))
    lines = transform(
        split(empty_if_null(text), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    split_docs = docs.select(
        col(doc_id).alias("id"), key.alias("key"), lines.alias("lines")
    )
    hashes = transform("lines", lambda x: when(x == "", BLANK).otherwise(xxhash64(x)))
    hashed_docs = split_docs.select("id", "key", hashes.alias("hashes"))
    return hashed_docs.groupBy("key").agg(
        document_sort_key(F.min("id"), col("key")).alias("doc"),
        first("hashes").alias("hashes"),
        (count("*") > 1).alias("has_copies"),
    )


def _map_row_arrays(func: Callable, return_ddl: str, *array_cols: str) -> Column:
    """Apply ``func`` to each row's integer arrays, passed as lists. Nulls become empty lists."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        rows = zip(*batch.flatten(), strict=True)
        row_args = (
            [x.values.to_numpy().tolist() if x.is_valid else [] for x in row]
            for row in rows
        )
        return pa.array([func(*args) for args in row_args], arrow_type)

    return map_batch(struct(*array_cols))


def _distinct_lines(ordered: Column) -> Column:
    """Return each distinct non-blank ``line`` of a sorted array; ``once`` marks unrepeated lines."""

    def build_entry(line: Column, i: Column) -> Column:
        is_first, is_last = (
            ~equal_null(line, get(ordered, i + offset)) for offset in (-1, 1)
        )
        entry = struct(line.alias("line"), is_last.alias("once"))
        return when(is_first & (line != BLANK), entry)

    return array_compact(transform(ordered, build_entry))


def _find_overlaps(hashed_docs: DataFrame) -> DataFrame:
    """Find each text's ``shared`` lines and the subset seen in earlier texts (``inherited``).

    ``partners`` holds the keys of the earlier texts to align with in the first pass.
    """
    doc_lines = hashed_docs.select(
        "doc", inline(let(sort_array("hashes"), _distinct_lines))
    )
    shared_lines = (
        doc_lines.groupBy("line")
        .agg(
            count("*").alias("holders"),
            F.min("doc").alias("first"),
            F.min(when(col("once"), col("doc"))).alias("first_once"),
        )
        .where("holders > 1")
    )
    partner_keys = (
        collect_set(when(col(col_name) < col("doc"), col(col_name)["key"]))
        for col_name in ("first", "first_once")
    )
    inherited_line = when(col("first") < col("doc"), col("line"))
    return (
        doc_lines.join(stored(shared_lines), "line")
        .groupBy(col("doc.key").alias("key"))
        .agg(
            collect_list("line").alias("shared"),
            collect_list(inherited_line).alias("inherited"),
            array_union(*partner_keys).alias("partners"),
        )
    )


def _find_partner_deletions(hashed_docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Align each text with its ``partners`` and collect the matched positions as ``removed``."""
    earlier_docs = hashed_docs.select(
        col("key").alias("partner"), col("hashes").alias("earlier")
    )
    positions = _map_row_arrays(copied, "array<int>", "earlier", "hashes")
    return (
        overlaps.select("key", explode("partners").alias("partner"))
        .join(earlier_docs, "partner")
        .join(hashed_docs.select("key", "hashes"), "key")
        .select("key", explode(positions).alias("place"))
        .groupBy("key")
        .agg(collect_set("place").alias("removed"))
    )


def _build_residuals(hashed_docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each overlapping text's first-pass deletions (``removed``) and its skeleton.

    The skeleton consists of ``lines`` and their original positions, ``places``. Its ``unmatched``
    entries could still align with another earlier text that contains a ``wanted`` line.
    """

    def build_residual(
        hashes: list, shared: list, inherited: list, removed: list
    ) -> tuple:
        positions, lines = build_skeleton(hashes, {BLANK, *shared})
        removed_set = set(removed)
        unmatched = [
            i
            for i in find_matchable_positions(lines, {BLANK, *inherited})
            if positions[i] not in removed_set
        ]
        return lines, positions, unmatched, sorted(links(lines, unmatched))

    schema = (
        "lines array<long>, places array<int>, unmatched array<int>, wanted array<long>"
    )
    residual = _map_row_arrays(
        build_residual, schema, "hashes", "shared", "inherited", "removed"
    )
    return (
        hashed_docs.join(overlaps, "key")
        .join(_find_partner_deletions(hashed_docs, overlaps), "key", "left")
        .select("key", "doc", "removed", residual.alias("rest"))
        .select("key", "doc", "removed", "rest.*")
    )


def _tile_candidate_texts(residuals: DataFrame, tile_lines: int) -> DataFrame:
    """Assign a ``tile`` to the earliest text of each skeleton that contains a ``wanted`` line.

    ``offered`` lists the ``wanted`` lines that the candidate contains.
    """
    lookup_lines = stored(residuals.select(explode("wanted").alias("line")).distinct())
    candidate_lines = (
        residuals.groupBy("lines")
        .agg(F.min("doc")["key"].alias("key"))
        .select("key", explode(array_distinct("lines")).alias("line"))
        .join(lookup_lines, "line")
        .groupBy("key")
        .agg(collect_list("line").alias("offered"))
    )
    candidates = stored(
        residuals.select("key", "doc", "lines").join(candidate_lines, "key")
    )
    n_lines = candidates.agg(F.sum(F.size("lines"))).first()[0] or 0
    return candidates.withColumn(
        "tile", pmod(xxhash64("key"), lit(n_lines // tile_lines + 1))
    )


def _find_residual_deletions(residuals: DataFrame, tile_lines: int) -> DataFrame:
    """Return the position (``place``) of each unmatched line that aligns with any earlier text."""

    def match_tile(rows: pa.Table) -> pa.Table:
        line_index = InvertedLineIndex()
        keys = []
        positions = []
        # A text that is both a probe and a candidate is matched before it is indexed.
        for row in sorted(
            rows.to_pylist(), key=lambda x: (*x["doc"].values(), not x["unmatched"])
        ):
            if row["unmatched"]:
                matches = line_index.match(row["lines"], row["unmatched"])
                keys += [row["doc"]["key"]] * len(matches)
                positions += [row["places"][i] for i in matches]
            else:
                line_index.add(row["lines"])
        return pa.table(
            {
                "key": pa.array(keys, pa.binary()),
                "place": pa.array(positions, pa.int32()),
            }
        )

    candidates = _tile_candidate_texts(residuals, tile_lines)
    candidate_lines = candidates.select("tile", "doc", explode("offered").alias("line"))
    size = F.size("lines").alias("size")
    probes = stored(
        residuals.select("key", "doc", size, explode("wanted").alias("line"))
        .join(
            stored(
                candidate_lines.groupBy("line", "tile").agg(F.min("doc").alias("first"))
            ),
            "line",
        )
        .where(col("first") < col("doc"))
        .select("key", "size", "tile")
        .distinct()
    )
    # Salt each tile's probes into tile-sized groups and replicate its candidates to every group.
    salt_counts = stored(
        probes.groupBy("tile").agg(ceil(F.sum("size") / tile_lines).alias("n_parts"))
    )
    salt = pmod(xxhash64("tile", "key"), col("n_parts")).alias("part")
    all_salts = explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
    replicated = candidates.join(salt_counts, "tile").select(
        "tile", all_salts, "doc", "lines"
    )
    # This stage is CPU-heavy, so set the partition count to stop AQE from coalescing by size.
    n_partitions = int(residuals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        probes.join(salt_counts, "tile")
        .join(residuals.where(F.size("unmatched") > 0), "key")
        .select("tile", salt, "doc", "lines", "places", "unmatched")
        .unionByName(replicated, allowMissingColumns=True)
        .repartition(n_partitions, "tile", "part")
        .groupBy("tile", "part")
        .applyInArrow(match_tile, "key binary, place int")
    )


def remove_copied_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    tile_lines: int = 50_000,
) -> DataFrame:
    """Remove blocks of lines that align with any earlier document, and add ``removed_lines``.

    An aligned block is removed regardless of its length or frequency, unless it is entirely blank.
    Lines are trimmed before comparison, blank lines do not count as overlap, and alignment always
    uses the original texts. ``removed_lines`` holds zero-based line numbers.

    Documents are ordered by id, nulls last, with ties broken by a digest of the text. A later exact
    duplicate has every line removed, but rows with the same id and text count as one document and
    get the same result. Null and empty texts are unchanged, long texts are not truncated, and no
    rows are dropped. ``tile_lines`` sets the size of each work unit and does not affect the result.
    """
    hashed_docs = stored(_hash_document_lines(docs, text, doc_id))
    overlaps = stored(_find_overlaps(hashed_docs))
    residuals = stored(_build_residuals(hashed_docs, overlaps))
    partner_deletions = residuals.select("key", explode("removed").alias("place"))
    deletions = partner_deletions.unionByName(
        _find_residual_deletions(residuals, tile_lines)
    ).groupBy("key")
    dedup_results = (
        hashed_docs.select(
            "key", "doc.id", "has_copies", F.size("hashes").alias("n_lines")
        )
        .join(
            deletions.agg(sort_array(collect_set("place")).alias("places")),
            "key",
            "left",
        )
        .where(col("has_copies") | col("places").isNotNull())
    )

    def build_outputs(result: Column) -> dict[str, Column]:
        is_duplicate = result["has_copies"] & ~equal_null(result["id"], col(doc_id))
        all_positions = sequence(lit(0), result["n_lines"] - 1)
        positions = when(is_duplicate & (col(text) != ""), all_positions).otherwise(
            result["places"]
        )
        deduped_text = array_join(remove_positions(split(text, "\n"), positions), "\n")
        return {
            text: when(positions.isNull(), col(text)).otherwise(deduped_text),
            "removed_lines": coalesce(positions, array()),
        }

    return with_lookup(
        docs, content_key(empty_if_null(text)), dedup_results, build_outputs
    )
