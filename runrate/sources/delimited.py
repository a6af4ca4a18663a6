"""Read and write the billing system's semicolon-delimited files.

Files are read in blocks so that multiple tasks can process a large file in parallel. Each task gets
the line and quote counts of preceding blocks from a summary with one row per block.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    repeat,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)

from runrate.functions.fields import (
    count_quotes,
    unquote_field,
    is_well_quoted,
    split_fields,
)
from runrate.functions.money import MONEY
from runrate.functions.parsing import parse_amount
from runrate.functions.text import strip_byte_order_mark, strip_trailing_commas
from runrate.rules import NULL_TEXT
from runrate.sources.schemas import EXTRACT_SCHEMAS, SchemaError, require_columns
from runrate.sources.scratch import COMPRESSION_OPTIONS, materialize

# CSV dialect of the extracts: whitespace is preserved, and embedded quotes are doubled.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_BLOCK_KEYS = ["file", "block"]


def _with_line_positions(
    text_df: DataFrame, file_field: str, *extra_cols: Column
) -> DataFrame:
    """Materialize lines with their file, block and a ``position`` increasing within the block."""
    return materialize(
        text_df.select(
            col(f"_metadata.{file_field}").alias("file", metadata={}),
            col("_metadata.file_block_start").alias("block", metadata={}),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
            *extra_cols,
        ),
        **COMPRESSION_OPTIONS,
    )


def _sum_preceding_blocks(block_total: Column) -> Column:
    return (
        F.sum(block_total).over(Window.partitionBy("file").orderBy("block"))
        - block_total
    )


def _value_or_raise(is_valid: Column, value: Column, reason: str) -> Column:
    message = format_string(f"{reason} in %s: %.200s", "file", "line_text")
    return when(is_valid, value).otherwise(raise_error(message))


def _strip_carriage_return(col_name: str) -> Column:
    return rtrim(col_name, lit("\r"))


def _read_lines_with_quote_parity(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote parity (``flip``) and an ``is_header`` flag.

    ``flip`` is 1 for an odd number of quotes, which opens or closes a multiline value.
    ``in_block``, ``before_block`` and ``in_file`` sum it over the current block, the preceding
    blocks and the whole file, respectively.
    """
    quote_parity = (count_quotes(col("value")) % 2).alias("flip")
    lines_df = _with_line_positions(
        spark.read.text(path, lineSep="\n"), "file_path", quote_parity
    )
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.min("position").alias("first"),
        F.sum("flip").alias("in_block"),
        _sum_preceding_blocks(F.sum("flip")).alias("before_block"),
        F.sum(F.sum("flip")).over(Window.partitionBy("file")).alias("in_file"),
    )
    is_header = (col("block") == 0) & (col("position") == col("first"))
    return lines_df.join(materialize(blocks_df), _BLOCK_KEYS).withColumn(
        "is_header", is_header
    )


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Merge lines into multiline records; a file's nth one spans quote toggles 2n - 1 to 2n.

    Lines are validated before aggregation, so an unmatched quote cannot merge a file into one row.
    """
    toggle_count = col("flips")
    line = col("line_text")
    open_quote, close_quote = (
        repeat(lit('"'), n % 2) for n in (toggle_count - col("flip"), toggle_count)
    )
    is_valid = is_well_quoted(
        concat(open_quote, _strip_carriage_return("line_text"), close_quote)
    )
    validated_line = _value_or_raise(is_valid, line, "broken quoting")
    sorted_lines = sort_array(
        collect_list(struct("block", "position", validated_line.alias("text")))
    )
    return (
        fragments_df.groupBy("file", toggle_count + toggle_count % 2)
        .agg(array_join(sorted_lines["text"], "\n").alias("line_text"))
        .select("file", "line_text")
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return the ``line_text`` of each record. Only blocks with multiline values are shuffled."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("position")
    prior_toggles = col("before_block")
    without_toggles_df = lines_df.filter("in_block = 0").withColumn(
        "flips", prior_toggles
    )
    with_toggles_df = lines_df.filter("in_block > 0").withColumn(
        "flips", prior_toggles + F.sum("flip").over(block_window)
    )
    toggle_count = col("flips")
    # Validate before splitting so that both branches need the same columns and reuse one shuffle.
    validated_count = _value_or_raise(
        toggle_count + toggle_count % 2 <= col("in_file"),
        toggle_count,
        "broken quoting",
    )
    validated_df = without_toggles_df.unionByName(with_toggles_df).withColumn(
        "flips", validated_count
    )
    is_single_line = (col("flip") == 0) & (toggle_count % 2 == 0)
    single_line_df = validated_df.filter(is_single_line).select("file", "line_text")
    return single_line_df.unionByName(
        _merge_multiline_records(validated_df.filter(~is_single_line))
    )


def _parse_column_names(path: str, headers_df: DataFrame) -> list[str]:
    """Parse the header all files must share, stripping any byte order mark and trailing commas."""
    header = strip_trailing_commas(
        strip_byte_order_mark(_strip_carriage_return("line_text"))
    )
    validated_header = _value_or_raise(
        is_well_quoted(header) & ~header.contains("\r"), header, "bad header"
    )
    names = transform(
        split_fields(validated_header),
        lambda name: strip_trailing_commas(unquote_field(name)),
    )
    headers = [row[0] for row in headers_df.select(names).distinct().take(2)]
    if len(headers) > 1:
        raise SchemaError(
            f"{path} has files with different headers: {headers[0]} and {headers[1]}"
        )
    return headers[0] if headers else []


def _cast_column(name: str, data_type: str) -> Column:
    field = col(name)
    if data_type == "string":
        return field
    # A cast would round an amount with too many decimal places instead of rejecting it.
    number = parse_amount(field) if data_type == MONEY else field.try_cast(data_type)
    cast_error = raise_error(format_string(f"{name} is not a number: %s", field))
    return coalesce(number, when(field.isNotNull(), cast_error)).alias(name)


def read_extract(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read files with a common header into the schema for ``kind``, matching columns by name.

    Quoted values may contain line breaks, which would limit Spark's CSV reader to one task per
    file. Blank lines are skipped. A malformed record, such as one with a quote in an unquoted
    field, fails the read; use ``plans.load`` for files that need line-by-line validation.
    """
    lines_df = _read_lines_with_quote_parity(spark, path)
    schema = EXTRACT_SCHEMAS[kind]
    names = _parse_column_names(path, lines_df.filter("is_header"))
    unique_columns = {name: "string" for name in names if names.count(name) == 1}
    require_columns(path, unique_columns, dict.fromkeys(schema, "string"))

    record = _strip_carriage_return("line_text")
    fields = col("fields")
    return (
        _assemble_records(lines_df.filter("not is_header"))
        .filter(trim(record) != "")
        .withColumn("fields", split_fields(record))
        .withColumn(
            "fields",
            _value_or_raise(size(fields) == len(names), fields, "malformed record"),
        )
        .select(
            *(unquote_field(fields[names.index(name)]).alias(name) for name in schema)
        )
        .select(*(_cast_column(name, data_type) for name, data_type in schema.items()))
    )


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder in the CSV dialect that ``read_extract`` expects."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as ``file_name``, ``line_no`` and ``line_text``."""
    lines_df = _with_line_positions(spark.read.text(folder), "file_name")
    offset = _sum_preceding_blocks(count("*")) + 1 - F.min("position")
    offsets_df = lines_df.groupBy(*_BLOCK_KEYS).agg(offset.alias("offset"))
    return lines_df.join(materialize(offsets_df), _BLOCK_KEYS).select(
        # File names are percent-encoded; escape "+" so it is not decoded as a space.
        url_decode(replace("file", lit("+"), lit("%2B"))).alias("file_name"),
        (col("position") + col("offset")).alias("line_no"),
        # Spark strips the first header's byte order mark, so strip it from repeated headers too.
        strip_byte_order_mark("line_text").alias("line_text"),
    )


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the metadata of all files under a folder to detect changes without reading content."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files_df.agg(digest).first()[0])
