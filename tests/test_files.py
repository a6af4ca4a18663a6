"""Tests for reading and writing semicolon-delimited files. All malformed records are synthetic."""

import csv
import gzip
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from runrate.plans import load
from runrate.sources.delimited import read_extract, read_lines, write_extract
from runrate.sources.schemas import SchemaError
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    make_df,
    order,
    product,
    collect_sorted_rows,
    settings,
)

HEADER = "client_id;client_country;join_date;segment"
EDGE_CASE_TEXTS = [
    *(
        " padded\t",
        " ",
        "a;b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        ' "a" ',
        '";"',
        "back\\slash\\",
    ),
    *(
        "line\nbreak",
        "return\r",
        "both\r\nkinds",
        "\n",
        "#comment",
        "null",
        " NULL",
        "日本語",
    ),
    *("\N{BYTE ORDER MARK}marked", "nul\0byte", "\0first", '\\"', "x" * 50_000),
]


def test_round_trip_preserves_text(spark, tmp_path):
    rows = [product(text, text, product_desc=text) for text in EDGE_CASE_TEXTS]
    products_df = make_df(spark, "raw_products", rows)
    write_extract(products_df, str(tmp_path / "products"))
    assert_results_equal(
        read_extract(spark, str(tmp_path / "products"), "products"), products_df
    )


def test_round_trip_preserves_numbers_and_converts_missing_text_to_null(
    spark, tmp_path
):
    numeric_values = {
        "client_id": -(2**63),
        "quantity": 2**63 - 1,
        "productprice": "-99999999999999.9999",
    }
    input_rows = [
        order(**numeric_values, renewcode="", currency="NULL"),
        order(productprice="0", quantity=None),
    ]
    expected = [order(**numeric_values, renewcode=None, currency=None), input_rows[1]]
    write_extract(
        make_df(spark, "raw_orders", input_rows).drop("loaded_at"),
        str(tmp_path / "orders"),
    )
    loaded_df = read_extract(spark, str(tmp_path / "orders"), "orders")
    assert_results_equal(
        loaded_df, make_df(spark, "raw_orders", expected).drop("loaded_at")
    )


def test_columns_are_resolved_by_normalized_header_name(spark, tmp_path):
    path = tmp_path / "customers.csv"
    header = "segment;remark;join_date;client_country;client_id,,"
    path.write_text(f"{header}\r\nHome;x;;NA;7\r\n", "utf-8-sig")
    loaded_df = read_extract(spark, str(path), "customers")
    assert collect_sorted_rows(loaded_df) == [(7, "NA", None, "Home")]


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ("client_id;segment\n1;Home\n", SchemaError, "client_country"),
        (f"{HEADER}\n#REF;PT;;Home\n", Exception, "client_id is not a number: #REF"),
        (f"{HEADER};segment\n1;PT;;Home;Firm\n", SchemaError, "segment"),
        (f"{HEADER};remark\r1;PT;;Home;\r", Exception, "bad header in .*customers.csv"),
        (f"{HEADER}\n1;PT\n", Exception, "malformed record in .*customers.csv: 1;PT"),
        (f'{HEADER}\n1;"P"T;;Home\n', Exception, "malformed record"),
        (f'{HEADER}\n1;PT;;"Home\n2;PT;;Home\n', Exception, "broken quoting"),
        (f'{HEADER}\n1;PT;;5" disk\n2;PT;;3" disk\n', Exception, "broken quoting"),
    ],
)
def test_malformed_extract_raises_on_read(spark, tmp_path, content, error, message):
    (tmp_path / "customers.csv").write_text(content)
    with pytest.raises(error, match=message):
        read_extract(spark, str(tmp_path), "customers").collect()


def test_rejects_files_with_different_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f"{HEADER}\n1;PT;;Home\n")
    (tmp_path / "two.csv").write_text(
        "client_id;segment;join_date;client_country\n2;Home;;PT\n"
    )
    with pytest.raises(SchemaError, match="different headers"):
        read_extract(spark, str(tmp_path), "customers")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_file_with_multiline_records_is_read_in_parallel(
    spark, tmp_path, many_ranges, ending
):
    edge_cases = ["a\nb", '"\n"', "\n\n", "x\r\n9;PT;;Home\r\ny", "plain", 'say ";"']
    multi_block_text = "\n".join(f'{n};"";;' for n in range(900))
    texts = [*edge_cases * 60, multi_block_text, *["plain"] * 600, *edge_cases * 60]
    rows = [(n, texts[-n], None, text) for n, text in enumerate(texts)]
    with (tmp_path / "customers.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=";", lineterminator=ending).writerows(
            [HEADER.split(";"), *rows]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        loaded_df = read_extract(spark, str(tmp_path), "customers")
        actual = collect_sorted_rows(loaded_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual] == rows
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 2


def test_block_with_multiline_record_is_shuffled_once(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        f'{HEADER}\n1;PT;;"Home\noffice"\n2;PT;;Firm\n'
    )
    plan = get_executed_plan(read_extract(spark, str(tmp_path), "customers"))
    assert len(re.findall(r"- Exchange hashpartitioning\(file#\d+, block", plan)) == 1


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    content = "".join(f"{line}\r\n" for line in lines).encode()
    (tmp_path / "a +1%.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    file_names = ("a +1%.csv", "b.csv.gz")
    assert actual == [
        (name, n, line) for name in file_names for n, line in enumerate(lines, start=1)
    ]


def test_load_folder_accounts_for_every_line(warehouse, tmp_path):
    long_field = '"' + '"";' * 20_000 + '"'
    files = {
        "customers_1.csv": [
            f"\N{BYTE ORDER MARK}{HEADER},,",
            '1;"P;T";NULL;"say ""hi"""',
            "",
            f"\N{BYTE ORDER MARK}{HEADER},,",
            '2;"PT;;Home',
            "3;PT",
            "4,5;PT;;Home",
            f"6;{long_field};;",
        ],
        "customers_2.csv": ["client_id;segment", "7;Home"],
        "products_1.csv": ["product_id"],
    }
    extract_dir = tmp_path / "delivery"
    extract_dir.mkdir()
    for name, lines in files.items():
        (extract_dir / name).write_text("\n".join(lines))

    for _ in range(2):
        snapshot = load.load_folder(warehouse, str(extract_dir))
    assert collect_sorted_rows(snapshot.read("raw_customers")) == [
        ("customers_1.csv", 2, 1, "P;T", None, 'say "hi"'),
        ("customers_1.csv", 8, 6, '";' * 20_000, None, None),
    ]
    assert collect_sorted_rows(snapshot.read("quarantine_extract_lines")) == [
        ("customers_1.csv", 5, "broken quoting", '2;"PT;;Home'),
        ("customers_1.csv", 6, "wrong field count", "3;PT"),
        ("customers_1.csv", 7, "bad number in client_id", "4,5;PT;;Home"),
        ("customers_2.csv", 2, "bad header", "7;Home"),
    ]
    assert collect_sorted_rows(snapshot.read(load.LOAD_SUMMARY_TABLE)) == [
        ("customers_1.csv", True, 2, 3, 2),
        ("customers_2.csv", False, 0, 1, 0),
        ("products_1.csv", False, 0, 0, 0),
    ]
