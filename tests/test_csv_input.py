import csv
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.schemas import LINE_SCHEMA, PRODUCT_SCHEMA
from tillroll.sources.csv import read_csv


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    first, second, short = (tmp_path / f"{n}.csv" for n in ("first", "second", "short"))
    first.write_text("﻿Invoice,StockCode,Quantity,InvoiceDate,Price,Customer ID\n1,10,2,2023-01-05,1.50,7.0\n")
    second.write_text("Price,InvoiceDate,Invoice,Customer ID,Quantity,StockCode\n2.25,06/01/2023,2,,-1,11a\n")
    short.write_text("Invoice,StockCode\n1,10\n")
    got = read_csv(spark, [str(first), str(second)], LINE_SCHEMA).orderBy("invoice").collect()
    assert [tuple(map(str, row)) for row in got] == [
        ("1", "10", "2", "2023-01-05", "1.5000", "7"), ("2", "11a", "-1", "06/01/2023", "2.2500", "None")]
    with pytest.raises(ValueError, match="quantity"):
        read_csv(spark, str(short), LINE_SCHEMA)


def test_text_is_kept_and_lost_digits_stop_the_job(spark, tmp_path):
    products, lines = tmp_path / "products.csv", tmp_path / "lines.csv"
    products.write_text('Description,StockCode\n" two\nlines, ""quoted"" ",007\nn/a,NA\n NA ,8\n')
    got = read_csv(spark, str(products), PRODUCT_SCHEMA).collect()
    assert [tuple(r) for r in got] == [("007", ' two\nlines, "quoted" '), (None, None), ("8", " NA ")]
    for number in ("1.5", "many"):
        lines.write_text(f"Invoice,StockCode,Quantity,InvoiceDate,Price,Customer ID\n1,10,{number},,1,\n")
        with pytest.raises(Exception, match="quantity is not a bigint"):
            read_csv(spark, str(lines), LINE_SCHEMA).collect()


def test_a_folder_whose_files_differ_in_column_order_stops_the_job(spark, tmp_path):
    folder = tmp_path / "products.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("StockCode,Description\n007,one\n")
    (folder / "b.csv").write_text("StockCode,Description\n8,two\n")
    assert {tuple(r) for r in read_csv(spark, str(folder), PRODUCT_SCHEMA).collect()} == {("007", "one"), ("8", "two")}
    (folder / "c.csv").write_text("Description,StockCode\nthree,9\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(folder), PRODUCT_SCHEMA).collect()


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_file_with_line_breaks_in_quotes_is_read_by_several_tasks(spark, tmp_path, small_blocks):
    """Made-up descriptions with quotes, commas and line breaks, cut into blocks at any place."""
    draw = random.Random(5)
    pieces = ["a", '"', ",", "\n", "long words ", "\n\n", 'x" y', '","']
    rows = [(str(i), "d" + "".join(draw.choices(pieces, k=draw.randrange(12))) + "e") for i in range(3000)]
    rows[1500] = ("1500", "start\n" + "over several blocks, \n" * 800 + "end")
    path = tmp_path / "products.csv"
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("StockCode", "Description"), *rows])
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
    assert sorted(map(tuple, read_csv(spark, str(path), PRODUCT_SCHEMA).collect())) == sorted(rows)


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_blocks_give_the_rows_of_whole_files(spark, tmp_path, small_blocks, line_end):
    folder = tmp_path / "products.csv"
    folder.mkdir()
    start = "\ufeffStockCode,Description\n\n".encode()
    odd = b'1,12" RULER\n2,"two\nlines"\n3\n"4","closed" and more\n,\n5,"",6\n7,"a ""b"", c"\n'
    (folder / "a.csv").write_bytes((start + odd * 200).replace(b"\n", line_end))
    (folder / "b.csv").write_bytes((start + b"8,no end").replace(b"\n", line_end))
    got = read_csv(spark, str(folder), PRODUCT_SCHEMA).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000000")
    want = read_csv(spark, str(folder), PRODUCT_SCHEMA).collect()
    assert len(want) == 1401 and Counter(map(tuple, got)) == Counter(map(tuple, want))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    (folder / "c.csv").write_text("Description,StockCode\nthree,9\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(folder), PRODUCT_SCHEMA).collect()


def test_large_files_without_line_breaks_in_quotes_are_not_shuffled(spark, tmp_path, small_blocks):
    path = tmp_path / "products.csv"
    path.write_text("\nStockCode,Description\n" + "".join(f'{i},"a, ""b"" {i}"\n\n' for i in range(2000)))
    products = read_csv(spark, str(path), PRODUCT_SCHEMA)
    plan = products._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan
    assert sorted(map(tuple, products.collect())) == sorted((str(i), f'a, "b" {i}') for i in range(2000))


def test_a_large_file_of_numbers_can_be_joined(spark, tmp_path, small_blocks):
    path = tmp_path / "lines.csv"
    path.write_text("Invoice,StockCode,Quantity,InvoiceDate,Price,Customer ID\n" + "1,10,2,2023-01-05,1.50,7.0\n" * 2000)
    customers = spark.createDataFrame([(7, "France")], "customer_id long, country string")
    assert read_csv(spark, str(path), LINE_SCHEMA).join(F.broadcast(customers), "customer_id").count() == 2000
