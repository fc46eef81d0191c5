"""Column functions on made-up strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from gatehouse.functions.columns import cut_cell, normalized_tax_id, strict_long


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).collect()[0]["r"]


def test_cut_cell(spark):
    assert one(spark, cut_cell, "x" * 20) == "x" * 20
    assert one(spark, cut_cell, "y" * 21) == "y" * 17 + "..."
    assert one(spark, cut_cell, "é" * 21) == "é" * 17 + "..."


def test_strict_long(spark):
    cases = {" +0042\t": 42, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
             "O12": None, "n/a": None, "": None, "-5": None, "1 2": None, "００1": None}
    for text, want in cases.items():
        assert one(spark, strict_long, text) == want, text


def test_normalized_tax_id(spark):
    assert one(spark, normalized_tax_id, " kt-12 34\t") == "KT1234"


def test_exit_status_never_wraps():
    from gatehouse.cli import exit_status

    assert exit_status(0) == 0
    assert exit_status(1) == 1
    assert exit_status(256) == 255
    assert exit_status(None) == 255


def test_ids_followed_by_a_line_break_are_refused(spark):
    rows = spark.createDataFrame([("12\n",), ("12 \n",), ("12\r\n",), (" 12\t",)], "v string")
    assert [r[0] for r in rows.select(strict_long(F.col("v"))).collect()] == [None, None, None, 12]
