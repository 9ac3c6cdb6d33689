"""Edge cases of decoding list literals, and the encode/decode round trip.

All cells below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions import literals
from marquee.functions.literals import (
    decode_list,
    decode_record_field,
    decode_records_where,
    encode_list,
    extract_year,
    first_as_int,
    parse_bigint,
)


def one(spark, expr, value, ddl="c string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_records_keep_names_intact(spark):
    cell = (
        "[{'name': 'Acme, Inc.', 'id': 1}, {'name': \"Pat O'Neil\", 'id': None}, "
        "{'name': 'None But Us', 'id': 2}, {'name': 'A\\xa0B', 'id': 3}, {'name': '', 'id': 4}]"
    )
    got = one(spark, decode_record_field("c"), cell)
    assert got == ["Acme, Inc.", "Pat O'Neil", "None But Us", "A B", ""]


def test_escapes_are_decoded(spark):
    cell = "['O\\'Neil', 'back\\\\slash', 'caf\\u00e9', 'tab\\there']"
    assert one(spark, decode_list("c"), cell) == ["O'Neil", "back\\slash", "café", "tab\there"]


def test_empty_null_and_malformed(spark):
    assert one(spark, decode_list("c"), "[]") == []
    assert one(spark, decode_list("c"), "  []  ") == []
    assert one(spark, decode_list("c"), None) is None
    assert one(spark, decode_list("c"), "['a', 'b'") is None
    assert one(spark, decode_record_field("c"), "[{'id': 12, 'name': 'Adventure'}, {'id': 27, '") is None
    assert one(spark, decode_list("c"), "not a list") is None


def test_directors_only_exact_job(spark):
    cell = (
        "[{'job': 'Director', 'name': 'Bo Ray'}, {'job': 'Director of Photography', 'name': 'X'}, "
        "{'job': 'director', 'name': 'Y'}, {'job': 'Director', 'name': 'Cy Dee'}]"
    )
    assert one(spark, decode_records_where("c", "name", "job", "Director"), cell) == ["Bo Ray", "Cy Dee"]
    assert one(spark, decode_records_where("c", "name", "job", "Director"), "[{'job': 'Writer', 'name': 'Z'}]") == []


def test_years_and_ids(spark):
    cases = {
        "1995-10-30": 1995,
        "30/10/1995": 1995,
        "1995": 1995,
        "1": None,
        "soon": None,
        "TBA": None,
        "05-13": None,
        None: None,
    }
    for text, year in cases.items():
        assert one(spark, extract_year("c"), text) == year, text
    assert one(spark, first_as_int("c"), "[1990, 2000]") == 1990
    assert one(spark, first_as_int("c"), "[]") is None
    assert one(spark, parse_bigint("c"), " 42 ") == 42
    assert one(spark, parse_bigint("c"), "3000000000") == 3000000000
    for bad in ["1.5e6", "n/a", "-", "", "tt0000123", "1997-08-20", None]:
        assert one(spark, parse_bigint("c"), bad) is None, bad


def test_encode_decode_round_trip(spark):
    arrays = [
        ["Drama", "Family"],
        ["Pat O'Neil", 'Say "hi"', "both ' and \""],
        ["back\\slash", "new\nline", "tab\t", "bell\x07", "nbsp x"],
        [],
        None,
        ["", "None", "None But Us", "comma, inside"],
        ["a", None],
    ]
    df = spark.createDataFrame([(a,) for a in arrays], "a array<string>")
    back = df.select(F.col("a"), decode_list(encode_list("a")).alias("b")).collect()
    for row in back:
        assert row["a"] == row["b"], row


def test_encode_matches_python_style(spark):
    df = spark.createDataFrame([(["Drama", "Pat O'Neil"],)], "a array<string>")
    assert df.select(encode_list("a")).first()[0] == "['Drama', \"Pat O'Neil\"]"


def test_decoding_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("['a']",)], "c string").select(decode_list("c"), decode_record_field("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_one_complete_list_decodes(spark):
    cells = {
        "['a']": ["a"], " \t['a']\n": ["a"], "['a'], ['b']": None, "['a'] tail": None, "['a'] tail]": None,
        "['a'], 'w': ['b']": None, "['a']] , [['b']": None, "[]": [], "[": None, "['a']]}]": None, "['a']]}, {'v': [['b']": None, "['a', None]": ["a", None],
    }
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = {r.cell: r.v for r in rows.select("cell", literals.decode_list("cell").alias("v")).collect()}
    assert got == cells
    ids = spark.createDataFrame([("\t12\n",), ("1 2",)], "cell string")
    assert [r[0] for r in ids.select(literals.parse_bigint("cell")).collect()] == [12, None]


def test_plain_lists_read_like_all_others(spark):
    """Cells that are cut at their commas give what the JSON reader gives; the texts are made up for the test."""
    cells = ["[]", "['a']", "['']", "['a', 'b, c', '']", "['a','b']", "['a', ', 'b']", "[']", "['a'", "['a']\n", "['a\tb']", "['None', None]", "['\\xa0']", "[1990]", "[01990]", " ['a'] ", "['a'], 'b']", None]
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    got = rows.select(decode_list("c").alias("quick"), literals._parse("c", literals._STRING_LIST).alias("read"), first_as_int("c").alias("year"), "c").collect()
    assert [r.quick for r in got] == [r.read for r in got]
    assert {r.c: r.year for r in got if r.year is not None} == {"[1990]": 1990}


def test_each_cell_is_parsed_once(spark):
    cells = spark.createDataFrame([("[{'name': 'A'}]",)], "c string")

    def readers(column):
        return cells.select(column)._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    assert readers(decode_record_field("c")) == readers(F.from_json("c", "a int, b int"))
