"""Column functions on small hand-made rows, odd ones included."""



from hearth.functions import json as J
from hearth.functions.money import cents_sum
from hearth.functions.parse import decimal_text, year_text
from hearth.functions.text import label_key, trim_lower, words


def test_decimal_text(spark):
    cases = [
        ("  325 ", 325.0), ("\t119.8", 119.8), ("325万", None), ("N/A", None), ("面议", None),
        ("", None), (None, None), ("１６２．３", None), ("1.2.3", None), ("0", 0.0), ("57.66㎡", None),
        (" 43.75\n", 43.75), (".5", 0.5), ("-3", None),
    ]
    df = spark.createDataFrame(cases, "t string, want double")
    got = df.select("want", decimal_text("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_year_text(spark):
    cases = [("1999", 1999, 1999), ("2008年建", None, None), ("未知", None, None), ("", None, None),
             ("2099", 2099, None), (" 2015 ", 2015, 2015), ("1899", 1899, None), (None, None, None)]
    df = spark.createDataFrame(cases, "t string, any int, ranged int")
    got = df.select("any", "ranged", year_text("t").alias("a"), year_text("t", 1900, 2024).alias("r")).collect()
    assert all(r.a == r["any"] and r.r == r.ranged for r in got)


def test_json_fields_are_type_strict(spark):
    # Made-up props text for the test, malformed on purpose in several rows.
    cases = [
        ('{"device": "ios", "budget_wan": 300, "first_home": true}', "ios", 300, True, True),
        ('{"device": "ios", "budget_wan": "300", "first_home": "true"}', "ios", None, None, True),
        ('{device="ios", "budget_wan": 3}', None, None, None, False),
        (None, None, None, None, False),
        ('[1, 2]', None, None, None, False),
        ('{"device": 5, "budget_wan": 3.5}', None, None, None, True),
        ('{"subway": true, "tax_free": ', None, None, None, False),
        ('{"budget_wan": 99999999999}', None, None, None, True),
        ("{}", None, None, None, True),
    ]
    df = spark.createDataFrame(cases, "p string, d string, b int, f boolean, ok boolean")
    v = J.parsed("p")
    got = df.select(
        "d", "b", "f", "ok",
        J.field(v, "device", "string").alias("gd"), J.field(v, "budget_wan", "int").alias("gb"),
        J.field(v, "first_home", "boolean").alias("gf"), J.is_object(v).alias("gok"),
    ).collect()
    for r in got:
        assert (r.gd, r.gb, r.gf, r.gok) == (r.d, r.b, r.f, r.ok)


def test_labels_and_words(spark):
    df = spark.createDataFrame(
        [("Anju  Realty ", " LEFT"), ("anju realty", "left"), (None, None), ("\tAnju Realty", "Left\n")],
        "agency string, status string",
    )
    rows = df.select(label_key("agency").alias("a"), trim_lower("status").alias("s")).collect()
    assert [r.a for r in rows] == ["anju realty", "anju realty", None, "anju realty"]
    assert [r.s for r in rows] == ["left", "left", None, "left"]
    # Made-up message text: mixed scripts, digits, emoji and punctuation.
    text = spark.createDataFrame([("满五唯一，近地铁!! Near METRO 3室2厅 🏠café",), (None,)], "m string")
    got = [r.w for r in text.select(words("m").alias("w")).collect()]
    assert got[0] == ["满五唯一", "近地铁", "near", "metro", "室", "厅", "café"]
    assert got[1] == []


def test_cents_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], "x double")
    assert df.agg(cents_sum("x").alias("s")).first().s == 0.6
    empty = spark.createDataFrame([], "x double")
    assert empty.agg(cents_sum("x").alias("s")).first().s is None


def test_json_must_be_all_of_the_text(spark):
    from hearth.functions.json import is_object, parsed

    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xx', '{"a":1}] xx', '{"a":1}} xx', '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in rows.select("i", is_object(parsed("t")).alias("ok")).orderBy("i").collect()] == [True, True] + [False] * 8
