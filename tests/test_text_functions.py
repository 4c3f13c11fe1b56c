"""Edge cases of the text and date column functions."""

import datetime as dt

from pyspark.sql import functions as F

from newsrank.functions.dates import parse_compact_date
from newsrank.functions.text import literal_count, normalize_company_name, regex_count, term_alternation, url_source


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_company_names_lose_legal_forms_only(spark):
    names = ["Acme SA", "Acme LTD", "Acme SA Norte", "Acme S.A.", "Acme SAS", "Acme Ltda.", "Casa Santa",
             "ACME SAS", "Dos  Espacios SA", "Sin Ltda", "", None]
    got = [r[0] for r in one_col(spark, names).select(normalize_company_name("v")).collect()]
    assert got == ["acme", "acme", "acme norte", "acme s.a.", "acme sas", "acme.", "casa santa",
                   "acme sas", "dos  espacios", "sin", "", None]


def test_literal_counts_are_substrings_without_boundaries(spark):
    rows = [("Girasol y SOL", "sol"), ("aaaa", "aa"), ("axb a.b", "a.b"), ("texto", None), ("texto", ""), (None, "x")]
    df = spark.createDataFrame(rows, "t string, w string")
    assert [r[0] for r in df.select(literal_count("t", "w")).collect()] == [2, 2, 1, 0, 0, 0]


def test_topic_terms_match_whole_words_with_plurals(spark):
    def count(text, terms, plurals=True):
        pattern = term_alternation(terms, ("s", "es", "ses") if plurals else ())
        return one_col(spark, [text]).select(regex_count("v", pattern)).first()[0]

    assert count("ley leyes LEYES leyenda", ["ley"]) == 3
    assert count("ley leyes LEYES leyenda", ["ley"], plurals=False) == 1
    assert count("añoso oso", ["oso"]) == 1
    assert count("CAFÉ", ["café"]) == 1
    assert count("dólar", ["dolar"]) == 0
    assert count("medio ambiente", ["medio ambiente", "ambiente"]) == 1
    assert count("I+D e i+d", ["I+D"]) == 2
    assert count(None, ["x"]) == 0
    assert count("nada", []) == 0


def test_sources_keep_scheme_and_case(spark):
    urls = ["HTTPS://A.example/x/y", "https://a.example", "  http://b.example/z?q=1", None, "ftp://c.example/"]
    got = [r[0] for r in one_col(spark, urls).select(url_source("v")).collect()]
    assert got == ["HTTPS://A.example/", None, "http://b.example/", None, None]


def test_dates_need_eight_digits(spark):
    values = ["2022-08-14", "20220814", "2022-13-41", "2022-08-14 10:00:00", "2022/08/14", "20220230", None, "hoy"]
    got = [r[0] for r in one_col(spark, values).select(parse_compact_date("v")).collect()]
    d = dt.date(2022, 8, 14)
    assert got == [d, d, None, None, None, None, None, None]


def test_functions_stay_in_the_jvm(spark):
    df = one_col(spark, ["x"]).select(
        normalize_company_name("v"), literal_count("v", F.lit("x")), url_source("v"), parse_compact_date("v")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
