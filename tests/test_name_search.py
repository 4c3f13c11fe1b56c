from newsrank.operators.name_search import client_mentions, name_hits, searched_names
from newsrank.operators import name_search

# Made up for the test.
CLIENTS = [
    (1, "Grupo Sol S.A."), (2, "GRUPO  SOL"), (3, "Sol"), (4, "Banco & Banco Ltda"), (5, None), (6, "S.A."), (7, "Café Ávila S. A. S."),
    (8, "Sol Naciente SAS"), (9, "LTDA"), (10, "Grupo Sol Norte"), (11, "B-12 sa"), (12, "Masa"),
]


def names_of(spark, clients):
    return {r.client_id: r.name for r in searched_names(spark.createDataFrame(clients, "client_id long, client_name string")).collect()}


def test_names_lose_one_legal_form_and_short_ones_drop_out(spark):
    assert names_of(spark, CLIENTS) == {
        1: "grupo sol", 2: "grupo sol", 4: "banco banco", 7: "café ávila", 8: "sol naciente", 10: "grupo sol norte", 12: "masa",
    }
    assert names_of(spark, [(1, "Nord SA SA"), (2, "SAS Ltda"), (3, "abc 1")]) == {1: "nord sa", 3: "abc 1"}


def test_finds_whole_words_in_any_case_and_spacing(spark):
    articles = [
        ("a", "el GRUPO Sol, ayer", "grupo solar; Grupo\nsol-norte y grupo_sol"), ("b", "", "Banco banco BANCO"), ("c", "cafe avila", "CAFÉ ÁVILA"),
        ("d", "", ""), ("e", "grupo", "sol"),
    ]
    got = client_mentions(
        spark.createDataFrame(articles, "article_id string, title_text string, body_text string"),
        spark.createDataFrame(CLIENTS, "client_id long, client_name string"),
        spark.createDataFrame([(1, "a"), (4, "e")], "client_id long, article_id string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, "a", 1, 2, True), (2, "a", 1, 2, False), (4, "b", 0, 2, False), (7, "c", 0, 1, False), (10, "a", 0, 1, False),
    ]


def test_an_index_in_parts_finds_the_same(spark, small_dir, monkeypatch):
    articles = spark.read.parquet(f"{small_dir}/news_articles.parquet").select("article_id", "title", "body")
    names = searched_names(spark.read.parquet(f"{small_dir}/companies.parquet"))
    fields = {"title": "title", "body": "body"}
    whole = sorted(map(tuple, name_hits(articles, names, fields).collect()))
    monkeypatch.setattr(name_search, "INDEX_NAMES", 7)
    assert whole and sorted(map(tuple, name_hits(articles, names, fields).collect())) == whole
    assert name_hits(articles, names.where("false"), fields).count() == 0
