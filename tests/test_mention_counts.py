from newsrank.operators import counts
from newsrank.operators.counts import clients_of_articles, pair_mention_counts
from newsrank.sources.tables import Inputs
from newsrank.operators.clean import clean_articles, clean_companies, clean_links


def test_terms_are_counted_for_every_client_that_has_them(spark):
    # Made up for the test.
    companies = [(1, "sol", "Energia", "banca"), (2, "luna", "energia", None), (3, "", "", "x"), (4, None, "a.b", "SOL")]
    articles = [("a", "Sol y energia", "ENERGIA, energias; soleado a.b a-b"), ("b", "", "luna luna"), ("c", "", "")]
    links = [(i, "a") for i in (1, 2, 3, 4)] + [(2, "b"), (3, "c")]
    got = pair_mention_counts(
        spark.createDataFrame(links, "client_id long, article_id string"),
        spark.createDataFrame(companies, "client_id long, match_name string, subsector string, industry_group string"),
        spark.createDataFrame(articles, "article_id string, title_text string, body_text string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, "a", 1, 1, 1, 2, 0, 0), (2, "a", 0, 0, 1, 2, 0, 0), (2, "b", 0, 2, 0, 0, 0, 0), (3, "a", 0, 0, 0, 0, 0, 0),
        (3, "c", 0, 0, 0, 0, 0, 0), (4, "a", 0, 0, 0, 1, 1, 1),
    ]


def test_popular_articles_are_dealt_out(spark, small_dir, monkeypatch):
    pairs = spark.createDataFrame([(i, "popular") for i in range(1000)] + [(1, "other")], "client_id long, article_id string")
    sizes = [len(r.clients) for r in clients_of_articles(pairs, most=50).collect()]
    assert sum(sizes) == 1001 and len(sizes) > 15 and max(sizes) < 150
    i = Inputs(spark, small_dir)
    cleaned = clean_links(i.client_news, i.companies, i.news_articles), clean_companies(i.companies), clean_articles(i.news_articles)
    whole = sorted(map(tuple, pair_mention_counts(*cleaned).collect()))
    monkeypatch.setattr(counts.clients_of_articles, "__defaults__", (2,))
    assert sorted(map(tuple, pair_mention_counts(*cleaned).collect())) == whole
