import re

from newsrank.operators.quality import lexicon_term_hits, overlaps_itself


def test_terms_that_can_overlap_themselves():
    assert overlaps_itself("a b a") and overlaps_itself("sol y sol") and overlaps_itself("no-no")
    assert not any(map(overlaps_itself, ["anana", "medio ambiente", "i+d", "", "sol y soles"]))


def test_overlapping_terms_are_each_counted_alone(spark):
    # Made up for the test.
    lexicon = [("t", ["Sol", "sol y mar", "SOL Y SOL", "mar", None, "i+d", "mares altos", ""]), ("u", ["sol", "nada"])]
    texts = [("Sol y sol y sol", "soles y mar. sol y mares altos"), ("i+d, I+DS i+d2", ""), ("", "girasol sol_ mar\nsol"), ("", "")]
    articles = spark.createDataFrame([(f"a{i}", *t) for i, t in enumerate(texts)], "article_id string, title_text string, body_text string")
    got = lexicon_term_hits(articles, spark.createDataFrame(lexicon, "topic string, terms array<string>"))
    want = []
    for topic, terms in lexicon:
        for place, term in enumerate(terms):
            if term is not None:
                pattern = re.compile(rf"(?<!\w){re.escape(term)}(?:s|es|ses)?(?!\w)" if term else r"(?!)", re.I)
                hits = [len(pattern.findall(title)) + len(pattern.findall(body)) for title, body in texts]
                want.append((topic, place, term, sum(h > 0 for h in hits), sum(hits)))
    assert sorted(map(tuple, got.collect())) == sorted(want)
