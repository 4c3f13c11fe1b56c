"""Lexicon loading keeps topic and term order."""

import json
import tempfile

from newsrank.sources.lexicon import lexicon_terms, read_lexicon_json, topic_patterns


def test_json_lexicon_keeps_key_and_term_order(spark):
    # A made-up lexicon; keys deliberately not in alphabetical order.
    lexicon = {"zeta": ["uno", "Dos", "tres"], "alfa": ["cuatro", None, "cinco más"]}
    folder = tempfile.mkdtemp(prefix="newsrank-lexicon-")
    path = f"{folder}/lexicon.json"
    with open(path, "w", encoding="utf-8") as f:
        json.dump(lexicon, f, ensure_ascii=False)
    table = read_lexicon_json(spark, path)
    assert [r.topic for r in table.collect()] == ["zeta", "alfa"]
    terms = [(r.topic, r.term_pos, r.term) for r in lexicon_terms(table).orderBy("topic", "term_pos").collect()]
    assert terms == [("alfa", 0, "cuatro"), ("alfa", 2, "cinco más"), ("zeta", 0, "uno"), ("zeta", 1, "Dos"), ("zeta", 2, "tres")]


def test_missing_topic_matches_nothing(spark, small_dir):
    from newsrank.sources.tables import Inputs

    patterns = topic_patterns(Inputs(spark, small_dir).topic_lexicon.where("topic != 'alianzas'"))
    assert patterns["alianzas"] == "(?!)"
