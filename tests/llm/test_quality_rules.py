import re
from collections import Counter

from pyspark.sql import functions as F

from llm.corpus import odd_rows, table
from newsrank.llm.quality_rules import RULES, Page, judge, rule_order


def figures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(inside), len(found) < 20 or 100 * len(inside) > 30 * len(found),
    )


def check(spark, docs, rows):
    got = {r.doc_id: tuple(r)[1:] for r in judge(docs).collect()}
    assert {i: g[:6] for i, g in got.items()} == {i: figures(t) for i, t in rows}
    for i, text in rows:
        failed = figures(text)[5]
        assert got[i][6] == (not failed and not any(rule(Page((text or "").encode())) for rule in RULES.values()))


def test_figures_and_verdict_of_odd_rows(spark):
    rows = odd_rows() + [(90, "a b\na b\n\n \nc <x> é ü"), (91, "STOP!! " * 40)]
    check(spark, table(spark, rows), rows)


def test_figures_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    check(spark, docs, [(r.doc_id, r.text) for r in docs.collect()])


def test_keeps_good_documents_and_rejects_junk(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    verdict = judge(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    shares = verdict.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in shares.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_clean_texts_of_other_scripts_are_kept(spark):
    # Sentences made up for the test; the last two are shouted and a run of letters.
    clean = [
        "Сегодня NATO и другие {0} обсудили новый договор о торговле {0}{0}", "Σήμερα το NATO {0} συζήτησε μια νέα συμφωνία για εμπόριο {0}{0}",
        "ناقش NATO اليوم {0} اتفاقا جديدا حول التجارة بين الدول {0}{0}", "今天各国代表在会议上讨论了新的贸易协定以及未来的合作计划{0}。 NATO也参加了会议{0}。",
        "今日は各国の代表が会議で新しい貿易協定について話し合いました{0}。 とても長い会議でした{0}。", "วันนี้ผู้แทนจากหลายประเทศได้หารือเกี่ยวกับข้อตกลงการค้าใหม่{0} และความร่วมมือในอนาคต{0}",
    ]
    junk = ["СЕГОДНЯ ВСЕ ОБСУДИЛИ НОВЫЙ ДОГОВОР {0}", "абвгдежзиклмнопрстуфхцчш{0}"]
    rows = [(i, " ".join(text.format(k) for k in range(10, 40))) for i, text in enumerate(clean + junk)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge(table(spark, rows)).collect()}
    assert got == {i: (False, i < len(clean)) for i in range(len(rows))}


def test_order_and_empty_table(spark):
    assert sorted(rule_order(table(spark, odd_rows()))) == sorted(RULES)
    assert judge(table(spark, [])).count() == 0
