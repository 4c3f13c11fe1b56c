import hashlib
import re

from llm.corpus import odd_rows, table
from newsrank.llm.fill_middle import fill_in_middle, restore_documents


def expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by cutting strings."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    made = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(made[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equals_cutting_strings(spark):
    marks = ["a <P> b", "<M>", "<S", "P>x<", "<<P", "é<", "日本語 text 語", "x", "  ", "\x00a\r\nb"]
    rows = odd_rows() + [(200 + i, m) for i, m in enumerate(marks * 8)] + [(None, "no id"), (-7, "below zero"), (6, "the id again")]
    got = fill_in_middle(table(spark, rows)).collect()
    found = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.output_sha256, r.restored_sha256) for r in got)
    wanted = [(str(i), *made, sha(made[-1]), sha(text or "")) for i, text in rows for made in [expected(i, text)]]
    assert found == sorted(wanted)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_documents_come_back_from_their_arranged_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    back = restore_documents(fill_in_middle(docs, seed=3, percent=100))
    assert back.exceptAll(docs.selectExpr("doc_id", "coalesce(text, '')")).isEmpty() and back.count() == docs.count()


def test_shares_and_empty_table(spark):
    rows = [(i, "some words to cut") for i in range(2000)]
    forms = [r.form for r in fill_in_middle(table(spark, rows), percent=50, spm_percent=50, texts=False).collect()]
    assert all(abs(forms.count(form) / 2000 - share) < 0.05 for form, share in (("plain", 0.5), ("psm", 0.25), ("spm", 0.25)))
    assert fill_in_middle(table(spark, [])).count() == 0
