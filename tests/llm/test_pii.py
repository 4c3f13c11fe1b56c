import hashlib
import random
import re
import time

import numpy as np

from llm.corpus import odd_rows, table
from newsrank.llm.boosting import BoostedTrees
from newsrank.llm.pii import base_spans, find_pii, learn, listed, passes_luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (16 <= len(number) <= 19 and passes_luhn(number)):
                continue
            if kind == "phone" and not 8 <= len(number) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_base_spans_equal_the_plain_patterns():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")
    pick = random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choices(["a", "b.", "@", ".", "-", "+", " ", "1", "25", "0", "(", "é", "a@b.c", "4539578763621486", "1.2.3.4"], k=pick.randrange(14)))
        assert base_spans(text) == plainly(text), text


def test_long_runs_take_one_pass():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 300_000, "@" * 300_000, "a@" * 300_000, "+1" * 300_000):
        base_spans(text)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (2000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert ((BoostedTrees(x[:1000], y[:1000]).probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.9


def made_up(seed):
    """Text with an invented address and phone number."""
    pick = random.Random(seed)
    a, b, c = pick.randrange(100, 999), pick.randrange(100, 999), pick.randrange(1000, 9999)
    return f"w{a} write to jo{b}@mail{a}.example or call +1 ({a}) {b}-{c} of {pick.randrange(10**7, 10**8)} on 2024-01-{b % 28 + 1:02} 10:{b % 60:02}"


def test_looser_forms_are_added_and_base_spans_stay(spark):
    model = learn(table(spark, [(i, made_up(i)) for i in range(600)]))
    rows = odd_rows() + [(100, "write to jo5 (at) mail7.example or call (321) 555-0199 x"), (101, made_up(-1)), (102, "order 12345678 and 2024-01-02 10:20")]
    got = {r.doc_id: r for r in find_pii(table(spark, rows), model).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        base = base_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert set(filter(None, listed(base).split(","))) <= set(got[i].spans.split(","))
    assert got[100].redacted == "write to [EMAIL] or call [PHONE] x" and got[100].n_email == 0
    assert got[101].n_email == got[101].n_phone == 1 and "[EMAIL]" in got[101].redacted
    assert got[102].spans == "" and got[6].redacted == dict(rows)[6]


def test_looser_forms_are_added_where_they_are_common_and_the_plain_ones_rare(spark):
    # Names and numbers are made up for the test.
    loose = [f"w{i} write to jo{i} (at) mail{i % 7} (dot) example or call ({i % 800 + 100}) 555-{i:04} x" for i in range(4000)]
    model = learn(table(spark, list(enumerate(loose + [made_up(i) for i in range(120)]))), documents=400)
    rows = [(1, loose[5]), (2, "order 12345678 of 2024-01-02 10:20, 1 234 567 890 sold (at) 10.30")]
    got = {r.doc_id: r.redacted for r in find_pii(table(spark, rows), model).collect()}
    assert got == {1: "w5 write to [EMAIL] or call [PHONE] x", 2: rows[1][1]}


def test_without_examples_only_the_patterns_count(spark):
    model = learn(table(spark, odd_rows()))
    assert find_pii(table(spark, [(1, "a@b.cd (321) 555-0199")]), model).head().spans == "email:0:6"
    assert learn(table(spark, [])).trees is None and find_pii(table(spark, []), model).count() == 0


def test_a_long_text_full_of_addresses_takes_one_pass(spark):
    rows = [(i, f"mail a{i}@b{i}.org or jo{i} (at) mail (dot) org, call +1 212 555 {i % 10000:04}") for i in range(3000)]
    model = learn(table(spark, rows))
    assert model.trees
    text = " ".join(t for _, t in rows) * 20
    start = time.process_time()
    base, found = model.spans(text)
    assert len(base) == 120_000 and len(found) > len(base) and time.process_time() - start < 120
