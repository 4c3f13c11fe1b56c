"""Personal data in texts: strict patterns, and candidates judged by boosted trees.

The base patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their plain forms. Generators with high recall also propose spans in
looser forms ("jo (at) mail (dot) org", a phone number without its plus sign).
Trees score them by format and context. They learn from the base spans of a
sample, as they are and rewritten in looser forms, and from dates, amounts and
other harmless numbers put into the same documents. Looser forms that a text
has by itself teach nothing, as nobody knows what they are. A threshold for
each kind, set on documents that the trees haven't seen, decides what is added.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.llm.boosting import BoostedTrees
from newsrank.llm.texts import add_columns, map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The local part is read backwards from the @, so that a long run of letters costs one pass.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?:@| ?[(\[]at[)\]] ?)[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+"),
    "number": re.compile(r"(?<![\w.])[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,24}(?!\w)"),
}
CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.I), "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I), "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
}

#: What a text with a base span of the kind contains, for a quick look.
SIGNS = {
    "email": r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns: by kind, then by start."""
    found: list[Span] = []
    free = 0
    for m in DOMAIN.finditer(text):
        before = text[free : m.start()]
        start = free + len(before.rstrip(LOCAL))
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
        else:
            free = m.start()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 16 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return found


def candidates(text: str) -> Iterator[Span]:
    """Spans in looser forms, which may overlap."""
    if "@" in text or "at)" in text or "at]" in text:
        for m in LOOSE["email"].finditer(text):
            yield "email", *m.span()
    for m in LOOSE["number"].finditer(text):
        n = len(number := digits(m[0]))
        if len(re.findall("[0-9]+", m[0])) == 4 and n <= 12:
            yield "ip", *m.span()
        if 13 <= n <= 19 and passes_luhn(number):
            yield "card", *m.span()
        if 8 <= n <= 15:
            yield "phone", *m.span()


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span, but not what sets the strict form apart:
    the plus sign, the @ and the check digit."""
    kind, start, end = span
    value = text[start:end].lstrip("+")
    groups = [len(g) for g in re.findall("[0-9]+", value)] or [0]
    numbers = [int(g) for g in re.findall(r"[0-9]{1,9}", value)] or [0]
    before, after = text[max(0, start - 40) : start], text[end : end + 40]
    return [
        float(KINDS.index(kind)), float(value[-1:].isalpha()), len(digits(value)), len(groups), max(groups), min(groups), groups[-1],
        min(max(numbers), 999), value.count("."), value.count("-"), value.count(" "), value.count("("), value.count("/"),
        float(bool(CUES[kind].search(before[-25:]))), len(digits(before)), len(digits(after)),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), sum(map(str.isalpha, value)),
    ]


def loose_forms(kind: str, value: str, cue: bool) -> list[str]:
    """The value of a base span in forms that the strict patterns miss.

    A phone number without any separator looks like all other numbers, so it
    is among them only after a ``cue``.
    """
    number = digits(value)
    if kind == "email":
        name, domain = value.split("@")
        ways = ((" (at) ", "."), ("(at)", "(dot)"), (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("@", " (dot) "))
        return [name + at + domain.replace(".", dot) for at, dot in ways]
    if kind == "ip":
        return [value.replace(".", dot) for dot in ("-", ". ", " .")]
    if kind == "card":
        return [gap.join(re.findall("[0-9]{1,4}", number)) for gap in (".", "/", "  ")]
    area, middle, last = number[-10:-7], number[-7:-4], number[-4:]
    forms = [
        value[1:], f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area} {middle} {last}",
        f"{area}.{middle}.{last}", f"0{area}/{middle}{last}", f"0{area} {middle}{last}",
    ]
    return forms + [number[-10:]] * cue


def harmless(pick: random.Random) -> list[str]:
    """Invented dates, amounts, versions and other numbers that are no personal data."""
    year, month, day, hour, minute = (pick.randrange(*r) for r in ((1950, 2040), (1, 13), (1, 29), (24,), (60,)))
    size = pick.randrange(10**6, 10**12)
    return [
        f"{year}-{month:02}-{day:02} {hour:02}:{minute:02}", f"{day:02}.{month:02}.{year} {hour:02}:{minute:02}",
        f"{month:02}/{day:02}/{year}", f"{day:02}.{month:02}.{year % 100:02} {hour:02}.{minute:02}", f"{year}-{year + day}",
        f"{year}{month:02}{day:02}{hour:02}{minute:02}{day:02}", str(pick.randrange(10**7, 10 ** pick.randrange(8, 20))),
        f"{size:,}".replace(",", " "), f"{size:,}".replace(",", "."), f"978-{month % 10}-{day + 10}-{size % 900000 + 100000}-{hour % 10}",
        f"{month}.{hour}.{year * 10}.{size % 9000 + 1000}", " ".join(str(pick.randrange(100)) for _ in range(8)),
        f"seen (at) {hour}.{minute:02}", f"sold [at] {size % 10**month}.{minute:02}",
    ]


def examples(text: str) -> Iterator[tuple[bool, list[float]]]:
    """(whether it is personal data of its kind, features) of candidates that are known.

    They come from one base span of each kind, whatever the text holds.
    """
    pick = random.Random(hashlib.md5(text.encode("utf-8", "replace")).digest())
    spans: dict[str, list[Span]] = {}
    for span in base_spans(text):
        spans.setdefault(span[0], []).append(span)
    put = []
    for kind, start, end in map(pick.choice, spans.values()):
        cue = bool(CUES[kind].search(text[max(0, start - 25) : start]))
        put += [(kind, start, end, form) for form in (text[start:end], *loose_forms(kind, text[start:end], cue))]
    for number in harmless(pick) if put else ():
        at = text.find(" ", pick.randrange(len(text))) + 1
        if not (number.isdigit() and CUES["phone"].search(text[max(0, at - 25) : at])):
            put.append(("", at, at, number + " "))
    for known, start, end, form in put:
        before = text[max(0, start - 80) : start]
        window = before + form + text[end : end + 80]
        for c in candidates(window):
            if len(before) <= c[1] and c[2] <= len(before) + len(form):
                yield c[0] == known, features(window, c)


class Taken:
    """Stretches of a text that don't overlap, in order, so that one search tells
    whether another one would overlap any."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def overlaps(self, start: int, end: int) -> bool:
        after = bisect_right(self.ends, start)
        return after < len(self.starts) and self.starts[after] < end

    def append(self, start: int, end: int) -> None:
        """Add a stretch that starts at or after all others; those that overlap become one."""
        if self.ends and start < self.ends[-1]:
            self.ends[-1] = max(end, self.ends[-1])
        else:
            self.starts.append(start)
            self.ends.append(end)

    def insert(self, start: int, end: int) -> None:
        """Add a stretch that overlaps none."""
        at = bisect_right(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


@dataclass
class PiiModel:
    """Trees and threshold of every kind that can be judged; no trees at all if none can."""

    trees: dict[str, BoostedTrees] | None
    thresholds: dict[str, float]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """(base spans, all spans), each by kind and start."""
        base = base_spans(text)
        if self.trees is None:
            return base, base
        taken = Taken()
        for _, start, end in sorted(base, key=lambda s: s[1]):
            taken.append(start, end)
        new = [c for c in candidates(text) if c[0] in self.trees and not taken.overlaps(c[1], c[2])]
        if not new:
            return base, base
        scores = np.zeros(len(new))
        for kind in {c[0] for c in new}:
            own = [i for i, c in enumerate(new) if c[0] == kind]
            scores[own] = self.trees[kind].probability(np.array([features(text, new[i]) for i in own], float))
        added: list[Span] = []
        taken = Taken()
        for score, c in sorted(zip(scores, new), key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds[c[0]] and not taken.overlaps(c[1], c[2]):
                taken.insert(c[1], c[2])
                added.append(c)
        return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def learn(
    docs: DataFrame, documents: int = 5000, precision: float = 0.99, id_col: str = "doc_id", text_col: str = "text"
) -> PiiModel:
    """A model from about ``documents`` documents, whatever the corpus holds.

    Each kind has an equal share of them, picked by a hash among all documents
    that seem to have a base span of it, so a rare kind is learned as well.
    Half of them train the trees, the others set each kind's lowest threshold
    from one half on at which ``precision`` of the chosen examples are personal
    data. A kind without such a threshold, or with fewer than 20 examples there, adds nothing.
    """

    def rows(_, texts):
        for text in (t.decode("utf-8", "replace") for t in texts):
            half = hashlib.md5(text.encode("utf-8", "replace")).digest()[-1] % 2
            for known, found in examples(text):
                yield half, known, found

    signs = {kind: F.col(text_col).rlike(sign) for kind, sign in SIGNS.items()}
    have = docs.agg(*(F.count_if(sign).alias(kind) for kind, sign in signs.items())).head()
    size = max(1, documents // len(KINDS))
    picked = F.lit(False)
    for kind, sign in signs.items():
        share = max(1, have[kind] // size)
        picked |= (F.pmod(F.xxhash64(id_col, text_col), F.lit(share)) == 0) & sign
    chosen = docs.where(picked).limit(2 * documents)
    made = map_texts(chosen, rows, "half int, known boolean, features array<double>", id_col, text_col).collect()
    if not made:
        return PiiModel(None, {})
    x = np.array([r.features for r in made], float)
    y, half = np.array([r.known for r in made], float), np.array([r.half for r in made])
    trees, thresholds = {}, {}
    for k, kind in enumerate(KINDS):
        train, test = ((half == h) & (x[:, 0] == k) for h in (0, 1))
        if len(set(y[train])) < 2 or y[test].sum() < 20:
            continue
        judge = BoostedTrees(x[train], y[train])
        scores = judge.probability(x[test])
        order = np.argsort(-scores)
        right, score = y[test][order], scores[order]
        share = np.cumsum(right) / np.arange(1, len(right) + 1)
        good = np.flatnonzero((share >= precision) & np.append(score[1:] < score[:-1], True))
        if len(good):
            trees[kind], thresholds[kind] = judge, max(0.5, float(score[good[-1]] + np.append(score, 0)[good[-1] + 1]) / 2)
    return PiiModel(trees or None, thresholds)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, as in ``[EMAIL]``."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_pii(
    docs: DataFrame, model: PiiModel, redact: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, the number of base spans of each kind, a
    digest of them, all ``spans`` and, if asked for, the ``redacted`` text.

    Spans are ``kind:start:end`` in code points, the end exclusive, by kind
    and start, joined by commas. Null and empty texts have none. Whole texts
    are searched. Only ids and texts are read.
    """

    def rows(ids, texts):
        for i, text in zip(ids, (t.decode("utf-8", "replace") for t in texts)):
            base, found = model.spans(text)
            kinds = [kind for kind, _, _ in base]
            row = i, *map(kinds.count, KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(found)
            yield (*row, redacted(text, found)) if redact else row

    schema = f"{id_col} long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_texts(docs, rows, schema + ", redacted string" * redact, id_col, text_col)


def redact_documents(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """``docs`` with all spans in their texts replaced; null texts stay null."""

    def rows(texts):
        for text in (t.decode("utf-8", "replace") for t in texts):
            yield (redacted(text, model.spans(text)[1]),)

    found = add_columns(docs, rows, "_redacted string", text_col)
    return found.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.col("_redacted"))).drop("_redacted")


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
