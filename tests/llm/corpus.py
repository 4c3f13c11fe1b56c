"""Small document tables, made up for the tests."""

import random


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "and"]) if pick.random() < 0.3 else f"w{pick.randrange(4000)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, blanks, one very long text, repeated texts and near copies."""
    long = prose(1, 30_000)
    passage = prose(2, 60)
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two"), (6, long), (7, long),
        (8, f"{prose(3, 40)} {passage} {prose(4, 30)}"), (9, f"{prose(5, 25)}\n{passage}\n{prose(6, 10)}"),
        (10, passage), (11, passage + " end"), (12, passage), (13, passage.replace("w", "W")),
        (14, " ".join(["again and again"] * 30)), (15, "é ü ß x"), (16, "a" * 5000), (17, None),
    ]
    near = prose(7, 300).split()
    for i in range(20, 60):
        near[(i * 37) % 300] = f"edit{i % 7}"
        rows.append((i, " ".join(near)))
    return rows


def table(spark, rows):
    """With extra columns whose names clash with the operators' own."""
    schema = "doc_id long, text string, id string, key string, fingerprint string, first int, lang string"
    return spark.createDataFrame([(i, t, "x", "x", "x", 0, None) for i, t in rows], schema).repartition(3)
