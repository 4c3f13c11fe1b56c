"""Client names in texts, whatever their case, spacing and punctuation.

All names form one index: a tree of words, in which each node is a dictionary
from the next word to the node below. Every text is split into words once and
followed down that tree from each word that begins some name, so the work
depends on the text and not on the number of clients, and no text ever meets
the table of clients.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from newsrank.functions.text import _col
from newsrank.sources.scratch import write_scratch

#: Legal forms that may end a name, as its words.
LEGAL_ENDINGS = ("s a s", "s a", "sas", "ltda", "ltd", "sa")
#: Names with fewer letters and digits occur in too many texts by chance.
LEAST_LETTERS = 4
#: Names sent to the tasks at a time, some 30 bytes each; more names mean more passes over the texts.
INDEX_NAMES = 500_000
#: Marks a node at which a name ends.
END = None

find_words = re.compile(r"[^\W_]+").findall


def words(text) -> Column:
    """The runs of letters or digits of ``text``, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"([\p{L}\p{N}]+)")), F.lower)


def searched_names(companies: DataFrame) -> DataFrame:
    """(client_id, name) of the clients of ``companies`` with a name to search
    for: its words, joined by a space, without the legal form at the end."""
    ending = F.lit(f" ({'|'.join(LEGAL_ENDINGS)})$")
    # A name begins after a blank here, so that one of a legal form alone ends up empty.
    name = F.ltrim(F.regexp_replace(F.concat(F.lit(" "), F.array_join(words("client_name"), " ")), ending, F.lit("")))
    letters = F.length(F.replace(name, F.lit(" "), F.lit("")))
    return companies.select("client_id", name.alias("name"), letters.alias("_letters")).where(F.col("_letters") >= LEAST_LETTERS).drop("_letters")


def name_tree(names: list[str]) -> dict:
    root: dict = {}
    for name in names:
        node = root
        for word in name.split(" "):
            node = node.setdefault(word, {})
        node[END] = name
    return root


def names_in(text: str | None, root: dict) -> Counter[str]:
    """How often each name of the tree begins in ``text``."""
    found = [w.lower() for w in find_words(text or "")]
    hits: Counter[str] = Counter()
    for start in [i for i, word in enumerate(found) if word in root]:
        node, at = root[found[start]], start + 1
        while node:
            if END in node:
                hits[node[END]] += 1
            node, at = node.get(found[at]) if at < len(found) else None, at + 1
    return hits


def name_hits(texts: DataFrame, names: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The rows of ``texts`` repeated for every name that a text of theirs holds.

    ``fields`` maps a name for the count to a text column, which is left out of
    the result; ``names`` has a column ``name`` (see ``searched_names``). Counts
    are places where the name begins, overlaps included. Up to ``INDEX_NAMES``
    names are sent to the tasks at once; beyond, the texts are read again for
    each further part of the index.
    """
    spark = texts.sparkSession
    keys = [f for f in texts.schema.fields if f.name not in fields.values()]
    schema = StructType([*keys, StructField("name", StringType()), *(StructField(f"{f}_hits", IntegerType()) for f in fields)])
    passed = texts.select(*[f.name for f in keys], *fields.values())
    distinct = write_scratch(names.select("name").distinct(), "names")
    parts = 1 + distinct.count() // INDEX_NAMES
    found = None
    for part in range(parts):
        block = distinct.where(F.pmod(F.xxhash64("name"), F.lit(parts)) == part).toArrow()["name"].to_pylist()
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            root = name_tree(sent.value)
            for batch in batches:
                rows, held = [], []
                for i, row in enumerate(zip(*(column.to_pylist() for column in batch.columns[len(keys) :]))):
                    hits = [names_in(text, root) for text in row]
                    for name in set().union(*hits):
                        rows.append(i)
                        held.append((name, *(h[name] for h in hits)))
                columns = list(zip(*held)) or [()] * (1 + len(fields))
                kept = batch.select(range(len(keys))).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(columns[0], pa.string()), *(pa.array(c, pa.int32()) for c in columns[1:])], schema.names
                )

        hits = passed.mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    return found


def client_mentions(articles: DataFrame, companies: DataFrame, links: DataFrame) -> DataFrame:
    """Every client and article that names it, and whether a link exists.

    ``articles`` and ``companies`` are the cleaned tables, ``links`` distinct
    candidate links. Clients with the same name get the same articles.
    """
    names = write_scratch(searched_names(companies), "searched-names")
    hits = name_hits(articles.select("article_id", "title_text", "body_text"), names, {"title": "title_text", "body": "body_text"})
    known = links.select("client_id", "article_id", F.lit(True).alias("linked"))
    return (
        hits.join(names, "name")
        .join(known, ["client_id", "article_id"], "left")
        .select("client_id", "article_id", "title_hits", "body_hits", F.coalesce("linked", F.lit(False)).alias("linked"))
    )
