import hashlib
import os
import random

from llm.corpus import odd_rows, table
from newsrank.llm.prefix_bpe import encode_documents, encoder


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_on_random_texts():
    model, pick = encoder(model_file()), random.Random(5)
    letters = "aaaabbcdethinrsoué  \n\t▁.,()0129ßж你\U0001F600́\x00"
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(5000)]
    texts += ["", " ", "  a  b ", "\n\n x\n", "a" * 3000, "ab" * 2000, "▁", "x▁▁y"]
    assert [model.encode(t) for t in texts] == model.processor.encode(texts)


def test_documents_equal_the_library(spark, odd_dir):
    library = encoder(model_file()).processor
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    for rows in (odd_rows(), stored):
        got = encode_documents(table(spark, rows), model_file()).collect()
        assert len(got) == len(rows)
        texts = dict(rows)
        for r in got:
            ids = library.encode(texts[r.doc_id] or "")
            decoded = library.decode(ids)
            assert (r.ids, r.n_tokens, r.decoded) == (ids, len(ids), decoded)
            assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_documents(table(spark, []), model_file()).count() == 0
