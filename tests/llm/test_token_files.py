import os
import random
import zlib

import numpy as np
import pyarrow.orc
import pytest
from tokenizers import Tokenizer

from scorewright.llm import token_files
from scorewright.llm.storage import table
from scorewright.llm.token_files import VOCABULARY, SpacedTokenizer, read_token_files, stored_documents, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
# Made-up texts with marks, white space of all kinds, special strings and one very long text.
ODD = [None, "", " ", "It's A  test\r\n\x1c  x́ ́y <|endoftext|>z İI ΑΣ ﬁ 12,5", "naïve 東京 🙂🙂", "a \n b\n\nc\x85 d　e ", "word, " * 100_000, "a" * 9000]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_word_by_word_ids_equal_whole_text_ids(whole, monkeypatch):
    rng, tokenizer = random.Random(4), SpacedTokenizer(PATH)
    texts = [t for t in ODD if t is not None] + ["".join(rng.choice(" \n\t.,'sab1é\x1cß)") for _ in range(rng.randrange(1, 14))) for _ in range(5000)]
    for _ in range(2):
        assert [[*i.tolist(), 2] for i in tokenizer.ids(texts)] == [whole(t) for t in texts]
        monkeypatch.setattr(token_files, "CACHED_WORDS", 10)


def test_each_distinct_word_is_encoded_once():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.characters = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.characters += sum(map(len, texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    tokenizer = SpacedTokenizer(PATH)
    tokenizer.tokenizer, tokenizer.merges = Counting(tokenizer.tokenizer), Counting(tokenizer.merges)
    text = "a word, twice\nand a word." + " a word, a word." * 50
    first, again = tokenizer.ids([text]), tokenizer.ids([text] * 3)
    assert [i.tolist() for i in again] == [first[0].tolist()] * 3
    assert tokenizer.merges.characters == len(" word twice a")
    assert tokenizer.tokenizer.characters == len("a" + "\nand" + ".,")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_documents_come_back_in_order(spark, request, whole, which):
    folder = request.getfixturevalue(which)
    start, want = 0, []
    for r in table(spark, folder, "documents").orderBy("doc_id").collect():
        ids = np.array(whole(r.text), dtype="<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, stored_documents(spark, folder).collect())) == want


def test_files_hold_odd_rows_in_ascending_order(spark, tmp_path, whole):
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, part string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(docs, f"{tmp_path}/files", PATH)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = sorted(read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [i or None for i in range(len(ODD)) for _ in (0, 1)]
    assert [r.ids for r in rows] == [whole(t) for t in ODD for _ in (0, 1)]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    files = sorted((tmp_path / "files/ids").glob("*.orc"))
    assert len(files) > 1
    stored = [x for f in files for x in pyarrow.orc.ORCFile(f).read(["doc_id"])["doc_id"].to_pylist()]
    assert [x or 0 for x in stored] == sorted(x or 0 for x in stored)
    chosen = read_token_files(spark, f"{tmp_path}/files", [3, 5])
    assert {r.doc_id for r in chosen.collect()} == {3, 5}
    assert "PushedFilters: [In(doc_id, [3,5])" in chosen._jdf.queryExecution().toString()


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/files", PATH)
    assert read_token_files(spark, f"{tmp_path}/files").count() == 0
