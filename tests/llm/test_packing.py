import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorewright.llm.packing import VOCABULARY, WordTokenizer, first_fit_decreasing, pack_documents, packed_sequences
from scorewright.llm.storage import table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
# Made-up texts with marks, ligatures, odd spaces, special strings and one very long text.
ODD = [None, "", " ", "It's A  test\r\n\x1c  x́ ́y <|endoftext|>z İI ΑΣ ﬁ 12,5", "naïve 東京 🙂🙂", "word " * 300_000, "a" * 9000]


def whole_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pieces_hold_every_id_once(spark, request, which):
    folder = request.getfixturevalue(which)
    tokenizer = Tokenizer.from_file(PATH)
    want = Counter()
    for r in table(spark, folder, "documents").collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        for at in range(0, len(ids), 4096):
            want[(r.doc_id, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()), len(ids))] += 1
    got = packed_sequences(spark, folder).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length, r.padded_length))
    for pieces in sequences.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and {p for _, _, p in pieces} == {end if end & (end - 1) == 0 else 4096}


def test_word_by_word_ids_equal_whole_text_ids():
    tokenizer = WordTokenizer(PATH)
    for text in ODD[1:]:
        assert tokenizer.ids(text).tolist() + [2] == whole_ids(text)


def test_odd_rows_keep_their_ids(spark):
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, start string")
    back = defaultdict(dict)
    for r in pack_documents(docs, PATH).collect():
        back[r.doc_id][r.start] = r.ids
    for i, text in enumerate(ODD):
        pieces = back[i or None]
        assert [x for at in sorted(pieces) for x in pieces[at]] == whole_ids(text)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = [int(x) for x in np.random.default_rng(3).integers(1, 4097, 500)]
    room, want = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [4096] * (at == len(room))
        room[at] -= lengths[i]
        want[i] = at
    assert first_fit_decreasing(lengths, 4096)[0] == want


def test_copies_of_a_document_rarely_share_a_sequence(spark):
    docs = spark.createDataFrame([(i // 2, f"word{i // 2} " * 600) for i in range(6000)], "doc_id long, text string")
    places = defaultdict(set)
    for r in pack_documents(docs, PATH, checksums=True).where("start = 0").collect():
        places[r.doc_id].add(r.sequence_id)
    assert sum(len(p) == 1 for p in places.values()) < 60
