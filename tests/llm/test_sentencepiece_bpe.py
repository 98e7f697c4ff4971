"""Ids and texts equal those of the sentencepiece library."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from quotelink.llm.sentencepiece_bpe import PieceTable, encoded_documents, model_path

ODD = [
    "", " ", "   ", "a", "  two  spaces ", "tab\tand\nlines\n\n", "▁ mark ▁▁", "café é ﬁ",
    "\U0001f600 你好世界", "<s> </s> <0x41> <unk>", "a\x00b", "aaaaaaaaaaaaaaa" * 50, "returnreturn ababababa" * 9,
    "The quick brown fox; 1234567890 != 0.5e-7", "x" * 3001, "    def f(self):\n        return 1",
]


def test_matches_library_on_odd_and_random_texts():
    library, table = SentencePieceProcessor(model_file=model_path()), PieceTable(model_path())
    pick = random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    made = ["".join(pick.choices(pieces, k=pick.randint(1, 30))) for _ in range(3000)]
    made += ["".join(pick.choices("aetin os\né", k=pick.randint(1, 60))) for _ in range(3000)]
    texts = ODD + made
    ids, sizes = table.encode(texts)
    ends = sizes.cumsum()
    expected = library.encode(texts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, sizes)] == expected
    assert table.decode(ids, sizes) == [library.decode(i) for i in expected]


def test_bytes_that_are_no_text_decode_as_in_the_library():
    import numpy as np

    library, table = SentencePieceProcessor(model_file=model_path()), PieceTable(model_path())
    lists = [[table.byte_ids[b] for b in raw] for raw in (b"\xff\xfe", b"\xe4\xbda", b"\xf0\x9f\x98", b"ok\x80")]
    sizes = np.array([len(x) for x in lists])
    assert table.decode(np.concatenate(lists), sizes) == [library.decode(x) for x in lists]


def test_null_text_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b", "y"), (3, "", "z")], "doc_id int, text string, decoded string")
    rows = {r.doc_id: r for r in encoded_documents(docs, model_path()).collect()}
    assert rows[1].token_ids == [] and rows[1].decoded == "" and rows[3].decoded == ""
    assert rows[2].decoded == "a b"
    assert encoded_documents(docs.limit(0), model_path()).count() == 0
