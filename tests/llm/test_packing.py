import os
import random
import zlib

import numpy as np
import pytest

from convene.llm.packing import fill_sequences, pack


@pytest.mark.parametrize("seed", range(5))
def test_patterns_use_every_piece_once(seed):
    pick = random.Random(seed)
    counts = {pick.randint(1, 1024): pick.randint(1, 3000) for _ in range(60)}
    patterns = fill_sequences(counts)
    used = dict.fromkeys(counts, 0)
    for times, taken in patterns:
        assert times > 0 and sum(length * n for length, n in taken.items()) <= 1024
        for length, n in taken.items():
            used[length] += times * n
    assert used == counts


def test_the_fullest_combination_is_chosen():
    assert fill_sequences({600: 1, 500: 1, 300: 1, 124: 1}) == [(1, {600: 1, 300: 1, 124: 1}), (1, {500: 1})]
    assert fill_sequences({}) == []


def test_packed_tokens_are_those_of_the_tokenizer(odd_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack(odd_documents, path, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in {(r["doc_id"], r["text"]) for r in odd_documents.select("doc_id", "text").collect()}:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = rows[rows.doc_id == doc].sort_values("start").drop_duplicates("start")
        assert [i for ids in own.ids for i in ids] == expected
        assert set(own.doc_tokens) == {len(expected)}
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows.itertuples())
    placed = rows.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 1024
