from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from playcat.llm.packing import pack, plan_sequences
from playcat.llm.records import frame, read_chosen, read_records, unframe, write_records
from playcat.llm.tokens import decode_ids, encode_texts, token_pieces


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = [None, "", "  ", "It's 12,5 % – naïve ÉTÉ x é ́a", "a<|endoftext|>b <|ENDOFTEXT|>", "ΟΔΟΣ ΣΑΣ y 你好 😀", "w" * 9000]


def test_pieces_join_to_the_ids_of_the_library(spark, invented_docs, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [*invented_docs, *((1000 + i, text) for i, text in enumerate(ODD_TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    pieces = defaultdict(list)
    for r in sorted(token_pieces(docs, tokenizer_file, 1, 64).collect()):
        assert (r.piece, r.start) == (len(pieces[r.doc_id]), 64 * r.piece)
        assert r.length * 4 == len(r.ids) <= 256
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    assert all(len(p) == 64 for found in pieces.values() for p in found[:-1])
    for doc_id, text in rows:
        assert np.concatenate(pieces[doc_id]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_every_piece_has_a_place_without_gaps(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([1, 7, 4096, 2049, rng.randint(1, 4096), rng.randint(1, 600)]), i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "id int, length bigint, offset int").repartition(4)
    found = pack(pieces, ["id"]).collect()
    assert sorted((r.id, r.length) for r in found) == [(i, n) for i, n, _ in rows]
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert pack(pieces.limit(0), ["id"]).count() == 0
    with pytest.raises(ValueError):
        pack(pieces.selectExpr("id", "length + 1 length"), ["id"])


def decreasing_best_fit(lengths, capacity):
    room = []
    for x in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= x]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - x)
    return len(room)


@pytest.mark.parametrize("low,high", [(1, 4096), (1000, 2200), (900, 1500), (1, 300), (2049, 4096)])
def test_no_more_sequences_than_plain_best_fit(low, high):
    rng = random.Random(high)
    lengths = [rng.randint(low, high) for _ in range(3000)]
    counts = {x: lengths.count(x) for x in set(lengths)}
    plan = plan_sequences(counts, 4096)
    assert not any(plan.left.values())
    assert plan.sequences <= decreasing_best_fit(lengths, 4096) * 1.005 + 1


def test_encoding_and_decoding_as_the_library_does(spark, invented_docs, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [*invented_docs, *((1000 + i, text) for i, text in enumerate(ODD_TEXTS)), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).collect()
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in rows}
    assert {r.doc_id: r.ids for r in found} == ids
    assert {r.doc_id: r.text for r in found} == {i: tokenizer.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    odd = spark.createDataFrame([(None,), ([320, 99_999_999],)], "ids array<int>")
    assert {r.text for r in decode_ids(odd, tokenizer_file).collect()} == {None, tokenizer.id_to_token(320)}


def test_records_come_back_in_order(spark, invented_docs, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame([*invented_docs, (3, "again")], "doc_id int, text string").repartition(3)
    write_records(docs, str(tmp_path), tokenizer_file, end_id=1)
    start = 0
    found = read_records(spark, str(tmp_path)).orderBy("start").collect()
    expected = sorted([*invented_docs, (3, "again")], key=lambda r: (r[0], r[1] or ""))
    assert len(found) == len(expected)
    for r, (doc_id, text) in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)
    index = spark.read.parquet(f"{tmp_path}/index")
    some = read_chosen(spark, str(tmp_path), index.where("doc_id in (2, 9)")).collect()
    assert sorted((r.doc_id, bytes(r.ids)) for r in some) == [(r.doc_id, bytes(r.ids)) for r in found if r.doc_id in (2, 9)]
    write_records(docs.limit(0), f"{tmp_path}/empty", tokenizer_file, end_id=1)
    assert read_records(spark, f"{tmp_path}/empty").count() == 0


def test_damage_is_noticed():
    data = frame(7, np.arange(5), 2)
    assert unframe(data + b"\n", 0)[0] == 7
    for at in range(len(data)):
        with pytest.raises(ValueError):
            unframe(data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :], 0)


def test_confusable_words_keep_their_own_ids(spark, confusable_words, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame(list(enumerate(confusable_words)), "doc_id int, text string").coalesce(1)
    found = {r.doc_id: r.ids for r in encode_texts(docs, tokenizer_file).collect()}
    assert found == {i: tokenizer.encode(w, add_special_tokens=False).ids for i, w in enumerate(confusable_words)}
