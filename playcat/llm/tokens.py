"""Token ids of whole texts and back, for tokenizers that treat every word by itself.

The tokenizers library takes some ten microseconds for each word it is given,
and a large corpus repeats most of its words. So texts are split into words, a
table of distinct words takes each to the library once, and the ids come back to
the words' positions by array operations. Every Spark worker process keeps such
a table from task to task. Decoding joins ids with the table of the tokenizer's
pieces, whose size the vocabulary fixes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcat.llm.words import Words, words_of

#: Words whose ids a worker keeps, some 30 bytes each; beyond that it starts again with none.
KEPT_WORDS = 700_000
#: Texts decoded at a time, to bound the list of their pieces.
DECODED_ROWS = 200


class WordEncoder:
    """Ids of words by the tokenizers library, which sees each distinct word once."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart, joined = self._ids(["a", "B", " \t\n\v\f\r"]), self._ids(["a \t\n\v\f\rB"])
        if sum(apart, []) != joined[0] or apart[2]:
            raise ValueError(f"{tokenizer_file} does not encode words apart from the white space around them")
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted
        self.first = self.length = np.zeros(0, dtype=np.int32)  # of each word's ids in ids
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        data = words.data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
        found = self._ids(texts)
        length = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        first = (len(self.ids) + np.cumsum(length) - length).astype(np.int32)
        self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(length.sum())))
        hashes, first, length = (np.append(a, b) for a, b in ((self.hashes, hashes), (self.first, first), (self.length, length)))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.length = hashes[order], first[order], length[order]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and where each text's ids begin, with the end of the last."""
        hashes, at, word = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            self._learn(words, hashes[new], at[new])
            place = np.searchsorted(self.hashes, hashes)
        length = self.length[place][word]
        end = np.cumsum(length)
        ids = self.ids[np.repeat(self.first[place][word] - end + length, length) + np.arange(length.sum())]
        return ids, np.append(0, end)[words.word_at]


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder for the file; Spark reuses worker processes, and so the words it has met."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def ids_with_end(found: tuple[np.ndarray, np.ndarray], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's."""
    ids, edge = found
    return np.insert(ids, edge[1:], end_id), edge + np.arange(len(edge))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text and ``end_id``, cut into pieces of ``longest`` ids where there are more.

    Returns ``id_col``, ``piece`` (int, from 0), ``start`` (long, the text's ids
    before the piece), ``length`` (long) and ``ids`` (binary, little-endian
    unsigned 32-bit). Every text is encoded whole. A null or empty one is just
    ``end_id``; null and repeated ids are kept as they are.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file)
        for batch in batches:
            for words in words_of(batch.column("text")):
                ids, edge = ids_with_end(known.encode(words), end_id)
                size = np.diff(edge)
                pieces = -(-size // longest)
                row = np.repeat(np.arange(words.rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * longest
                length = np.minimum(size[row] - start, longest)
                offsets = np.append(edge[row] + start, edge[-1]).astype(np.int64) * 4
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                yield pa.record_batch(
                    {
                        "id": batch.column("id").take(pa.array(words.first_row + row)),
                        "piece": piece.astype(np.int32),
                        "start": start.astype(np.int64),
                        "length": length.astype(np.int64),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), data]
                        ),
                    }
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids binary"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
    return found.withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids`` (array of int), a row for each row of ``docs``.

    A null or empty text has no ids; null and repeated ids of rows are kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file)
        for batch in batches:
            for words in words_of(batch.column("text")):
                ids, edge = known.encode(words)
                found = pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch({"id": batch.column("id").slice(words.first_row, words.rows), "ids": found})

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {kind}, ids array<int>")
    return found.withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the pieces of the ids, special ones too, joined by a space as the library does without a decoder.

    Ids outside the vocabulary are left out. Null ids give a null text. A column
    named ``text_col`` is replaced; all others are kept.
    """

    others = [c for c in encoded.columns if c != text_col]
    rows = encoded.select(F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("row"), F.col(ids_col).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_file).tokenizer
        if tokenizer.decoder is not None:
            raise ValueError(f"{tokenizer_file} joins pieces by a decoder of its own")
        pieces = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        for batch in batches:
            for begin in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(begin, DECODED_ROWS)
                texts = [None if x is None else " ".join([pieces[i] for i in x if i in pieces]) for x in part.column("ids").to_pylist()]
                yield pa.record_batch({"row": part.column("row"), "text": pa.array(texts, pa.string())})

    found = rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return found.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)), F.col("text").alias(text_col))
