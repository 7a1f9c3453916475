"""Language of whole texts by error-correcting output codes.

Every language gets a codeword of bits. For each bit, one binary classifier
over hashed letter n-grams tells the languages whose bit is 1 from the others.
A text's language is the one whose codeword is nearest to the bits predicted
for it, each bit weighted by its margin, so a few wrong bits do no harm. The
distance to the runner-up shows when a text could be either.

The classifiers are log-odds of n-gram counts. The counts come from all
labelled texts in one pass and are summed in Spark; only the table of counts,
``BUCKETS`` for each language, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcat.llm.words import slices

UNKNOWN = "und"
BUCKETS = 1 << 13
LENGTHS = (2, 3)
CODE_BITS = 15

# Letters keep a class each, A-Z as a-z; digits, signs and white space are all one class.
_CLASS = np.zeros(256, dtype=np.uint32)
_CLASS[0x80:] = np.arange(1, 129)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(129, 155)


def _grams(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram that holds a letter; texts are parted by a blank."""
    letters = _CLASS[np.frombuffer(b" " + b" ".join(found) + b" ", dtype=np.uint8)]
    row = np.repeat(np.arange(len(found)), [len(x) + 1 for x in found])
    buckets, rows = [], []
    for n in LENGTHS:
        code = np.full(len(letters) - n + 1, n, dtype=np.uint32)
        some = np.zeros(len(code), dtype=bool)
        for k in range(n):
            part = letters[k : len(letters) - n + 1 + k]
            code = code * np.uint32(2654435761) + part
            some |= part > 0
        code ^= code >> np.uint32(15)
        code = (code * np.uint32(2246822519)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        buckets.append(code[some])
        rows.append(row[: len(code)][some])
    return np.concatenate(buckets), np.concatenate(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a task's labelled texts, by language."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, found in slices(batch.column("text")):
            names, at = np.unique(langs[first : first + len(found)], return_inverse=True)
            bucket, row = _grams(found)
            counts = np.bincount(at[row] * BUCKETS + bucket, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, n in zip(names.tolist(), counts, strict=True):
                total[name] = total.get(name, 0) + n
    for name, n in total.items():
        at = np.flatnonzero(n)
        yield pa.record_batch({"lang": [name] * len(at), "bucket": at.astype(np.int32), "n": n[at].astype(np.int64)})


def codewords(languages: int, bits: int = CODE_BITS) -> np.ndarray:
    """One row of -1 and 1 for each language, picked from seeded random codes so that the nearest two lie far apart.

    Up to five languages get every way to part them in two, which is at most ``bits``.
    """
    if languages <= 5:
        parts = [[1] + [1 if code >> i & 1 else -1 for i in range(languages - 1)] for code in range(2 ** (languages - 1) - 1)]
        return np.array(parts, dtype=np.int8).reshape(-1, languages).T
    rng = np.random.default_rng(11)
    bits = max(bits, 4 * int(np.ceil(np.log2(languages))))

    def apart(code: np.ndarray) -> int:
        same = code.astype(np.int32) @ code.T
        np.fill_diagonal(same, -bits)
        return -int(same.max())

    codes = (rng.choice(np.array([-1, 1], dtype=np.int8), (languages, bits)) for _ in range(200))
    return max((c for c in codes if (np.abs(c.sum(axis=0, dtype=int)) < languages).all()), key=apart)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits: log-odds of bit 1

    def predict(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its score from 0 to 1 for each text."""
        bucket, row = _grams(found)
        n = np.maximum(np.bincount(row, minlength=len(found)), 1)
        margin = np.stack(
            [np.bincount(row, weights=w[bucket], minlength=len(found)) for w in self.weights.T], axis=1
        ) / np.sqrt(n)[:, None]
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        return chance.argmax(axis=1), chance.max(axis=1)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on all rows whose text and language are not null."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    counted = rows.mapInArrow(_count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"]) if languages else [], table["bucket"]] = table["n"]
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)  # each language weighs the same
    code = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 1), dtype=np.int8)
    if len(languages) > 1:
        ones, others = [
            (share.T @ (code == bit)) / (code == bit).sum(axis=0) for bit in (1, -1)
        ]
        weights = np.log(ones / others)
    else:
        weights = np.ones((BUCKETS, 1))
    return LanguageModel(languages, code, weights)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", ambiguous_below: float = 0.7
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, from the whole text alone.

    ``ambiguous`` marks a score below ``ambiguous_below``. A text that is null
    or has no letter gets ``und`` and score 0, and so does every text if the
    model knows no language. Columns of the new names are replaced; all others,
    repeated rows included, stay as they are.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("row"),
        F.col(text_col).alias("text"),
        has_letter(F.col(text_col)).alias("letter"),
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            letter = batch.column("letter").to_numpy(zero_copy_only=False)
            best, score = np.full(len(letter), -1), np.zeros(len(letter))
            for first, found in slices(batch.column("text")) if model.languages else ():
                part = slice(first, first + len(found))
                best[part], score[part] = model.predict(found)
            best[~letter], score[~letter] = -1, 0
            yield pa.record_batch(
                {"row": batch.column("row"), "lang_pred": pa.array(names[best], pa.string()), "score": score}
            )

    row_type = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(predict, f"row {row_type}, lang_pred string, score double")
    return found.select(
        *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)),
        "lang_pred",
        "score",
        (F.col("score") < ambiguous_below).alias("ambiguous"),
    )


def learnable(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for documents outside the held-out fold: those whose id, as text, has a CRC-32 not divisible by ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds != 0
