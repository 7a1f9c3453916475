"""Phrases whose words keep together, mined from all texts of each language.

Every word of every text starts a suffix: itself and the next words up to the
longest phrase, within one piece of a sentence. Suffixes are sent to tasks by
their leading words, so that one task sees every suffix that starts alike. There a
multikey quicksort splits pointers to them into smaller, equal and larger ones,
word after word. The size of an equal part is the count of a phrase, and parts too
small for a frequent phrase are given up at once.

A leading word that would fill a good part of a task by itself, such as an article, is
told apart by the word after it as well, and so on; a whole suffix of that kind is dealt
out at random. What several tasks count in part is added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcat.llm.words import mix, slices
from playcat.session import checkpoint_dir

#: Text whose suffixes one task sorts, in bytes; some 60 bytes of memory for each word of six letters.
PART_BYTES = 8_000_000
#: Text from which a task makes suffixes at a time.
SLICE_BYTES = 4_000_000
#: Share of texts in which leading words are looked for that need splitting; no count depends on it.
SAMPLED = 1 / 64
#: Groups in which a language's phrases are ranked before all are.
SHARES = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK, _GAP = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP[[*b" \t"]] = True
_GAP |= _BREAK
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Arrow values that lie one after another in ``data``."""
    ends = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=ends[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _suffixes(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Distinct words (and languages), and for every word a column: its language, itself and the next ones.

    Columns hold places in the list of words plus one; 0 stands where the piece has ended.
    """
    langs = batch.column("lang").dictionary_encode()
    names = [x.encode() for x in langs.dictionary.to_pylist()]
    lang_of_row = langs.indices.to_numpy()
    for first, texts in slices(batch.column("text"), SLICE_BYTES):
        data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        inside = ~_GAP[data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))  # the last byte is a break, so edges come in pairs
        start, end = edge[::2], edge[1::2]
        if not len(start):
            continue
        words = _binary(data[inside], end - start).dictionary_encode()
        code = words.indices.to_numpy().astype(np.int32) + 1
        piece = np.cumsum(_BREAK[data])[start]
        row = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), start, side="right")
        columns = np.zeros((longest + 1, len(code)), dtype=np.int32)
        columns[0] = lang_of_row[first + row] + len(words.dictionary) + 1
        for k in range(longest):
            n = len(code) - k
            if n > 0:
                columns[k + 1, :n] = np.where(piece[:n] == piece[k:], code[k:], 0)
        yield words.dictionary.to_pylist() + names, columns


def _leading(words: list[bytes], columns: np.ndarray) -> Iterator[np.ndarray]:
    """For one leading word, then two and so on: a number for each suffix that depends on them and the language."""
    number = np.fromiter((crc32(w) for w in words), dtype=np.uint64, count=len(words))
    number = np.append(np.uint64(0), number + np.uint64(1))
    so_far = number[columns[0]]
    for column in columns[1:]:
        so_far = mix(so_far * _FACTOR + number[column])
        yield so_far


def _count_leading(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, columns in _suffixes(batch, longest):
                for depth, leading in enumerate(_leading(words, columns)):
                    found, n = np.unique(leading, return_counts=True)
                    again = (n > 1) | (depth == 0)
                    yield pa.record_batch({"leading": found[again].view(np.int64), "depth": np.full(again.sum(), depth), "n": n[again]})

    return run


def _send(longest: int, parts: int, common: np.ndarray):
    """Suffixes in one row for each part that they go to: its number, words, how many leading words chose it, columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, columns in _suffixes(batch, longest):
                chosen = np.zeros(columns.shape[1], dtype=np.uint64)
                used = np.zeros(columns.shape[1], dtype=np.uint8)  # 0: not chosen yet
                for depth, leading in enumerate(_leading(words, columns), 1):
                    new = (used == 0) & ~np.isin(leading, common)
                    chosen[new], used[new] = leading[new], depth
                dealt = used == 0
                chosen[dealt], used[dealt] = mix(np.flatnonzero(dealt).astype(np.uint64)), longest + 1
                part = (chosen % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                present, first = np.unique(part[order], return_index=True)
                for number, at in zip(present.tolist(), np.split(order, first[1:]), strict=True):
                    codes, own = np.unique(columns[:, at], return_inverse=True)
                    if codes[0] != 0:  # keep 0 for the end of a piece
                        codes, own = np.append(0, codes), own + 1
                    own = own.reshape(len(columns), -1).astype(np.uint16 if len(codes) < 1 << 16 else np.uint32)
                    yield pa.record_batch(
                        {
                            "part": pa.array([number], pa.int32()),
                            "words": pa.array([b"\n".join(words[c - 1] for c in codes[1:].tolist())], pa.binary()),
                            "used": pa.array([used[at].tobytes()], pa.binary()),
                            "columns": pa.array([own.tobytes()], pa.binary()),
                        }
                    )

    return run


def equal_parts(columns: np.ndarray, used: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of suffixes: (one of them, number of leading words, how many start with the same ones).

    Each step splits pointers at one word into smaller, equal and larger ones; equal
    ones go on to the next word. Parts of fewer than ``least`` are given up, unless
    they may hold leading words whose suffixes were split over tasks: more than
    their own number of them was ``used`` to choose the task.
    """
    todo = [(np.arange(columns.shape[1], dtype=np.int32), 0)]
    while todo:
        at, depth = todo.pop()
        values = columns[depth][at]
        pivot = values[len(at) // 2]
        equal = at[values == pivot]
        for part in (at[values < pivot], at[values > pivot], equal) if len(equal) < len(at) else (equal,):
            if len(part) == 0 or len(part) < least and not (used[part] > depth).any():
                continue
            if part is not equal:
                todo.append((part, depth))
            elif pivot != 0:
                if len(part) >= least or used[part[0]] > depth:
                    yield int(part[0]), depth, len(part)
                if depth + 1 < len(columns):
                    todo.append((part, depth + 1))


def _count(longest: int, least: int):
    """Count the phrases of all suffixes that came to this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, pieces, used = [], [], []
        for batch in batches:
            for words, chose, columns in zip(batch.column("words"), batch.column("used"), batch.column("columns"), strict=True):
                data = np.frombuffer(words.as_py() + b"\n", dtype=np.uint8)
                ends = np.flatnonzero(data == ord("\n"))
                lists.append(_binary(data[data != ord("\n")], np.diff(ends, prepend=-1) - 1))
                used.append(np.frombuffer(chose.as_py(), dtype=np.uint8))
                codes = columns.as_py()
                wide = len(codes) == 4 * (longest + 1) * len(used[-1])
                pieces.append(np.frombuffer(codes, dtype=np.uint32 if wide else np.uint16).reshape(longest + 1, -1))
        if not pieces:
            return
        words = pa.concat_arrays(lists).dictionary_encode()
        same = words.indices.to_numpy() + 1
        columns = np.empty((longest + 1, sum(map(len, used))), dtype=np.int32)
        known = filled = 0
        for i, own in enumerate(pieces):
            columns[:, filled : filled + own.shape[1]] = np.append(0, same[known : known + len(lists[i])])[own]
            known, filled = known + len(lists[i]), filled + own.shape[1]
            pieces[i] = None  # its memory is needed for the next
        del lists
        names = words.dictionary
        found = list(equal_parts(columns, np.concatenate(used), least))
        for first in range(0, len(found), 10_000):
            some = found[first : first + 10_000]
            texts = [[names[c - 1].as_py().decode() for c in columns[: depth + 1, at].tolist()] for at, depth, _ in some]
            yield pa.record_batch({"lang": [t[0] for t in texts], "phrase": [" ".join(t[1:]) for t in texts], "n": pa.array([n for _, _, n in some], pa.int64())})

    return run


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language, if ``least`` times: lang, phrase, n.

    ``A``-``Z`` count as small letters. Texts fall into pieces at ``.,;:!?`` and line
    breaks, and pieces into words at spaces and tabs; phrases lie within a piece, and
    may overlap. The empty phrase has the number of all words. A null language is
    ``und``; a null text has no words.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    sample = texts.sample(min(1.0, max(SAMPLED, PART_BYTES / max(size, 1))), seed=1)
    leading = sample.mapInArrow(_count_leading(longest), "leading bigint, depth bigint, n bigint").groupBy("leading").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("depth") == 0, F.col("n"))).alias("words")
    ).checkpoint()
    words = leading.agg(F.sum("words")).first()[0] or 0
    # At most 4 * parts * longest numbers pass, whatever the texts hold.
    common = leading.where(F.col("n") * 4 * parts > words).select("leading").toPandas()["leading"]
    common = common.to_numpy(dtype=np.int64).view(np.uint64)
    sent = texts.mapInArrow(_send(longest, parts, common), "part int, words binary, used binary, columns binary")
    counted = sent.repartition(parts, "part").mapInArrow(_count(longest, least), "lang string, phrase string, n bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def mine_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30, top: int = 2000, inside: int = 80
) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    A phrase of two to ``longest`` words that occurs ``a`` times, ``least`` or more, is
    cut in two; with ``l`` and ``r`` occurrences of the halves its score is two million
    times ``a / (l + r)``, rounded down. The cut with the lowest score counts, the
    first of equal ones. A phrase inside a longer one that occurs at least ``inside`` per cent
    as often is left out. Ranks go by score, then ``a``, then the phrase in byte order.

    The result has lang, rank, phrase, a, l, r, n (all words of the language) and score.
    See ``count_phrases`` for what words are. An empty table gives an empty one.
    """
    counts = count_phrases(docs, text_col, lang_col, longest, least).checkpoint()
    phrases = counts.where("phrase <> ''")
    candidates = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where("size(w) > 1")
    cuts = candidates.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(w, 1, k), ' ')").alias("first"), F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("rest"),
    )
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    within = F.expr(
        """flatten(transform(sequence(2, size(w) - 1),
        m -> transform(sequence(1, size(w) - m + 1), s -> array_join(slice(w, s, m), ' '))))"""
    )
    longer = candidates.where("size(w) > 2").select("lang", F.explode(within).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]

    def first_of(rows: DataFrame, *groups) -> DataFrame:
        best = Window.partitionBy(*groups).orderBy(*order)
        return rows.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)

    # A language's phrases are ranked in SHARES groups first, so that one task ranks only the best of each.
    ranked = first_of(first_of(alone, "lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "lang")
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
