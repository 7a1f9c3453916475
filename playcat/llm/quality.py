"""Quality rules whose thresholds follow each language and source instead of being fixed.

Every text is measured once, by built-in functions alone. Quantile sketches of the
measures are built per language and source; being mergeable, they are combined
before the shuffle, so a source with a third of all documents costs one sketch
per task. The thresholds read from them are joined back to the measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcat.session import checkpoint_dir

SPACE = " \t\n\v\f\r"
_SPACES = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Texts with fewer words, or more of them in repeated runs, fail before any threshold is asked.
LEAST_WORDS, MOST_REPEATED_PER_CENT = 50, 50
#: Sources with fewer texts in a language take the thresholds of the language.
LEAST_TEXTS = 100
#: A threshold lies this many quarter spreads (median to quartile) from the median.
SPREADS = 6
#: What is compared with thresholds: expression, least quarter spread, and whether low values count as well.
RATIOS = {
    "word_length": ("word_chars / n_words", 0.25, True),
    "symbols_per_word": ("n_symbols / n_words", 0.03, False),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.02, False),
    "repeated_share": ("n_repeat_words / n_words", 0.05, False),
}


def _covered(starts: Column, width: int) -> Column:
    """Number of places covered by runs of ``width`` from each of these ascending starts."""
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(so_far: Column, start: Column) -> Column:
        end = start.cast("bigint") + width
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(start, so_far["end"])).alias("n"))

    return F.aggregate(starts, none, add, lambda so_far: so_far["n"])


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add MEASURES (long) of the whole text to ``docs``; the text itself is left out.

    ``n_words`` counts words, runs of anything but white space; ``word_chars`` their
    characters; ``n_symbols`` the characters ``#*$%&|<>``; ``n_dup_lines`` lines with a
    word that equal an earlier line; ``n_repeat_words`` the words in runs of three
    that the text holds twice or more. A null text has none of them.

    Repeated runs are found by sorting: first a 64-bit number for each run, whose
    upper bits are a hash and whose lower bits are its place, then the text of those
    runs only whose hash comes twice. So long texts take no more than a sort.
    """
    keep = [c for c in docs.columns if c not in (text_col, *MEASURES)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    shown = F.btrim(text, F.lit(SPACE))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep), F.lit(0).alias("_")).alias("kept"),
        F.when(shown == "", F.array().cast("array<string>")).otherwise(F.split(shown, _SPACES)).alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        with_word.alias("lines"),
    )
    words, runs, pairs, named, bits = (F.col(c) for c in ("words", "runs", "pairs", "named", "bits"))
    places = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    below = F.expr("shiftleft(1L, bits) - 1")

    def numbered(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseOR(below) - below + i

    def place(j: Column) -> Column:
        return F.get(runs, j).bitwiseAND(below).cast("int")

    def text_of(i: Column) -> Column:
        return F.struct(F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("text"), i.alias("i"))

    # Places in the sorted numbers whose hash is also that of the next.
    hash_twice = F.filter(places, lambda j: F.call_function("shiftrightunsigned", F.get(runs, j).bitwiseXOR(F.get(runs, j + 1)), bits) == 0)
    found = F.array_distinct(F.flatten(F.transform(pairs, lambda j: F.array(place(j), place(j + 1)))))

    def text_twice(run: Column, j: Column) -> Column:
        beside = [F.coalesce(F.get(named, at)["text"] == run["text"], F.lit(False)) for at in (j - 1, j + 1)]
        return beside[0] | beside[1]

    return (
        split.withColumn("bits", F.length(F.bin(F.size(words))))
        .withColumn("runs", F.sort_array(F.transform(places, numbered)))
        .withColumn("pairs", hash_twice)
        .withColumn("named", F.sort_array(F.transform(found, text_of)))
        .select(
            *(F.col(f"kept.`{c}`") for c in keep),
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            _covered(F.sort_array(F.transform(F.filter(named, text_twice), lambda run: run["i"])), 3).alias("n_repeat_words"),
        )
    )


def _thresholds(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest and highest value of each ratio that is still usual, from the sketches of each row."""
    found = []
    for name, (_, least, both_ways) in RATIOS.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(rank)) for rank in (0.25, 0.5, 0.75))
        # Each side is set by the other half, so unusual values may fill nearly half a source and still stand out.
        found.append((middle + SPREADS * F.greatest(middle - low, F.lit(least))).alias(f"{name}_most"))
        if both_ways:
            found.append((middle - SPREADS * F.greatest(high - middle, F.lit(least))).alias(f"{name}_least"))
    return rows.select(*keys, "n", *found)


def usual_ranges(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Thresholds of every language and source of measured texts: the two columns and ``<ratio>_most`` or ``_least``."""
    ratios = measured.select(lang_col, source_col, *(F.expr(of).cast("double").alias(name) for name, (of, _, _) in RATIOS.items()))
    sketches = ratios.groupBy(lang_col, source_col).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATIOS)
    ).checkpoint()
    whole = sketches.groupBy(lang_col).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATIOS))
    by_source = _thresholds(sketches, [lang_col, source_col])
    by_language = _thresholds(whole, [F.col(lang_col).alias("_lang")]).drop("n")
    names = [c for c in by_language.columns if c != "_lang"]
    by_language = by_language.select("_lang", *(F.col(c).alias(f"_{c}") for c in names))
    joined = by_source.join(by_language, F.col(lang_col).eqNullSafe(F.col("_lang")))
    enough = F.col("n") >= LEAST_TEXTS
    return joined.select(lang_col, source_col, *(F.when(enough, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in names))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Measures of every text and whether to keep it: id, MEASURES, ``base_failed``, ``kept`` and ``unusual``.

    ``base_failed`` is true for texts with fewer than LEAST_WORDS words, or more than
    MOST_REPEATED_PER_CENT of them in repeated runs. The others are compared with what
    is usual in their language and source; ``unusual`` names the first ratio of RATIOS
    outside its range, else null, and such a text is not kept.

    Every row gets one, repeated rows and null ids too. A null language or source is
    one of its own. An empty table gives an empty one. Other columns are left out.
    """
    checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    # The texts are measured once; both the thresholds and the verdicts read the small table of measures.
    measured = measure_texts(named).checkpoint()
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PER_CENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", base_failed)
    ranges = usual_ranges(measured.where("not base_failed"))
    ranges = ranges.withColumnRenamed("lang", "_lang").withColumnRenamed("source", "_source")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    outside = [
        F.when(F.expr(f"n_words > 0 and {of} > {name}_most" + (f" or n_words > 0 and {of} < {name}_least" if both_ways else "")), name)
        for name, (of, _, both_ways) in RATIOS.items()
    ]
    judged = measured.join(ranges, same, "left").withColumn("unusual", F.when(~F.col("base_failed"), F.coalesce(*outside)))
    return judged.select(F.col("id").alias(id_col), *MEASURES, "base_failed", (~F.col("base_failed") & F.col("unusual").isNull()).alias("kept"), "unusual")
