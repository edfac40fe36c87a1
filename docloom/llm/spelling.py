"""Groups spelling variants: words that are one letter apart, led by the most frequent form.

Words one edit apart are found without comparing all words. Cut a word into two chunks:
an edit changes at most one of them, the other is found whole in the other word, at the
same place or one further. The part that may hold the edit is cut in two again, up to CUTS
times, until FREE letters are left of it; so a key stands for words that agree in all but
a few letters, and only those meet. Only one side gives its chunks; the other gives the grams
that lie where a chunk of an equally long or one letter shorter word can be.
"""

from __future__ import annotations

from math import ceil, log2, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import repeated_keys, written

#: Letters in which words that meet under one key may differ. With 90 letters in use, at most 90^2 equally long words meet.
FREE = 2
#: A word has at most 2^CUTS keys in each role; beyond FREE * 2^CUTS letters, its keys leave more letters free.
CUTS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2, misspell: int | None = 31) -> DataFrame:
    """Words (A-Z, a-z, U+00C0 to U+00FF; A-Z lowered) of at least ``shortest`` letters that occur ``least`` times: word, n.

    With ``misspell``, one in so many places loses a letter, chosen by a checksum of the
    doc_id and the word: misspellings with a known origin. A null doc_id counts as empty.
    """
    # a shorter word cannot grow, and the longest match is the whole run of letters
    found = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1)))
    words = docs.select("doc_id", found.alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))
    if misspell:
        h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
        at = (h % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(h % misspell == 0, cut).otherwise(F.col("word")).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def chunk_keys(words: DataFrame) -> DataFrame:
    """A row per key of each word: key, shift, word, n; shift 0 for its chunks, 1 for its grams against words one letter shorter.

    ``[low, high)`` is the part of the shorter word that may hold the edit, and ``high``
    lies ``shift`` further on in the longer word. Every step cuts that part in two and
    keeps one half in the key.
    """
    shortest = words.agg(F.min(F.length("word"))).first()[0] or 1
    size = F.length("word") - F.col("shift")
    rows = words.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1)))).where(size >= shortest)
    rows = rows.select("word", "n", "shift", F.xxhash64(size).alias("key"), F.lit(0).alias("low"), size.alias("high"))
    for _ in range(CUTS):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")

        def half(kept_from: Column, kept_to: Column, low: Column, high: Column) -> Column:
            kept = F.substring("word", kept_from + 1, kept_to - kept_from)
            return F.struct(F.xxhash64("key", low, kept).alias("key"), low.alias("low"), high.alias("high"))

        shift, low, high = F.col("shift"), F.col("low"), F.col("high")
        halves = F.array(half(low, middle, middle, high), half(middle + shift, high + shift, low, middle))
        whole = F.array(F.struct("key", "low", "high"))
        cut = F.explode(F.when(high - low > FREE, halves).otherwise(whole)).alias("part")
        rows = rows.select("word", "n", "shift", cut).select("word", "n", "shift", "part.*")
    return rows.select("key", F.col("shift").cast("tinyint").alias("shift"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) one inserted, deleted or replaced letter apart, both ways round: word, n, other, other_n."""
    dealt = chunk_keys(words).repartition("key").sortWithinPartitions("key")
    rows = written(dealt.mapInArrow(lambda batches: repeated_keys(batches, "key"), dealt.schema), "word-chunks")
    chunks = rows.where("shift = 0").select("key", "word", "n")
    grams = rows.select("key", "shift", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # equally long words meet in both roles; one order of them is enough
    met = chunks.join(grams.hint("merge"), "key").where("shift = 1 or word < other")
    pairs = met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    pairs = written(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """For each of ``words`` (word, n) the form it is a variant of: word, form, root, n, n_near, form_n.

    A word's form is its most frequent near word (ties: the first in code-point order), if
    that is at least ``times`` (2 or more) as frequent; else null. ``root`` is the last form reached
    from the word, itself if it has none. n_near counts its near words.
    """
    words = written(words, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("m"), "other"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = -F.col("best.m") >= times * F.col("n")
    near = near.select("word", "n_near", F.when(led, F.col("best.other")).alias("form"), F.when(led, -F.col("best.m")).alias("form_n"))
    near = written(near, "word-forms")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # each form is ``times`` as frequent as the one before, which bounds the steps; every round doubles them
    steps = log10(max(words.agg(F.max("n")).first()[0] or 1, 1)) / log10(times) + 1
    for _ in range(ceil(log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
