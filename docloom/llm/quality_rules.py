"""Rule-based quality filter with thresholds learnt from the documents themselves.

What is normal differs by language and source, so no cutoff is fixed. Each
statistic gets a quantile sketch per language and source; sketches merge, so
tasks build them on their own rows and small sources borrow the sketch of their
language. A document goes when a statistic lies far outside the middle half of
its group. Everything is built-in expressions: no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written

#: Judged statistics, with the least spread assumed for each; a group of clean texts has almost none of its own.
STATISTICS = {"word_length": 0.1, "symbol_share": 0.01, "capital_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.05}
#: Spreads (third quartile less first) that a value may lie outside the quartiles.
FENCE = 5.0
#: Sources with fewer documents use the sketch of their language.
LEAST_DOCUMENTS = 200
_SPACES = " \t\n\x0b\x0c\r"

#: Words inside runs of 8 words that occur twice or more in a text, from its word array `words`.
_REPEATED_WORDS = """
case when size(words) < 9 then 0L else
  transform(array(transform(words, w -> xxhash64(w))), h ->
    transform(array(transform(sequence(1, size(h) - 7), i -> xxhash64(slice(h, i, 8)))), runs ->
      case when size(array_distinct(runs)) = size(runs) then 0L else
        transform(array(sort_array(transform(runs, (run, at) -> struct(run, at)))), s ->
          transform(array(sort_array(array_distinct(flatten(filter(
              zip_with(s, slice(s, 2, size(s)), (a, b) -> if(a.run = b.run, array(a.at, b.at), null)), x -> x is not null))))), p ->
            aggregate(zip_with(p, slice(p, 2, size(p)), (a, b) -> cast(least(coalesce(b - a, 8), 8) as bigint)), 0L, (n, x) -> n + x)
          )[0]
        )[0]
      end
    )[0]
  )[0]
end
"""


def _count(text: str, characters: str) -> Column:
    """How many of ``characters`` are in the column ``text``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(texts: DataFrame) -> DataFrame:
    """Adds the counts and shares of the rules to ``texts``, which has a column ``text`` (null: empty)."""
    counted = (
        texts.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
        .withColumn("words", F.array_remove(F.split("text", "[ \\t-\\r]+"), ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.translate(line, _SPACES, "") != ""))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("word_chars", (F.length("text") - _count("text", _SPACES)).cast("bigint"))
        .withColumn("n_symbols", _count("text", "#*$%&|<>").cast("bigint"))
        .withColumn("n_capitals", _count("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
        .withColumn("n_repeat_words", F.expr(_REPEATED_WORDS))
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.withColumns(
        {
            "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "base_failed": F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"),
        }
    ).drop("text", "words", "lines", "n_lines", "n_capitals")


def learnt_thresholds(statistics: DataFrame) -> DataFrame:
    """The lowest and highest normal value of each statistic per lang and source."""
    sketch = {s: F.kll_sketch_agg_double(s, 800).alias(s) for s in STATISTICS}
    by_source = written(statistics.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch.values()), "quality-sketches")
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(s, 800).alias(f"{s}_in_lang") for s in STATISTICS))
    both = by_source.join(by_lang, "lang")
    limits = []
    for s, least in STATISTICS.items():
        own = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(s)).otherwise(F.col(f"{s}_in_lang"))
        low, high = (F.kll_sketch_get_quantile_double(own, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"{s}_low"), (high + reach).alias(f"{s}_high")]
    return both.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, keep_columns: bool = False) -> DataFrame:
    """The rules' verdict on every document of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 20 words, or over 30 % of the
    words in repeated runs of eight) and kept. With ``keep_columns`` the input row
    comes along as the struct ``row``.

    A null text is empty and fails. Null languages and sources form groups of their
    own. Repeated rows are judged each; a column of any other name passes through
    ``row`` untouched. No rows give no rows.
    """
    texts = docs.select(
        "doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
        *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")] if keep_columns else []),
    )
    statistics = written(text_statistics(texts), "quality-statistics")
    # documents that fail anyway do not shape what is normal; written, so that the join knows its size
    limits = written(learnt_thresholds(statistics.where("not base_failed")), "quality-thresholds")
    judged = statistics.join(limits, ["lang", "source"], "left")
    normal = F.lit(True)
    for s in STATISTICS:
        normal &= F.coalesce(F.col(s).between(F.col(f"{s}_low"), F.col(f"{s}_high")), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & normal).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *(["row"] if keep_columns else []),
    )
