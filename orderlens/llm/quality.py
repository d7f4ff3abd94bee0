"""Filtering documents by thresholds that each language and source sets for itself.

Fixed cut-offs treat a forum like an encyclopedia.  Here a document is compared
with others of its language and source: for each measure the group's quartiles
give a usual range, and documents far outside it are rejected.  Quartiles come
from quantile sketches, one for each source and language.  Sketches can be
merged, so a group with few documents takes the range of its whole language,
and a rare language that of all documents.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import keep

BLANK = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Up to this many values a sketch is exact; beyond, its quantiles are off by about 0.2 % in rank.
SKETCH_SIZE = 4096
#: Groups with fewer documents than this take the range of their language or of all documents.
LEAST_GROUP = 200
#: How many interquartile ranges a value may lie beyond the quartiles.
REACH = 5.0
#: The measures, each with the least interquartile range that is assumed, as nearly equal texts have none.
MEASURES = {"word_length": 0.4, "symbol_share": 0.02, "line_repeats": 0.1, "word_repeats": 0.08}


def text_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with counts of each whole text; a null text counts as empty.

    n_words: runs of characters other than ASCII white space.  word_chars: their
    code points.  n_symbols: characters of ``SYMBOLS``.  n_lines: lines with a
    word.  n_dup_lines: those equal to an earlier one.  n_repeat_words: words in
    any window of three words that occurs twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(BLANK)) != "")
    counts = documents.select(
        "doc_id", "lang", "source", F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
        F.transform(lines, lambda s: F.xxhash64(s)).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, f"{SYMBOLS}+", ""))).cast("long").alias("n_symbols"))
    counts = counts.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "words": F.transform("words", lambda w: F.xxhash64(w))})
    # Each step below names its column at least twice, so that Spark makes it once and not within the next.
    words, windows, places = F.col("words"), F.col("windows"), F.col("places")
    counts = counts.withColumn("windows", F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    counts = counts.withColumn("windows", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place"))))))
    repeated = F.filter(windows, lambda w, i: (w["window"] == F.get(windows, i - 1)["window"])
                        | (w["window"] == F.get(windows, i + 1)["window"]))
    counts = counts.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["place"])))
    covered = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
    return counts.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).alias("n_repeat_words"))


def with_measures(counts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and the measures that are compared within groups."""
    return counts.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS)
                       | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_share": F.try_divide("n_symbols", "n_words"),
        "line_repeats": F.try_divide("n_dup_lines", "n_lines"),
        "word_repeats": F.try_divide("n_repeat_words", "n_words")})


def usual_ranges(measured: DataFrame) -> DataFrame:
    """The least and greatest usual value of each measure: (lang, source, <measure>_low, <measure>_high).

    One sketch for each language, source and measure is made from all documents
    that did not fail the basic rules.  Every group of ``measured`` has a row;
    its bounds are null if no document at all passed.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("n"),
        *(F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m)), F.lit(SKETCH_SIZE)).alias(m)
          for m in MEASURES))
    groups = keep(groups, "quantile-sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.where("n > 0").groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(
            F.sum("n").alias("wide_n"), *(F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in MEASURES))

    def widened(narrow: DataFrame, wide: DataFrame, condition: Column | None) -> DataFrame:
        few = F.col("n") < LEAST_GROUP
        joined = narrow.join(wide, condition, "left") if condition is not None else narrow.crossJoin(wide)
        return joined.select("lang", "source", F.when(few, F.col("wide_n")).otherwise(F.col("n")).alias("n"),
                             *(F.when(few, F.col(f"wide_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES))

    groups = widened(groups, merged("lang"), F.col("lang").eqNullSafe(F.col("of_lang")))
    groups = widened(groups, merged(), None)
    bounds = {}
    for measure, least in MEASURES.items():
        first, third = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(third - first, F.lit(least))
        bounds |= {f"{measure}_low": first - reach, f"{measure}_high": third + reach}
    return groups.select("lang", "source", *(F.when(F.col("n") > 0, b).alias(name) for name, b in bounds.items()))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Which documents to keep: (doc_id, the counts of ``text_counts``, base_failed, kept).

    ``documents`` has doc_id, text, lang and source; other columns are not read.
    A document fails the basic rules with fewer than 50 words, or if more than
    half of its words lie in repeated windows.  Of the others those are kept
    whose measures all lie in the usual range of their language and source.
    Null languages and sources are groups of their own.  Repeated rows are
    judged alike.
    """
    measured = keep(with_measures(text_counts(documents)), "text-counts")
    ranges = keep(usual_ranges(measured), "usual-ranges").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for measure in MEASURES:
        usual &= F.col(measure).between(F.col(f"{measure}_low"), F.col(f"{measure}_high"))
    return measured.join(ranges, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))
