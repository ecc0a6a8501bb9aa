"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.expressions import WHITE_SPACE, let, words
from streamstats.llm.storage import stored

SYMBOLS = "#*$%&|<>"

#: The adaptive measures, each with the least spread it is given: texts that differ by less are alike.
LEAST_SPREAD = {"symbols_per_word": 0.05, "chars_per_word": 1.0, "repeated_lines": 0.01, "upper_case": 0.05}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_window_words(tokens: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that the text holds twice or more.

    Hashed runs are sorted with their positions, so that equal runs are neighbours; the
    repeated positions, sorted again, are then measured as overlapping spans.
    """
    def run(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(tokens, i + j) for j in range(window)]).alias("h"), i.alias("i"))

    def repeated(runs: Column) -> Column:
        def has_equal(j: Column) -> Column:
            own = F.get(runs, j)["h"]
            return F.coalesce(own == F.get(runs, j - 1)["h"], F.lit(False)) | F.coalesce(
                own == F.get(runs, j + 1)["h"], F.lit(False))

        hits = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), has_equal)
        return F.sort_array(F.transform(hits, lambda j: F.get(runs, j)["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, s: F.struct((s + window).alias("end"), (a["n"] + s + window - F.greatest(a["end"], s)).alias("n")),
            lambda a: a["n"])

    runs = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(tokens) - window), run))
    return F.when(F.size(tokens) < window, F.lit(0)).otherwise(let(runs, lambda r: covered(repeated(r))))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word in them equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def basic_measures(text: Column) -> dict[str, Column]:
    """Counts that need no look at word order: words, characters in words, symbols, repeated lines."""
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(_without(text, WHITE_SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "_upper": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long"),
    }


def _ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "chars_per_word": F.col("word_chars") / n,
        "repeated_lines": F.col("n_dup_lines") / n,
        "upper_case": F.col("_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


def adaptive_cutoffs(measured: DataFrame, reach: float = 4.0, least_rows: int = 200) -> DataFrame:
    """The highest accepted value of each measure, per language and source.

    Every (lang, source) keeps one quantile sketch per measure, and sketches merge into
    those of the language. A group of fewer than ``least_rows`` documents blends its own
    quantiles with its language's, its own weighing n / ``least_rows``, so that cutoffs
    move gradually as a source grows. The cutoff lies ``reach`` times the spread of the middle half
    above the third quartile: it moves with the source and rejects outliers, not a
    fixed share of each source.
    """
    names = list(LEAST_SPREAD)
    ratios = measured.select("lang", "source", *[c.alias(n) for n, c in _ratios().items()])
    own = stored(ratios.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]), "quality-sketches")
    shared = own.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(n).alias(f"_{n}") for n in names])
    both = own.join(shared, F.col("lang").eqNullSafe(F.col("_lang")))

    def cutoff(name: str) -> Column:
        own_share = F.least(F.col("_n") / F.lit(least_rows), F.lit(1.0))

        def quantile(q: float) -> Column:
            of_source, of_language = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for s in (name, f"_{name}"))
            return own_share * of_source + (1 - own_share) * of_language

        low, high = quantile(0.25), quantile(0.75)
        return high + F.lit(reach) * F.greatest(high - low, F.lit(LEAST_SPREAD[name]))

    return both.select("lang", "source", *[cutoff(n).alias(f"max_{n}") for n in names])


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, reach: float = 4.0,
                  least_rows: int = 200) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) with its measures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``least_words`` words, or with more
    than ``most_repeated`` of its words in repeated three-word runs. Of the others, those
    above an adaptive cutoff of their language and source are not kept. Null texts count
    as empty and so fail; null languages and sources form groups of their own; repeated
    rows are judged alike; columns of ``docs`` with a result's name are replaced.
    """
    basic = basic_measures(F.col("text"))
    results = [*basic, "n_repeat_words", "base_failed", "kept"]
    docs = docs.drop(*results)
    measured = docs.select("lang", "source", *[c.alias(n) for n, c in basic.items()])
    limits = stored(adaptive_cutoffs(measured, reach, least_rows), "quality-cutoffs")
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    repeats = let(words(F.col("text")), lambda tokens: repeated_window_words(tokens)).cast("long")
    judged = docs.withColumns(basic | {"n_repeat_words": repeats}).join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    within = [c <= F.col(f"max_{n}") for n, c in _ratios().items()]
    return judged.withColumn("base_failed", failed).withColumn("kept", reduce(and_, within, ~F.col("base_failed"))).drop(
        "_upper", "_lang", "_source", *[f"max_{n}" for n in LEAST_SPREAD])
