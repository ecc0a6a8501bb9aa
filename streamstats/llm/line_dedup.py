"""Removing runs of lines that occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.expressions import let, row_key, words
from streamstats.llm.storage import stored

#: Line breaks before a line that holds something; blank lines stay with the line above them.
LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


def lines(text: Column) -> Column:
    """The lines of a text; joined by line feeds they give the text again."""
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK, -1)


def _runs(text: Column, run: int, least_words: int) -> Column:
    """Every run of ``run`` lines, and shorter ones of ``least_words``: start, size, content's hash, fingerprint.

    The fingerprint is the window's least line hash (winnowing): equal runs have equal
    minima, and neighbouring runs mostly share theirs.
    """
    def windows(h: Column, n: Column) -> Column:
        def of_size(size: int) -> Column:
            def one(i: Column) -> Column:
                window = F.slice(h, i + 1, size)
                return F.struct(i.alias("start"), F.lit(size).alias("size"), F.xxhash64(window).alias("content"),
                                F.array_min(window).alias("print"),
                                (i + F.array_position(window, F.array_min(window)).cast("int")).alias("at"))

            starts = F.sequence(F.lit(0), F.size(h) - size)
            if size < run:
                starts = F.filter(starts, lambda i: sum(F.get(n, i + j) for j in range(size)) >= least_words)
            return F.when(F.size(h) >= size, F.transform(starts, one)).otherwise(F.array())

        return F.concat(*[of_size(size) for size in range(1, run + 1)])

    def measured(x: Column) -> Column:
        hashes = F.transform(x, lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r\n"))))
        return let(hashes, lambda h: let(F.transform(x, lambda line: F.size(words(line))), lambda n: windows(h, n)))

    return let(lines(text), measured)


def _without_runs(text: Column, runs: Column) -> Column:
    """The text's lines outside ``runs``, an array of (start, size)."""
    def kept(all_lines: Column, bounds: Column) -> Column:
        def between(j: Column) -> Column:
            begin = F.when(j == 0, F.lit(0)).otherwise(F.get(bounds, j - 1) + 1)
            return F.slice(all_lines, begin + 1, F.get(bounds, j) - begin)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(bounds) - 1), between))

    gone = F.flatten(F.transform(runs, lambda r: F.sequence(r["start"], r["start"] + r["size"] - 1)))
    gone = F.sort_array(F.array_distinct(gone))
    return let(lines(text), lambda x: let(F.concat(gone, F.array(F.size(x))), lambda b: kept(x, b)))


def drop_repeated_lines(docs: DataFrame, run: int = 3, least_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without line runs that occur earlier, with ``n_lines`` and ``n_removed``.

    A line goes if it lies in a run of at least ``run`` lines, or of fewer lines with
    ``least_words`` words or more together, whose equal stands earlier, by doc_id and
    then position, without overlapping it. Window minima over line hashes
    serve as fingerprints; where a fingerprint recurs, the windows it stands for are
    compared by content, and overlapping matches add up to longer ones.

    Lines compare without outer white space, and blank lines belong to the line above.
    Null texts stay null and have no lines; documents without an id count as the last
    ones; rows repeated exactly are treated as one document; a document that repeats
    earlier ones entirely stays, with an empty text. Columns named like a result are replaced.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("_key", row_key())
    order = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)).alias("doc")
    runs = stored(docs.filter(F.col("text").isNotNull()).select(
        order, "_key", F.explode(_runs(F.col("text"), run, least_words)).alias("r")).select("doc", "_key", "r.*"), "line-runs")
    spot = F.struct("doc", "_key", "at")
    recurring = runs.groupBy("print").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).filter("a != b").select("print")
    candidates = runs.join(recurring, "print", "left_semi")
    place = F.struct("doc", "_key", "start")
    first = candidates.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(
        "first != last").select("content", "first")
    same = (F.col("doc") == F.col("first.doc")) & (F.col("_key") == F.col("first._key"))
    later = F.when(same, F.col("start") >= F.col("first.start") + F.col("size")).otherwise(
        F.struct("doc", "_key") > F.struct("first.doc", "first._key"))
    gone = candidates.join(first, "content").filter(later).groupBy("_key").agg(
        F.collect_set(F.struct("start", "size")).alias("_runs"))
    # What goes grows with the corpus, so this is a sort-merge join at every size.
    joined = docs.join(gone.hint("merge"), "_key", "left")
    left = F.when(F.col("_runs").isNull(), lines(F.col("text"))).otherwise(
        _without_runs(F.col("text"), F.col("_runs")))
    n_lines = F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size(lines(F.col("text"))))
    result = joined.withColumn("n_lines", n_lines).withColumn("_left", left)
    return result.withColumn("n_removed", F.when(F.col("text").isNull(), F.lit(0)).otherwise(
        F.col("n_lines") - F.size("_left"))).withColumn(
        "text", F.when(F.col("text").isNotNull(), F.array_join("_left", "\n"))).drop("_key", "_runs", "_left")
