"""Personal data in texts: known forms, and the terms in the same texts that give them away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.expressions import MATCHES, find_all, row_key, scan, words
from streamstats.llm.storage import stored

#: Known forms in report order. Quantifiers never give back what they took, so long runs take linear time.
KNOWN_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
#: A word of letters alone, in its own white space but for punctuation.
TERM = r"(?<![^\s(\"'])\p{L}[\p{L}\p{M}'-]+(?=[)\"'.,;:!?]*+(?!\S))"
PUNCTUATION = "()\"'.,;:!?"
#: What a text must hold for a form to be looked for.
SIGNS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
#: Characters on each side of personal data by which passages are told apart.
NEAR = 60
#: What stands in the text for each kind of span.
MASKS = {"email": "<email>", "ip": "<ip>", "card": "<card>", "phone": "<phone>", "generalised": "<term>", "removed": ""}


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    def worth(char: Column, at: Column) -> Column:
        doubled = char.cast("int") * 2
        return F.when(at % 2 == 0, char.cast("int")).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, n: a + n) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of its form is what the form stands for."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(IP)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def known_spans(text: Column) -> Column:
    """Personal data of the known forms: structs (rank, start, end, kind, found), by kind, then start."""
    def of_kind(rank: int, kind: str, pattern: str) -> Column:
        found = F.when(text.rlike(SIGNS[kind]), find_all(text, pattern)).otherwise(F.array().cast(MATCHES))
        held = F.filter(found, lambda m: _holds(kind, m["found"]))
        return F.transform(held, lambda m: F.struct(
            F.lit(rank).alias("rank"), m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            m["found"].alias("found")))

    return F.flatten(F.array(*[of_kind(i, kind, pattern) for i, (kind, pattern) in enumerate(KNOWN_FORMS.items())]))


def _places(keyed: DataFrame) -> DataFrame:
    """(_key, _row, entity, context): each piece of personal data, and the passage it stands in as a number."""
    def beside(span: Column) -> Column:
        begin = F.greatest(span["start"] - NEAR, F.lit(0))
        return F.struct(
            F.xxhash64(span["kind"], F.lower(span["found"])).alias("entity"),
            F.xxhash64(F.substring(F.col("_text"), begin + 1, span["end"] - begin + NEAR)).alias("context"))

    # An outer explode, since a plain one is given a filter that would look for the data twice.
    found = keyed.select("_key", F.monotonically_increasing_id().alias("_row"),
                         F.explode_outer(F.transform("_known", beside)).alias("_n"))
    return found.filter(F.col("_n").isNotNull()).select("_key", "_row", "_n.*")


def _terms(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """(_key, term, start, end): every term of the texts that ``keys`` (_key) names; equal rows count once."""
    texts = keyed.select("_key", "_text").join(keys, "_key", "left_semi").dropDuplicates(["_key"])
    return texts.select("_key", F.explode(find_all(F.col("_text"), TERM)).alias("_t")).select(
        "_key", F.lower("_t.found").alias("term"), "_t.start", "_t.end")


def disclosing_terms(places: DataFrame, terms: DataFrame, docs: DataFrame, least: int, generalise: float,
                     remove: float) -> DataFrame:
    """(entity, term, kind): terms that tell too much about personal data in the same text.

    A piece of personal data found in a share p of all texts carries -log2(p) bits. A term
    tells log2(q / p) of them, if a share q of the texts with the term hold that data too.
    Terms that tell at least ``generalise`` of the bits are generalised, those that
    tell ``remove`` or more are removed. Less than ``least`` different passages are no
    evidence, however many copies they stand in.
    """
    together = places.join(terms.select("_key", "term").distinct(), "_key").groupBy("entity", "term").agg(
        F.count_distinct("context").alias("passages"), F.count_distinct("_row").alias("together"))
    together = stored(together.filter(F.col("passages") >= least), "disclosure-pairs")
    own = docs.select("_text")
    size = own.agg(F.count(F.lit(1)).alias("texts"))
    uses = own.select(F.explode_outer(F.array_distinct(words(F.col("_text")))).alias("word"))
    # Counted before they are joined, since the terms beside personal data are mostly the commonest words.
    uses = uses.groupBy(F.lower(F.btrim("word", F.lit(PUNCTUATION))).alias("term")).agg(F.count(F.lit(1)).alias("uses"))
    found = places.groupBy("entity").agg(F.count_distinct("_row").alias("found"))
    bits = F.log2(F.greatest(F.col("texts") / F.col("found"), F.lit(2.0)))
    told = F.log2(F.least(F.col("together") / F.col("uses"), F.lit(1.0))) / bits + 1
    judged = together.join(uses, "term").join(found, "entity").join(F.broadcast(size)).withColumn("told", told)  # size: one row
    return judged.filter(F.col("told") >= generalise).select(
        "entity", "term", F.when(F.col("told") >= remove, "removed").otherwise("generalised").alias("kind"))


def find_personal_data(docs: DataFrame, text: str = "text", least: int = 3, generalise: float = 0.9,
                       remove: float = 0.97) -> DataFrame:
    """``docs`` (doc_id, text) with ``personal``, an array of (rank, start, end, kind, found) by kind, then
    start, and ``sanitised``, the text without them.

    Data of the known forms (:data:`KNOWN_FORMS`) is always reported. The corpus tells
    which terms give such data away, see :func:`disclosing_terms`; they are reported
    wherever they stand in a text that holds it. Offsets count code points, the end is exclusive.

    A null or empty text has no spans and is sanitised to an empty one. Repeated rows give
    equal results; columns of ``docs`` named like a result are replaced; an empty table
    gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("personal", "sanitised")]
    keyed = docs.select(*kept, row_key(text=text).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    keyed = keyed.withColumn("_known", known_spans(F.col("_text")))
    places = stored(_places(keyed), "personal-places")
    # Data found in too few passages gives no evidence, so only texts with other data are searched for terms.
    known = places.groupBy("entity").agg(F.count_distinct("context").alias("passages")).filter(F.col("passages") >= least)
    places = stored(places.join(known.select("entity"), "entity"), "repeated-places")
    terms = stored(_terms(keyed, places.select("_key").distinct()), "personal-terms")
    telling = stored(disclosing_terms(places, terms, keyed, least, generalise, remove), "disclosing-terms")
    told = places.select("_key", "entity").distinct().join(telling, "entity").select("_key", "term", "kind").distinct()
    # Stored before it is grouped, so that Spark can split the join where one entity is everywhere.
    told = stored(told.join(terms, ["_key", "term"]).select("_key", "kind", "term", "start", "end"), "disclosing-places")
    rank = F.when(F.col("kind") == "generalised", len(KNOWN_FORMS)).otherwise(len(KNOWN_FORMS) + 1)
    told = told.groupBy("_key").agg(F.sort_array(F.collect_set(F.struct(
        rank.alias("rank"), "start", "end", "kind", F.col("term").alias("found")))).alias("_told"))
    every = keyed.join(told, "_key", "left").withColumn(
        "personal", F.when(F.col("_told").isNull(), F.col("_known")).otherwise(F.concat("_known", "_told")))
    return every.select(*kept, "personal", _masked(F.col("_text"), F.col("personal")).alias("sanitised"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by what stands for its kind; where spans overlap, the first counts."""
    masks = F.create_map(*[F.lit(x) for pair in MASKS.items() for x in pair])
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        before = F.substring(text, at + 1, span["start"] - at)
        return F.greatest(at, span["end"]), F.when(span["start"] < at, "").otherwise(F.concat(before, masks[span["kind"]]))

    pieces = scan(in_order, F.lit(0), step, F.array().cast("array<string>"))
    end = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    return F.concat(F.array_join(pieces, ""), F.substring(text, end + 1, F.length(text)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
