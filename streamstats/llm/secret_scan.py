"""Secrets in texts: known forms, and strings too random to be words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.expressions import find_all, let, scan

#: Known forms in report order: name, pattern, the group whose length counts, its least length.
KNOWN_FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
)

#: Upper and lower case as words joined by capitals seldom have them: one small
#: letter between capitals, or two capitals between small letters.
MIXED_CASE = r"(?:[A-Z][a-z][A-Z]|[a-z][A-Z]{2}[a-z])"

#: Candidates for the entropy test: unbroken runs of key characters with a digit or mixed case among them. An
#: equals sign ends a key as padding; before further key characters it separates a name from its value.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{18})(?=[A-Za-z+/_-]*+[0-9]|[A-Za-z+/_-]*?" + MIXED_CASE + ")"
             r"[A-Za-z0-9+/_-]++(?:=++(?![A-Za-z0-9+/_-]))?")

#: Classes of windows of 20 characters, the first that fits counts, and the bits per character above which
#: one is a secret: numbers (never), hex, base32 and other capitals with digits inside, mixed keys,
#: letters in mixed case, the rest.
ENTROPY_LIMITS = (
    (r"^[0-9+/_=-]+$", float("inf")),
    (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0),
    (r"^(?=.*[0-9][A-Z])[A-Z0-9]+=*$", 3.4),
    (r"^(?=.*[0-9])(?:[A-Za-z0-9]+$|(?=.*[a-z])(?=.*[A-Z]))", 3.7),
    (r"^(?=.*" + MIXED_CASE + r")[A-Za-z+/_=-]+$", 3.6),
    (r"", 3.9),
)

#: Candidates that look random and are public: plain numbers and dates, universal ids, placeholders.
ALLOWED = (
    r"^[0-9_=+/-]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|xxxx|0123456789|abcdefgh",
)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` as structs (start, rank, end, kind, found), leftmost first, in code points.

    Matches whose ``group`` is shorter than ``least`` are dropped.
    """
    def counted(found: Column) -> Column:
        return F.regexp_extract(found, pattern, group) if group else found

    long = F.filter(find_all(text, pattern), lambda m: F.length(counted(m["found"])) >= least)
    return F.transform(long, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["found"].alias("found")))


def _apart(candidates: Column, base: Column) -> Column:
    """The candidates that overlap no span of ``base``, found in one walk forwards and one backwards."""
    def is_candidate(span: Column) -> Column:
        return span["rank"] == len(KNOWN_FORMS)

    def forwards(end: Column, span: Column) -> tuple[Column, Column]:
        free = F.when(is_candidate(span) & (span["start"] < end), None).otherwise(span)
        return F.when(is_candidate(span), end).otherwise(F.greatest(end, span["end"])), free

    def backwards(start: Column, span: Column) -> tuple[Column, Column]:
        free = F.when(is_candidate(span) & (span["end"] > start), None).otherwise(span)
        return F.when(is_candidate(span), start).otherwise(F.least(start, span["start"])), free

    none = F.array().cast(SPANS)
    merged = scan(F.sort_array(F.concat(base, candidates)), F.lit(0), forwards, none)
    left = scan(F.reverse(F.filter(merged, lambda s: s.isNotNull())), F.lit((1 << 31) - 1), backwards, none)
    return F.when(F.size(base) == 0, candidates).otherwise(F.filter(left, lambda s: s.isNotNull() & is_candidate(s)))


def peak_entropy(candidate: Column, window: int = 20, limits: tuple[tuple[str, float], ...] = (("", 0.0),)) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    It is measured from the limit of each window: that of the first pattern in ``limits`` it matches.

    Counts per character follow the sliding window: one character enters, one leaves, and
    only their two terms of sum(n * log2(n)) change.
    """
    def limit_of(characters: Column) -> Column:
        limit = F.lit(None).cast("double")
        for pattern, bits in reversed(limits):
            limit = F.when(characters.rlike(pattern), F.lit(bits)).otherwise(limit)
        return limit

    def scan(chars: Column, keys: Column) -> Column:
        def term(n: Column) -> Column:
            return F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))

        def count(a: Column, char: Column) -> Column:
            return F.get(a["counts"], (F.array_position(keys, char) - 1).cast("int"))

        def step(a: Column, i: Column) -> Column:
            new, old = F.get(chars, i), F.get(chars, i - window)
            same = F.coalesce(new == old, F.lit(False))
            gain = term(count(a, new) + 1) - term(count(a, new))
            loss = F.when(old.isNull(), F.lit(0.0)).otherwise(term(count(a, old)) - term(count(a, old) - 1))
            total = a["total"] + F.when(same, F.lit(0.0)).otherwise(gain - loss)
            counts = F.transform(F.arrays_zip(keys.alias("k"), a["counts"].alias("n")), lambda x: (
                x["n"] + (x["k"] == new).cast("int") - F.coalesce((x["k"] == old).cast("int"), F.lit(0))))
            # A full window's entropy is log2(window) - total / window, so the least total counts.
            limit = let(F.array_join(F.slice(chars, i - window + 2, window), ""), limit_of)
            least = F.when(i >= window - 1, F.least(a["least"], total + limit * window)).otherwise(a["least"])
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        start = F.struct(F.transform(keys, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step,
                           lambda a: F.log2(F.lit(float(window))) - a["least"] / window)

    return let(F.split(candidate, ""), lambda chars: let(F.array_distinct(chars), lambda keys: scan(chars, keys)))


def _looks_random(candidate: Column, allowed: tuple[str, ...]) -> Column:
    known = F.lit(False)
    for pattern in allowed:
        known = known | candidate.rlike(pattern)
    return F.when(known, F.lit(False)).otherwise(peak_entropy(candidate, limits=ENTROPY_LIMITS) > 0)


def scan_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, rank, end, kind, found) by start, then kind.

    Known forms (:data:`KNOWN_FORMS`) are always reported. Other runs of key characters
    are reported as ``entropy`` when a window of them is more random than its character
    class allows, they match nothing in ``allowed``, and they overlap no known form.
    Offsets count code points, the end is exclusive. A null or empty text gives an empty
    array; repeated rows give equal results; an existing ``secrets`` column is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    known = F.flatten(F.array(*[find_spans(value, kind, i, p, g, n) for i, (kind, p, g, n) in enumerate(KNOWN_FORMS)]))
    candidates = find_spans(value, "entropy", len(KNOWN_FORMS), CANDIDATE, 0, 20)

    def added(base: Column) -> Column:
        fresh = F.filter(_apart(candidates, base), lambda c: _looks_random(c["found"], allowed))
        return F.sort_array(F.concat(base, fresh))

    return docs.withColumn("secrets", let(known, added))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
