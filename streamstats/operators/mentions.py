"""Which of very many terms texts mention.

Each term is looked up by up to three of its words in a row, with what stands between them:
those that fewest texts hold. So the work per text follows the terms that it mentions, not
their number. A word is a run of letters, digits and underscores. As no such character may
touch a mention, every word of a term is a whole word of the text that mentions it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.functions.text import WORD_CHARACTER, simple_lower
from streamstats.operators.posts import latest_posts
from streamstats.operators.records import COORDINATES, distinct_copies
from streamstats.operators.rows import derive


#: Words in a row by which terms are looked up.
MOST_WORDS = 3


def _groups(text: Column, size: int) -> Column:
    """Every ``size`` words in a row, with what stands between them."""
    word, gap = f"{WORD_CHARACTER}++", f"[^{WORD_CHARACTER[1:]}++"
    group = rf"(?<!{WORD_CHARACTER})(?=({word}(?:{gap}{word}){{{size - 1}}}))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(group), F.lit(1)))


def _longest_groups(term: Column) -> Column:
    """The groups of :data:`MOST_WORDS` words of a term; all words of a shorter one."""
    found = [_groups(term, size) for size in range(MOST_WORDS, 0, -1)]
    return F.coalesce(*[F.when(F.size(groups) > 0, groups) for groups in found])


def find_mentions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``id`` and ``term`` for every one of ``terms`` (term) that one of ``texts`` (id, text) mentions.

    Texts and terms are compared as they are, so callers lower both. Terms and ids must be
    distinct. A term without a word is never mentioned, a null text mentions nothing."""
    groups = F.flatten(F.array(*[_groups(F.col("text"), size) for size in range(1, MOST_WORDS + 1)]))
    held = texts.select("id", F.explode(groups).alias("words"))
    frequency = held.groupBy("words").agg(F.count(F.lit(1)).alias("texts"))
    parts = terms.select("term", F.explode(_longest_groups(F.col("term"))).alias("words")).join(frequency, "words", "left")
    rarest = parts.groupBy("term").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "words")).alias("_w"))
    keyed = rarest.where("_w.texts > 0").select("term", F.col("_w.words").alias("words"))
    # A text that holds all of a term as a group mentions it; only other terms are looked for in the text.
    mentioned = held.join(keyed.where("term = words"), "words").select("id", "term")
    candidates = held.join(keyed.where("term != words"), "words").select("id", "term")
    quoted = F.replace(F.col("term"), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    whole = F.concat(F.lit(rf"(?<!{WORD_CHARACTER})\Q"), quoted, F.lit(rf"\E(?!{WORD_CHARACTER})"))
    found = candidates.join(texts, "id").where(F.col("text").contains(F.col("term")) & F.rlike("text", whole))
    return mentioned.union(found.select("id", "term"))


def page_titles(changes: DataFrame) -> DataFrame:
    """Titles of changed pages in lower case, each with its number of change records."""
    parsed = changes.select(*COORDINATES, J.parse_document(F.col("value")).alias("_doc"))
    title = J.field(F.col("_doc"), "$.title")
    term = F.when(J.is_kind(title, "string"), simple_lower(J.as_text(title)))
    titled = distinct_copies(derive(parsed, [*COORDINATES, term.alias("term")]).where(F.col("term").rlike(r"[\p{L}\p{N}]")))
    return titled.groupBy("term").agg(F.count(F.lit(1)).alias("changes"))


def title_mentions(changes: DataFrame, posts: DataFrame) -> DataFrame:
    """Titles of changed pages that posts mention, with the numbers of changes and of posts.

    The texts are stored once: three steps read them."""
    texts = latest_posts(posts).select("id", simple_lower(F.col("text")).alias("text")).where("text IS NOT NULL").checkpoint()
    titles = page_titles(changes)
    mentioned = find_mentions(texts, titles.select("term")).groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
    return titles.join(mentioned, "term").select("term", "changes", "posts")
