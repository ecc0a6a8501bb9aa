"""Named jobs over the corpus tables, each ``job(spark, data_dir) -> DataFrame``.

They run the operators of this package with their production parameters over whole
tables, and add digests by which two runs can be compared without moving the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.llm import chat, line_dedup, mixing, packing, personal_data, phrases, quality, secret_scan, simhash, substring_dedup, turn_repair, url_filter, vector_search
from streamstats.llm.storage import stored

#: Rules for pages by host and path beginning.
BLOCKED_PAGES = [("net", "/"), ("example.com", "/de/")]
ALLOWED_PAGES = [("example.net", "/en/"), ("org", "/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _count_of(kind: str, spans: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds, as counts and a digest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id that near-duplicates link it to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts and spans."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *[_count_of(kind, "secrets").alias(f"n_{kind}") for kind, *_ in secret_scan.KNOWN_FORMS],
        F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, read back from the output as counts and digests."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(batch["conv_id"].astype("Int64"), batch["formatted"], batch["loss_spans"]):
                read = chat.read_turns(formatted)
                learned = "".join(chat.unescape(formatted[s["start"]:s["end"]]) for s in spans)
                told = "".join(f"{role}\n{text}\n" for role, text in read)
                rows.append((conv_id, len(read), sha256(told.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chat.format_conversations(turns).mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of each conversation in ``turns``."""
    plans = stored(turn_repair.plan_repairs(turns), "repair-plans")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, seen = None, None
        for batch in batches:
            done = []
            for conv_id, number, role, text in batch.itertuples(index=False):
                if number == 0:
                    if seen is not None:
                        done.append((current, seen.hexdigest()))
                    current, seen = conv_id, sha256()
                seen.update(("\n" if number else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["_conv", "digest"])
        if seen is not None:
            yield pd.DataFrame([(current, seen.hexdigest())], columns=["_conv", "digest"])

    rows = turn_repair.repair_turns(turns, plans).withColumn("conv_id", F.col("conv_id").cast("string"))
    digests = rows.mapInPandas(digest, "_conv string, digest string")
    joined = plans.join(digests, F.col("conv_id").cast("string").eqNullSafe(F.col("_conv")), "left")
    return joined.select(*plans.columns, F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents").select("text", "lang"))


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, or terms that give it away: counts and spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = list(personal_data.KNOWN_FORMS)
    base = F.filter("personal", lambda s: s["kind"].isin(known))
    return found.select(
        "doc_id", *[_count_of(kind, "personal").alias(f"n_{kind}") for kind in known],
        F.sha2(personal_data.span_list(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("personal")).alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which url rule decides on each page, and how."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, BLOCKED_PAGES, ALLOWED_PAGES).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024."""
    return packing.pack_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), default_tokenizer())


def line_runs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of three lines, or of 50 words, or more that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
