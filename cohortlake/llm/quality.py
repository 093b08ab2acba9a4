"""Quality rules: text statistics, and likeness to trusted documents.

The likeness compares two multinomials over hashed n-grams: one of trusted
documents, one of the whole corpus. A document's score is the mean log ratio of
the two over its n-grams, so its length does not matter, and one threshold
decides. The n-grams are all whole words, all pairs of neighbouring words, and
the same pairs by their endings. Endings recur even where words are rare, and
keep the punctuation that tells prose from tables and symbol noise.

Counts cover every document. The ratios are one number for each of
``N_BUCKETS`` buckets, so they fit in the plan, and scoring needs no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.expressions import SPACE, as_columns, bind, constant_array, space_separated

N_BUCKETS = 1 << 16
# Trusted documents used for the target counts, at most.
MAX_TRUSTED = 20_000
# Mean log ratio per n-gram below which a document is rejected.
LEAST_SCORE = -0.5
# Count added to both sides, which draws the ratios of rare n-grams to 0.
PRIOR = 5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def ngram_buckets(words: Column) -> Column:
    """The buckets of all words, of all pairs of neighbouring words, and of the endings of these pairs."""

    def bucket(*ngram: Column) -> Column:
        return F.pmod(F.xxhash64(*ngram), F.lit(N_BUCKETS)).cast("int")

    def pairs(w: Column) -> Column:
        first = F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0)))
        return F.transform(first, lambda x, i: bucket(x, F.get(w, i + 1)))

    endings = F.transform(words, lambda w: F.substring(w, -2, 2))
    return F.concat(F.transform(words, lambda w: bucket(w)), pairs(words), bind(endings, pairs))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text") -> list[float]:
    """The log of trusted over corpus frequency for each bucket, the corpus scaled to the trusted total.

    ``trusted`` names documents by ``id_col``; at most ``MAX_TRUSTED`` of them,
    chosen by a hash of the id, are counted. With no trusted documents all
    ratios are 0.
    """
    ids = trusted.select(F.col(id_col).alias("trusted")).where("trusted is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted"), "trusted").limit(MAX_TRUSTED)
    rows = docs.join(F.broadcast(ids), docs[id_col] == ids["trusted"], "left")
    grams = rows.select("trusted", F.explode(bind(space_separated(docs[text]), ngram_buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("target")).collect()
    target = {r["bucket"]: r["target"] for r in counts}
    corpus = {r["bucket"]: r["corpus"] for r in counts}
    share = sum(target.values()) / max(1, sum(corpus.values()))
    return [math.log((target.get(b, 0) + PRIOR) / (corpus.get(b, 0) * share + PRIOR)) for b in range(N_BUCKETS)]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the text."""

    def window(w: Column, i: Column) -> Column:
        b, c = F.get(words, i + 1), F.get(words, i + 2)
        return F.struct(F.xxhash64(w, b, c).alias("hash"), w.alias("a"), b.alias("b"), c.alias("c"), i.alias("at"))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((x["hash"] == y["hash"]) & (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        twice = F.filter(windows, lambda x, j: same(x, F.get(windows, j - 1)) | same(x, F.get(windows, j + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(F.sort_array(F.transform(starts, window)), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def rate(text: Column, ratios: list[float], least_score: float = LEAST_SCORE) -> Column:
    """A struct of text statistics, ``score``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``MIN_WORDS`` words, or with
    more than ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word
    windows. Null and empty texts have no words, score 0 and fail.
    """
    table = constant_array(ratios, "double")

    def measure(words: Column) -> Column:
        total = F.aggregate(ngram_buckets(words), F.lit(0.0), lambda s, b: s + F.get(table, b))
        n_grams = 3 * F.size(words) - 2
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
            (total / F.greatest(n_grams, F.lit(1))).alias("score"),
        )

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            repeated_lines(text).cast("bigint").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
            m["score"].alias("score"),
            failed.alias("base_failed"),
            (~failed & (m["score"] >= least_score)).alias("kept"),
        )

    return bind(bind(space_separated(text), measure), judge)


def rate_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and the fields of ``rate`` for every row of ``docs``."""
    return docs.select(id_col, as_columns(rate(F.col(text), likelihood_ratios(docs, trusted, id_col, text))))


def drop_low_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that the rules reject; columns stay as they are."""
    ratios = likelihood_ratios(docs, trusted, id_col, text)
    return docs.where(rate(F.col(text), ratios)["kept"])
