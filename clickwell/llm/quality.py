"""Keep documents that read like trusted text of their language, and rank them by likeness to a target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.llm.ngrams import mean_losses

#: Share of a language's trusted documents that its threshold keeps.
KEEP = 0.98
#: Words in an n-gram of all models.
ORDER = 3
#: One in so many trusted documents sets the thresholds; the model counts the others.
SET_ASIDE = 5


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks as good.

    Every task gets the marked ids, which are far smaller than the texts that would be shuffled otherwise.
    """
    return docs.join(F.broadcast(labels.where("quality = 1").select("doc_id")), "doc_id", "left_semi")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``): its perplexity under a model of trusted text.

    Returns ``doc_id``, ``lang``, ``perplexity`` (for a word), ``threshold``
    and ``kept``.  The threshold is the 98% quantile of the language's trusted
    documents that the model has not counted, chosen by a hash of their text;
    without any, that of such documents of all languages, and without these no
    limit.  Texts without words have no perplexity and are not kept.  Equal
    rows get equal results.
    """
    aside = F.pmod(F.xxhash64("text"), F.lit(SET_ASIDE)) == 0
    trusted = trusted_documents(docs, labels)
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    marked = docs.join(F.broadcast(good), F.col("doc_id") == F.col("_good"), "left")
    scored = mean_losses(marked, {"bits": F.col("_good").isNotNull() & ~aside}, ORDER).select("doc_id", F.pow(F.lit(2.0), "bits").alias("perplexity")).checkpoint()
    known = docs.select("doc_id", "lang").where("doc_id is not null").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = scored.join(known, "doc_id", "left")
    unseen = scored.join(trusted.where(aside).select("doc_id"), "doc_id", "left_semi")
    limits = unseen.groupBy(F.col("lang").alias("language")).agg(F.percentile_approx("perplexity", KEEP, 10000).alias("own"))
    overall = unseen.agg(F.percentile_approx("perplexity", KEEP, 10000).alias("overall"))
    limit = F.coalesce("own", F.lit(overall.first()["overall"]).cast("double"), F.lit(float("inf")))
    joined = scored.join(limits, F.col("lang").eqNullSafe(F.col("language")), "left")
    return joined.select("doc_id", "lang", "perplexity", limit.alias("threshold"), F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"))


def compare_with_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how much better a model of ``target`` predicts it.

    Both models have the same order and vocabulary; one is counted on all texts
    of ``target``, the other on all of ``docs``.  Returns ``doc_id``,
    ``n_words``, ``target_bits`` and ``background_bits`` (for a word), and
    ``score``, their difference: the lower, the more like the target.  Texts
    without words have null scores.  Equal rows get equal results.

    A model predicts texts that it has counted better than new ones.  All of
    ``docs`` are in the background, so texts that are also in the target rank
    ahead of others like them; compare scores within either group.
    """
    scored = mean_losses(docs, {"target_bits": target, "background_bits": docs}, ORDER)
    return scored.withColumn("score", F.col("target_bits") - F.col("background_bits"))
