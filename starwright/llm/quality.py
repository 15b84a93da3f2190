"""Quality rules whose limits adapt to each language and source.

A few ratios describe a text: symbols per word, letters per word, upper-case
letters per character, repeated lines and repeated word windows. What is normal for a
ratio differs between languages and sources, so its limits are not fixed: every
(language, source) group keeps one mergeable KLL quantile sketch per ratio. Groups with
few documents use their language's merged sketches, and small languages those of all
documents. A document is kept when each ratio lies within the fences that the quartiles
give: ``quartile +- FENCE * (upper - lower quartile)``, widened by a margin per
ratio, so that groups without spread keep ordinary documents.

Texts with fewer than 20 words, or with more than 30% of their words in repeated
8-word windows, fail before any adaptive limit, and do not shape the limits.

NULL texts count as empty and fail. NULL languages and sources are groups like others.
All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.row_keys import join_by_key, row_key
from starwright.llm.storage import kept

WORD = r"[^\x20\x09-\x0D]+"
GAPS = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
FENCE = 3.0
MIN_GROUP = 100  # documents from which a group's own sketches are used

# Ratio, and the margin that its fences have at least.
RATIOS = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "letters_per_word": ("word_chars / n_words", 1.5),
    "upper_share": ("n_upper / word_chars", 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.4),
    "repeated_words": ("n_repeat_words / n_words", 0.3),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, length: int = WINDOW) -> Column:
    """How many of the words lie in a run of ``length`` words that occurs twice or more."""
    def covered(starts: Column) -> Column:
        # Each start covers ``length`` words, less what the next start covers again.
        state = F.struct(F.lit(0).alias("words"), F.lit(-length).alias("last"))
        return F.aggregate(starts, state, lambda s, at: F.struct(
            (s["words"] + F.least(F.lit(length), at - s["last"])).alias("words"), at.alias("last")))["words"]

    def repeated(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        pairs = _let(ordered, lambda o: F.flatten(F.zip_with(
            F.slice(o, 1, F.size(o) - 1), F.slice(o, 2, F.size(o) - 1),
            lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))))
        return covered(F.array_sort(F.array_distinct(pairs)))

    runs = _let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - length + 1), lambda at: F.xxhash64(F.slice(w, at, length))))
    return F.when(F.size(words) <= length, 0).otherwise(_let(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(repeated(r)))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per document: ``doc_id, lang, source`` and the columns that the ratios read."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text"),
                        F.filter(F.split(text, GAPS), lambda w: w != "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    return split.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))


def ratio_limits(measured: DataFrame) -> DataFrame:
    """``(lang, source, limits)`` per group, from the sketches of the narrowest group with enough documents."""
    names = list(RATIOS)
    own = (measured.where(~F.col("base_failed")).groupBy("lang", "source")
           .agg(F.count("*").alias("docs"), *[F.kll_sketch_agg_double(name).alias(name) for name in names]))
    own = kept(own, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return own.groupBy(*keys).agg(F.sum("docs").alias("docs"),
                                      *[F.kll_merge_agg_double(name).alias(name) for name in names])

    def fences(sketch: Column, margin: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(FENCE * (high - low), F.lit(margin))
        return F.struct((low - room).alias("low"), (high + room).alias("high"))

    def with_limits(groups: DataFrame, name: str) -> DataFrame:
        limits = F.struct(*[fences(F.col(n), RATIOS[n][1]).alias(n) for n in names])
        return groups.select(*[c for c in ("lang", "source") if c in groups.columns], "docs", limits.alias(name))

    groups = with_limits(own, "own").alias("g")
    languages = with_limits(merged("lang"), "by_lang").where(F.col("docs") >= MIN_GROUP).alias("l")
    every = with_limits(merged().where("docs > 0"), "overall").first()
    overall = every and every["overall"]
    overall = F.struct(*[F.struct(F.lit(overall[n]["low"]).alias("low"), F.lit(overall[n]["high"]).alias("high")).alias(n)
                         for n in names]) if overall else F.lit(None)
    return (groups.join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang")), "left")
            .select("g.lang", "g.source", F.when(F.col("g.docs") >= MIN_GROUP, F.col("own"))
                    .otherwise(F.coalesce("by_lang", overall)).alias("limits")))


def judged(docs: DataFrame) -> DataFrame:
    """Every document's measures, ``base_failed`` and ``kept``, from ``docs (doc_id, text, lang, source)``."""
    measured = text_measures(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    ratios = {name: F.when(~F.col("base_failed"), F.expr(ratio)) for name, (ratio, _) in RATIOS.items()}
    measured = kept(measured.withColumns(ratios), "quality-measures")
    m, g = measured.alias("m"), ratio_limits(measured).alias("g")
    within = [F.coalesce(F.col(name).between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high")), F.lit(True))
              for name in RATIOS]
    verdict = ~F.col("base_failed")
    for check in within:
        verdict = verdict & check
    return (m.join(g, F.col("m.lang").eqNullSafe(F.col("g.lang")) & F.col("m.source").eqNullSafe(F.col("g.source")), "left")
            .select("m.*", verdict.alias("kept")))


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    judged_by = ("text", "lang", "source")
    keyed = docs.select(row_key(*judged_by).alias("doc_id"), *judged_by)
    failed = kept(judged(keyed).where(~F.col("kept")).select("doc_id").distinct(), "failed")
    return join_by_key(docs, failed, "left_anti", *judged_by)
