"""Stages that remove documents, on rows that share or lack a ``doc_id``."""

import random

from pyspark.sql import functions as F

from starwright.llm.decontamination import without_benchmark
from starwright.llm.mixing import mixture
from starwright.llm.quality import passing
from starwright.llm.repeated_lines import without_repeated_runs
from starwright.llm.sharding import sharded_documents
from starwright.llm.shingle_join import without_near_copies
from tests.llm.corpus import frame, words


def test_only_the_rows_concerned_are_removed(spark):
    rng = random.Random(8)
    clean, other, leak = (" ".join(words(rng, 60, 10**6)) for _ in range(3))
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    for doc_id in (7, None):
        def same_id(*texts):
            return frame(spark, texts).withColumn("doc_id", F.lit(doc_id).cast("long"))

        def texts(docs):
            return sorted(r.text for r in docs.collect())

        assert texts(passing(same_id(clean, "too short", other))) == sorted([clean, other])
        assert texts(without_benchmark(same_id(clean, leak, other), benchmark)) == sorted([clean, other])
        assert texts(without_near_copies(same_id(clean, other, clean, ""))) == sorted([clean, other, ""])
        assert len(texts(without_near_copies(same_id(clean, clean + " more", other)))) == 2


def test_columns_of_any_name_pass_through(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, 60, 10**6)) for _ in range(3)]
    names = ["key_id", "key_contents", "contents", "removed", "cut_id", "n", "members", "component", "missing"]
    docs = frame(spark, texts + texts[:1]).select("*", *[F.lit(i).alias(c) for i, c in enumerate(names)])
    benchmark = spark.createDataFrame([(1, texts[2])], "item_id long, text string")
    for result, n in ((passing(docs), 4), (without_benchmark(docs, benchmark), 3), (without_near_copies(docs), 3),
                      (without_repeated_runs(docs), 4), (mixture(docs), None), (sharded_documents(docs), 4)):
        rows = result.collect()
        assert n is None or len(rows) == n
        assert "removed" not in result.columns or all(r["removed"] == 3 for r in rows)
