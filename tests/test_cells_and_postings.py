"""Work that must not grow faster than the table: cell training, token counts, search of a document table.  All rows are made up."""

import numpy as np
from pyspark.sql import functions as F
from passage_engine.operators.embedding import HashingEmbedder
from passage_engine.plans.build import ChunkParams
from passage_engine.plans.search import search_documents


def _means(points, centres):
    while True:
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([points[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        if np.abs(new - centres).max() <= 1e-9:
            return new, np.bincount(own, minlength=len(centres))
        centres = new


def test_documents_are_embedded_once_for_a_search(spark):
    embedded = spark.sparkContext.accumulator(0)

    def counted(text):
        embedded.add(int(text.startswith("lorem")))
        return text

    class Counting(HashingEmbedder):
        def embed(self, df, text_col="text", vec_col="vec", batch_size=None):
            return super().embed(df.withColumn("_counted", F.udf(counted)(text_col)), "_counted", vec_col, batch_size).drop("_counted")

    docs = spark.createDataFrame([(i, f"lorem ipsum dolor sit amet number {i} of a few") for i in range(12)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "number 3 of a few")], "item_id long, text string")
    assert search_documents(docs, asked, 2, ChunkParams(embedder=Counting(64), metric="cosine")).count() == 2
    assert embedded.value == 12
