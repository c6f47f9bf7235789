"""From raw documents to token ids, in stages that are each written and read again.

1. Documents that the toxicity model rejects go.
2. Of documents with equal text one stays.
3. Of each group of near copies one stays.
4. Sources are mixed to their target weights: documents come in the order of
   the training, some twice, some of an oversized source not at all.
5. Texts become token ids, each with the moment of the training at which it is read.

All stages share the executors' Python workers, which keep the memory of their
widest batch.  So the session is set to hand texts over in small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm import byte_bpe, exact_copies, mixing, similar_sets, toxicity
from lanelens.llm.frames import BATCH_BYTES, documents, unused_names
from lanelens.session import limit_batches, materialize, run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the model, trained on the labels in ``sf_dir``, doesn't take for toxic; null texts stay."""
    limit_batches(spark, BATCH_BYTES)
    return toxicity.drop_toxic(docs, toxicity.train_on_folder(spark, sf_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest document of each group whose texts are equal but for white space, repeated rows once."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, and every one without words."""
    return similar_sets.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the training reads them, sorted by the moment (0 to 1), which is added as the last column.

    Other columns stay as they are, whatever their names.  An empty table stays empty.
    """
    moment, = unused_names(docs, "training_moment")
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"), F.struct("*").alias("document"))
    return mixing.in_training_order(mixing.mix_sources(sized)).select("document.*", F.col("moment").alias(moment))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and offsets of each document, with the moment at which it is read: the last column of ``docs``."""
    limit_batches(spark, BATCH_BYTES)
    return byte_bpe.encode(docs, keep=docs.columns[-1:])


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed),
    ("token_ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the table that the last one wrote."""
    work = run_folder(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for k, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{k}-{name}")
    return docs
