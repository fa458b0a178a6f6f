"""From raw documents to sampled token sequences, in stages.

Each stage reads what the one before it kept and decides on all of it: documents
in no known language go, lines that recur across a source are taken out, one
document of every group of near-duplicates stays, sources are mixed to their
target weights, and the mixture is encoded into pieces.  Every stage's result is
written before the next one reads it and can be inspected there.

Stages accept null texts, keys and sources, repeated rows and empty tables; each
says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.llm import language_id, line_dedup, mixing, pieces, simhash
from tabprofile.session import job_folder
from tabprofile.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language.

    These are null texts, texts without letters, and texts that the model of their
    likeliest language finds far stranger than texts it didn't learn from.  Repeated
    rows are judged alike; without labelled documents, none is in a known language.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    model = language_id.train(docs.where(~held_out))
    usual = language_id.usual_cost(docs.where(held_out), model)
    found, language = language_id.identify(docs, model)
    return found.where(~language_id.is_foreign(F.col(language), usual, F.col("text"))).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that recur across a document's source; every document stays, null texts too."""
    cleaned, _ = line_dedup.drop_boilerplate(docs)
    return cleaned.select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and one of repeated rows.

    Null texts count as empty ones, which are duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read small sources up to twice, so that sources get nearer to equal shares of all tokens.

    Documents that are read twice have two rows.  Documents without a source are a
    source of their own.
    """
    mixed, _, _ = mixing.mix(docs, most_repeats=2.0)
    return mixed.select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every document in the mixture, in blocks that have the proportions of all of it.

    Reading by ``block``, then ``place``, gives the mixture's order.  A document that
    is read again is cut anew.  Null texts have null pieces.
    """
    vocabulary = pieces.load_vocabulary()
    dealt, draw = mixing.deal(docs)
    seed = F.struct("doc_id", f"{draw}.pass")
    return dealt.select(f"{draw}.*", "doc_id", "source", "lang", pieces.encode(F.col("text"), seed, vocabulary).alias("pieces"))


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near_duplicates", one_of_each),
    ("mixture", balanced),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus_pipeline", sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
