"""The corpus operators applied to whole tables, with production parameters.

Each job takes a session and the folder holding the tables and returns one row
per document, page or answer, with plain columns that downstream jobs can join.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions.staging import staged
from tabprofile.llm import codebooks, language_id, licences, line_dedup, mixing, neighbours, periodic_runs, pieces, quality_rules, sharding, simhash, text_likelihood, url_filter
from tabprofile.llm.columns import checkpointed
from tabprofile.sources.tables import read_table

FOLDS = 5


def _held_out(key: str = "doc_id", folds: int = FOLDS) -> Column:
    """True for the part of the documents that no model learns from; null keys too."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = language_id.train(docs.where(~_held_out()))
    found, language = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col(f"{language}.lang").alias("lang_pred"),
        F.col(f"{language}.score").alias("score"),
        F.col(f"{language}.bits_per_byte").alias("bits_per_byte"),
    )


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across its source."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    cleaned, dropped = line_dedup.drop_boilerplate(docs)
    return cleaned.select("doc_id", "source", F.col(dropped).alias("lines_dropped"), "text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it is in."""
    docs = read_table(spark, root, "documents")
    prints = checkpointed(docs.select(F.col("doc_id").alias("key"), simhash.fingerprints(F.col("text"), shingle=3).alias("print")))
    groups = simhash.grouped(prints, max_distance=2)
    return prints.withColumnRenamed("key", "doc_id").join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into sampled pieces and check that they spell its text."""
    docs = read_table(spark, root, "documents")
    vocabulary = pieces.load_vocabulary()
    encoded = docs.select("doc_id", "text", pieces.encode(F.col("text"), F.col("doc_id"), vocabulary).alias("pieces"))
    return encoded.select(
        "doc_id",
        F.when(F.col("pieces").isNull(), 0).otherwise(F.size("pieces")).alias("n_pieces"),
        pieces.decode(F.col("pieces"), vocabulary).eqNullSafe(F.col("text")).alias("lossless"),
        "pieces",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into eight shards of near equal size in bytes."""
    placed = sharding.shard(read_table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Read sources at most twice to balance them: one row each time a document is read."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed, sources, draw = mixing.mix(docs, most_repeats=2.0)
    weights = sources.select("source", "weight", "passes")
    return mixed.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), f"{draw}.*").join(F.broadcast(weights), "source")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Short or repetitive documents fail at once; rules learned from labelled
    documents decide on the rest.
    """
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    known = checkpointed(
        quality_rules.text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 50) | repetitive)
    )
    judged = known.where("not base_failed").join(labels.select("doc_id", (F.col("quality") == 0).alias("bad")), "doc_id")
    rule = quality_rules.first_match(quality_rules.learn(judged, "bad", "doc_id"))
    return known.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & rule.isNull()).alias("kept"),
        F.when(~F.col("base_failed"), rule).alias("rule"),
    )


# What curators decided about hosts and paths before any reputation was learned.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def article_text(html: Column) -> Column:
    """The running text of a page's article: no headline, no tags, entities read, spaces single."""
    body = F.regexp_replace(F.regexp_extract(html, r"(?s)<article>(.*?)</article>", 1), r"(?s)<h1>.*?</h1>", "")
    text = F.regexp_replace(F.regexp_replace(body, r"</?b>", ""), r"<[^>]+>", " ")
    for entity, character in {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&#39;": "'", "&amp;": "&"}.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return single_spaced(text)


def single_spaced(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"\s+", " "))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages as ``host, bad``: a page has the label of the document whose text it shows.

    Pages without an article and documents without text have no label.
    """
    # Without a document that has no text, pages that have none match nothing.
    filled = docs.where(F.col("text").rlike(r"\S"))
    texts = filled.select("doc_id", F.xxhash64(single_spaced(F.col("text"))).alias("text_key"))
    known = texts.join(labels, "doc_id").groupBy("text_key").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    shown = pages.select(url_filter.host_of(F.col("url")).alias("host"), F.xxhash64(article_text(F.col("html"))).alias("text_key"))
    return shown.join(known, "text_key").select("host", (F.col("bad") == 1).alias("bad"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url: curated rules first, then its host's reputation."""
    pages, docs, labels = (read_table(spark, root, t) for t in ("pages", "documents", "labels"))
    judged, judgement = url_filter.judge(pages.select("page_id", "url"), page_outcomes(pages, docs, labels), URL_RULES)
    return judged.select("page_id", f"{judgement}.*")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its licence."""
    return licences.scan(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    index = neighbours.build(vectors)
    return neighbours.search(index, vectors.where("vec_id % 20 = 0"), k=20)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress every embedding to four bytes; report the error, in all and by label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    coded, learned, place = codebooks.compress(vectors)
    entries = learned.entries.ravel().tolist() if learned else []
    rows = coded.select("vec_id", "label", F.lower(F.hex(f"{place}.code")).alias("code"), F.col(f"{place}.error").alias("error"))
    by_label = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(",".join(map(str, entries)).encode()).hexdigest()).alias("codebooks_sha256")
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run of repeated words, and checksums of all runs and of the text without them."""
    found, name = periodic_runs.find_runs(docs.select("doc_id", "text"))
    known = staged(found, "doc_id", f"{name}.runs", f"{name}.collapsed")
    # Greatest length first, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = staged(known, "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), listed.alias("listed"), "collapsed")
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return best.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of the words of nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = _held_out(folds=10)
    scored, place = text_likelihood.score(docs, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), f"{place}.n_tokens", f"{place}.n_known", f"{place}.train_tokens",
        F.col(f"{place}.base").alias("base_score"), F.col(f"{place}.score").alias("score"),
    )
