"""Every stage of corpus preparation on a small table of documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabprofile.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(11)
    words = {"aa": ["bade", "cabe", "deda", "fab", "gaba"], "zz": ["vuxu", "wyzu", "xyvo", "zow", "ruty"]}
    text = lambda lang: "\n".join(" ".join(draw.choices(words[lang], k=12)) + f" {draw.randint(0, 999)}" for _ in range(5))
    rows = [(i, "Home | About\n" + text(lang), lang, "big" if i % 4 else "small") for i, lang in enumerate(["aa", "zz"] * 100)]
    rows += [(300, rows[3][1], "zz", "big"), (301, None, None, None), (302, "1234 !?", None, "big"), (303, "", "aa", "big")]
    rows += [(304, "".join(draw.choices("QJKЖЩЮ漢字", k=600)), None, "big"), (5, rows[5][1], "zz", "big")]
    return spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)


def _ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_texts_in_no_known_language_go(spark, docs):
    kept = corpus_pipeline.known_languages(spark, docs, "")
    assert _ids(kept) == sorted([*range(200), 5, 300]) and kept.columns == docs.columns


def test_lines_of_the_whole_source_go(spark, docs):
    kept = corpus_pipeline.own_lines(spark, docs, "")
    assert _ids(kept) == _ids(docs) and kept.columns == docs.columns
    assert kept.where(F.col("text").contains("Home | About")).count() == 0


def test_one_of_all_copies_stays(spark, docs):
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    ids = _ids(kept)
    assert set(range(200)) <= set(ids) and ids.count(5) == 1 and 300 not in ids
    # A null and an empty text are the same document.
    assert 301 in ids and 303 not in ids and kept.columns == docs.columns


def test_small_sources_are_read_again(spark, docs):
    mixed = corpus_pipeline.balanced(spark, docs.where("doc_id < 200"), "")
    small = _ids(mixed.where("source = 'small'"))
    assert len(set(small)) == 50 and len(small) > 60 and mixed.columns == docs.columns
    assert _ids(mixed.where("source = 'big'")) == sorted([*(i for i in range(200) if i % 4), 5])


def test_pieces_keep_the_mixture_and_cut_repeats_anew(spark, docs):
    twice = docs.where("doc_id < 40").unionByName(docs.where("doc_id < 40")).unionByName(docs.where("doc_id = 301"))
    coded = corpus_pipeline.encoded(spark, twice, "")
    rows = coded.withColumn("text", pieces.decode(F.col("pieces"), pieces.load_vocabulary())).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == texts[r["doc_id"]] for r in rows if r["doc_id"] != 5)
    cuts = {}
    for r in rows:
        cuts.setdefault(r["doc_id"], {})[r["pass"]] = r["pieces"]
    assert cuts.pop(301) == {0: None}
    assert all(len(c) >= 2 and c[0] != c[1] for c in cuts.values())
    assert all(0 <= r["block"] < 64 for r in rows)
    again = {(r["doc_id"], r["pass"]): (r["block"], r["place"], r["pieces"]) for r in corpus_pipeline.encoded(spark, twice.repartition(3), "").collect()}
    assert again == {(r["doc_id"], r["pass"]): (r["block"], r["place"], r["pieces"]) for r in rows}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables_stay_empty(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
