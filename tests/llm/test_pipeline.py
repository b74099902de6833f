"""Each stage of the corpus pipeline on small rows made up for it."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, __rank int"
rng = np.random.default_rng(12)
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}


def text_in(lang, words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), 1) for i, t, lang in rows], DOCS)


def kept_ids(df):
    assert df.columns == [c.split()[0] for c in DOCS.split(", ")]
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_documents_in_no_known_language_go(spark):
    rows = [(i, text_in(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(None, rows[0][1], None), (3, rows[3][1], "bb"), (90, None, "aa"), (91, "", "aa"),
           (92, "12 ...", None), (93, "漢字" * 60, None)]
    docs = frame(spark, rows + odd)
    assert kept_ids(pipeline.known_languages(spark, docs, "")) == sorted(
        [*range(40), 3, None], key=str)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = [text_in("aa", 80) for _ in range(3)]
    rows = [(i, texts[0], "aa") for i in (None, None, 4, 4, 2)]
    rows += [(7, texts[1], "aa"), (7, texts[2], "aa"), (8, None, "aa"), (9, "", None), (9, "", None)]
    found = pipeline.one_of_each_group(spark, frame(spark, rows), "").collect()
    assert sorted(r.text for r in found if r.text) == sorted(texts)
    assert len(found) == 6


def test_documents_with_a_benchmark_item_go(spark, tmp_path):
    item = text_in("bb", 12)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{text_in('aa')} {item}. {text_in('aa')}", "aa"), (2, text_in("aa"), None),
            (2, text_in("aa"), "aa"), (None, None, None)]
    docs = frame(spark, rows)
    assert kept_ids(pipeline.without_benchmarks(spark, docs, str(tmp_path))) == [2, 2, None]


def test_secrets_are_replaced_and_lengths_follow(spark):
    # The credential is made up.
    rows = [(1, "say password=hunter2secret now", "aa"), (1, "plain", "aa"), (None, None, None)]
    found = pipeline.without_secrets(spark, frame(spark, rows), "")
    assert [(r.text, r.n_chars) for r in found.orderBy("text").collect()] == [
        (None, None), ("plain", 5), ("say [secret] now", 16)]


def test_every_row_is_packed(spark):
    rows = [(1, "a b", "aa"), (1, "a b", "aa"), (None, None, None)]
    found = pipeline.packed(spark, frame(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in found if not r.start) == [
        (0, 1), (1, 3), (1, 3)]


@pytest.mark.parametrize("stage", [f for name, f in pipeline.STAGES])
def test_stages_take_empty_tables(spark, stage, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    assert stage(spark, frame(spark, [(1, "a", "b")]).limit(0), str(tmp_path)).count() == 0
