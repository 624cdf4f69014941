import pytest

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS
from voxlake.llm import jobs


def _docs(spark, texts):
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_stages_take_odd_and_empty_tables(spark, small, stage):
    for texts in (ODD_TEXTS, []):
        docs = _docs(spark, texts)
        kept = stage(spark, docs, small)
        assert kept.count() <= 2 * len(texts)
        assert stage is corpus_pipeline.pack_sequences or kept.columns == docs.columns


def test_stages_decide_on_made_up_documents(spark, small):
    item = next(r.text for r in jobs.table(spark, small, "benchmark").collect() if len(r.text.split()) > 12)
    plain = " ".join(f"plain{i}" for i in range(80))
    docs = _docs(spark, [plain, plain.upper(), f"before {item} after", "my password=abcdefgh12 here", "another clean text"])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()} == {0, 2, 3, 4}
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, small).collect()} == {0, 1, 3, 4}
    texts = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.mask_secrets(spark, docs, small).collect()}
    assert texts[3] == ("my [removed] here", 17) and texts[4][0] == "another clean text"


def test_an_id_with_two_texts_loses_only_the_copy(spark, small):
    plain, other = (" ".join(f"{word}{i}" for i in range(80)) for word in ("plain", "other"))
    rows = [(1, plain), (2, plain), (2, other), (None, plain), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, text_hash string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, plain), (2, other), (None, plain), (3, None)}


def test_extra_columns_survive_decontamination(spark, small):
    docs = spark.createDataFrame([(1, "clean text", "a", "b")], "doc_id long, text string, found string, document string")
    assert [tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, small).collect()] == [(1, "clean text", "a", "b")]
