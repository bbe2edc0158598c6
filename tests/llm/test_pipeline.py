"""The corpus pipeline on a small folder: each stage's decisions take effect."""

import random

import corpus_pipeline
from llm.plain import ODD_TEXTS


def test_stages_hand_documents_on(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        following = stage(spark, documents, small_dir)
        assert following.schema.names == documents.schema.names, name
        documents = corpus_pipeline.materialize(following, "stage")
        assert documents.count() <= before
    assert 0 < documents.count() < before
    packed = corpus_pipeline.pack_sequences(spark, documents, small_dir)
    assert packed.select("doc_id").distinct().count() == documents.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()


def test_odd_documents_pass_every_stage(spark, small_dir):
    """Made-up documents: odd texts, repeated and missing ids, and columns that operators use names of."""
    long = " ".join(f"word{i % 97} of{i % 89}" for i in range(400))
    rows = [(i, t, None, i) for i, t in enumerate(ODD_TEXTS + [long, long + " end"])] + [(3, "again", "x", 1), (None, long, "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string, new_text long")
    for name, stage in corpus_pipeline.STAGES:
        if name == "quality classifier":  # it may well reject such texts; the others have to take them
            assert stage(spark, documents, small_dir).columns == documents.columns
        elif stage is not corpus_pipeline.pack_sequences:
            kept = stage(spark, documents, small_dir)
            groups = stage is corpus_pipeline.drop_near_duplicates
            assert kept.columns == documents.columns, name
            assert kept.count() < len(rows) if groups else kept.count() == len(rows), name
            assert stage(spark, documents.limit(0), small_dir).count() == 0, name
        else:
            packed = stage(spark, documents.where("doc_id is not null"), small_dir)
            assert packed.select("doc_id").distinct().count() == len(rows) - 2


def test_no_passage_of_fifty_words_is_left_in_two_documents(spark, small_dir):
    """Made-up texts: some quote a passage, others only share their words."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(400)]
    passages = [rng.choices(words, k=k) for k in (51, 60, 120)]
    texts = [rng.choices(words, k=rng.randint(20, 200)) for _ in range(60)]
    quoting = [[*t, *passages[i % 3], *t[:7]] for i, t in enumerate(texts[:30])]
    rows = [(i, " ".join(t)) for i, t in enumerate(quoting + texts[30:])]
    kept = corpus_pipeline.drop_repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"), small_dir)
    after = {r.doc_id: r.text.split() for r in kept.collect()}
    seen = {}
    for i, text in after.items():
        for k in range(len(text) - 49):
            assert seen.setdefault(tuple(text[k : k + 50]), i) == i
    assert all(after[i] == text.split() for i, text in rows[30:])
    assert all(len(after[i]) < len(text.split()) - 40 for i, text in rows[:30])
