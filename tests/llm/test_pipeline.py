"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in texts], SCHEMA)


def test_copies_with_a_fifth_added_are_dropped(spark):
    base = [f"word{n}" for n in range(1000)]
    longer = base + [f"more{n}" for n in range(200)]
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(longer)), (3, " ".join(longer[600:]))])
    assert {row["doc_id"] for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_repeated_rows_do_not_multiply(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "another one"), (2, "another one"), (2, "another one")]
    docs = table(spark, rows)
    ids = lambda found: sorted(row["doc_id"] for row in found.collect())
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, "")) == [1, 2]
    assert ids(corpus_pipeline.cut_repeats(spark, docs, "")) == [1, 1, 2, 2, 2]
    assert ids(corpus_pipeline.mix_sources(spark, docs, "")) == [1, 1, 2, 2, 2]
