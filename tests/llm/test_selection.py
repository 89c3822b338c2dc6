"""Search, mixing, chat formatting and language identification."""

import random

import numpy as np
from pyspark.sql import functions as F

from gearwatch.llm import chat, langid, mixing, neighbours, topk


def vectors(spark, count=600):
    draw = np.random.default_rng(1)
    rows = draw.integers(-9, 9, (count, 16)).astype(float)
    rows[5] = rows[7]
    odd = [(count, None), (count + 1, []), (count + 2, [None] * 16), (count + 3, [float("nan")] * 16)]
    return rows, spark.createDataFrame([*((i, row.tolist()) for i, row in enumerate(rows)), *odd], "vec_id long, embedding array<double>")


def test_top_k_equals_brute_force(spark):
    rows, table = vectors(spark)
    expected = set()
    for query in range(0, len(rows), 50):
        scores = sorted((-int(rows[query] @ row), i) for i, row in enumerate(rows) if i != query)[:5]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)}
    found = topk.top_k(table, F.col("id") % 50 == 0, rows_per_part=70).collect()
    assert {tuple(row) for row in found} == expected


def test_learned_partitions_find_most_neighbours(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = {(q, int(i)) for q in range(0, len(rows), 50) for i in [i for i in np.argsort(-(unit @ unit[q]), kind="stable") if i != q][:5]}
    found = neighbours.nearest(table, F.col("id") % 50 == 0, rows_per_part=70).collect()
    assert len(found) == len(near)
    assert len(near & {(row["query_id"], row["vec_id"]) for row in found}) >= 0.9 * len(near)
    assert neighbours.nearest(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 90), draw.choice("aaaabbc")) for i in range(900)] + [(900, None, None), (901, "", "z"), (902, "one two", None)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), lambda n: n % 3 + 1)
    sums = mixed.groupBy("source_size").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.col("taken") / F.greatest("size", F.lit(1))).alias("times"))
    for row in sums.collect():
        assert abs(row["taken"] - row["target"]) <= 3 and row["times"] <= 3
    assert sorted(mixed.collect()) == sorted(mixed.collect())


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets({"a": 10, "b": 10, None: 1000}, lambda n: 1, 3) == {"a": 30.0, "b": 30.0, None: 960.0}


def test_events_fold_into_the_last_version(spark):
    """A chat made up for this test: an edit drops later turns, a regeneration replaces an answer."""
    events = [(1, 0, 0, "delta", "user", "Hi"), (1, 1, 1, "delta", "assistant", "dropped"), (1, 0, 2, "edit", "user", r"Hello <b> \n"),
              (1, 1, 3, "delta", "assistant", "no"), (1, 1, 4, "regenerate", "assistant", "</turn>"), (1, 1, 5, "delta", "assistant", " ok"), (2, 0, 0, None, None, None)]
    found = chat.format_chats(spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")).collect()
    texts = {}
    for row in found:
        texts[row["conv_id"]] = texts.get(row["conv_id"], "") + row["formatted"]
    assert chat.parse(texts[1]) == [("user", r"Hello <b> \n"), ("assistant", "</turn> ok")]
    assert chat.parse(texts[2]) == [("", "")]


def test_held_out_languages(spark):
    draw = random.Random(4)
    words = {"en": "the of and to in is was for that with".split(), "de": "der die und in den von zu das mit sich".split(), "fr": "le de la et les des en un du une".split()}
    rows = [(i, lang, " ".join(draw.choices(words[lang], k=30))) for i, lang in enumerate(list(words) * 80)]
    table = spark.createDataFrame([*rows, (900, None, "123 ..."), (901, "en", None)], "doc_id long, lang string, text string")
    found = langid.predict(table, langid.fit(table.where("doc_id % 2 = 0"))).collect()
    assert np.mean([row["lang_pred"] == row["lang"] for row in found if row["doc_id"] < 900]) > 0.97
    assert {row["lang_pred"] for row in found if row["doc_id"] >= 900} == {"und"}
    assert {row["lang_pred"] for row in langid.predict(table, langid.fit(table.limit(0))).collect()} == {"und"}


def test_many_copies_leave_rare_languages_in_the_sample(spark):
    texts = spark.range(50).select(F.concat(F.lit("made-up text "), "id").alias("text"))
    copied = texts.orderBy(F.pmod(F.xxhash64("text"), F.lit(1 << 30))).first()["text"]
    rows = [("en", copied)] * 300 + [("en", f"another text {n}") for n in range(100)] + [("fo", f"ein tekstur {n}") for n in range(20)]
    sample = langid.balanced_sample(spark.createDataFrame(rows, "lang string, text string"), 80, 500).collect()
    found = [row["lang"] for row in sample]
    assert found.count("fo") == 20 and found.count("en") == 40
    assert len(set(sample)) == len(sample)


def test_training_sees_all_features_of_long_texts(spark, monkeypatch):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=6000)) for _ in range(4)]
    seen, learn = [], langid.follow_the_leader
    monkeypatch.setattr(langid, "follow_the_leader", lambda examples, *rest: seen.extend(examples) or learn(examples, *rest))
    langid.fit(spark.createDataFrame([("en" if i % 2 else "de", text) for i, text in enumerate(texts)], "lang string, text string"))
    assert sorted(len(at) - 1 for at, _ in seen) == sorted(len(np.unique(np.concatenate(langid.features(text)))) for text in texts)
