"""Phrase counts, summaries and collocations against plain loops over small made-up documents."""

import random
import re
from collections import Counter

import numpy as np

from gearwatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, score string, phrase int"


def made_up(texts=400):
    draw = random.Random(8)
    words = ["New", "york", "city", "the", "THE", "of", "été", "a-b", "x"] + [f"w{n}" for n in range(40)]
    weights = [9, 9, 5, 20, 9, 9, 3, 3, 3] + [1] * 40
    rows = []
    for i in range(texts):
        text = "".join(draw.choice([" ", " ", "\t", "  ", ", ", ".\n", "!"]) + word for word in draw.choices(words, weights, k=draw.randrange(60)))
        rows.append((i, text + " new york city hall", draw.choice(["en", "en", "de", None, "und"]), "own", 1))
    return rows + [(None, None, "en", None, None), (-1, "", "fr", None, None), (5, " .;\n ", None, None, None)]


def plain_counts(rows):
    counts = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [word for word in re.split("[ \t]+", piece) if word]
            own[""] += len(words)
            for size in range(1, 5):
                own.update(" ".join(words[at:at + size]) for at in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, least, top):
    found = []
    for lang, counts in plain_counts(rows).items():
        frequent = {phrase: a for phrase, a in counts.items() if a >= least and " " in phrase}
        ranked = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * f >= 80 * a for longer, f in frequent.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((2000000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, counts[""], -score))
    return sorted(found)


def test_collocations_equal_a_plain_loop(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_collocations(rows, 30, 2000)
    assert len(expected) > 20
    for parts in (1, 6):
        assert sorted(tuple(row) for row in phrases.collocations(docs.repartition(parts)).collect()) == expected
    assert sorted(tuple(row) for row in phrases.collocations(docs, least=12, top=5).collect()) == plain_collocations(rows, 12, 5)


def test_long_texts_are_cut_at_breaks_only(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 20)
    import pyarrow as pa
    texts = ["one two three. four five six seven eight nine ten eleven, twelve", "no break in this rather long text", "a.b"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": texts})
    found = Counter()
    for block in phrases.blocks(batch):
        for size, starts, _ in block.phrases():
            found.update(b" ".join(block.words[block.ids[at + n]] for n in range(size)).decode() for at in starts)
    assert found == plain_counts([(0, text, "en") for text in texts])["en"] - Counter({"": 99})


def test_a_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(2)
    keys = np.concatenate([np.repeat(np.arange(20), 30), draw.integers(100, 4000, 9000)]).astype(np.uint32)
    draw.shuffle(keys)
    capacity = len(keys) // 30 + 1
    held, counts, lost = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for own in np.array_split(keys, 50):
        held, counts, less = phrases.summary(np.concatenate([held, own]), np.concatenate([counts, np.ones(len(own), np.int64)]), capacity)
        lost += less
    assert 0 < lost < 30 and len(held) <= capacity
    assert set(range(20)) <= set(held[counts + lost >= 30])


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
