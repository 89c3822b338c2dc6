"""Near copies, repeated passages and repeated strings against brute force."""

import random
import time

from pyspark.sql import functions as F

from gearwatch.llm import jaccard, links, passages, suffixes, tables
from gearwatch.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, id string, size int"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(words))


def near_copies():
    """Made-up documents: copies with edits, exact copies, short, empty and null ones."""
    draw = random.Random(3)
    texts = [None, "", "  \n", "one", "One", "two words"]
    for words in (5, 12, 40, 200, 900):
        base = prose(draw, words).split()
        for edits in (0, 0, 1, 2, words // 60, words // 25, words // 10):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(words)] = "edited"
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return list(enumerate(texts))


def groups(pairs, ids):
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def test_similar_documents_equal_brute_force(spark):
    rows = near_copies()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[n:n + 4]) for n in range(max(1, len(words) - 3))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = groups(linked, sets)
    found = jaccard.similar_documents(spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA)).collect()
    assert {(row["doc_id"], row["n_shingles"], row["component_id"]) for row in found} == {(i, len(sets[i]), expected[i]) for i in sets}


def test_a_common_line_does_not_pair_all_its_documents(spark, monkeypatch):
    """Made-up documents that share a line of 30 words and nothing else."""
    draw = random.Random(4)
    line, compared, finer = prose(draw, 30), [], jaccard.may_be_similar
    monkeypatch.setattr(jaccard, "may_be_similar", lambda pairs, *rest: compared.append(pairs.count()) or finer(pairs, *rest))
    docs = spark.createDataFrame([(i, f"{prose(draw, 60)} {line}", "x", 1) for i in range(200)], SCHEMA)
    assert all(row["component_id"] == row["doc_id"] for row in jaccard.similar_documents(docs).collect())
    assert sum(compared) < 200


def test_paragraph_sketches_are_those_of_their_sets():
    draw = random.Random(6)
    for text in (prose(draw, 3), prose(draw, 200), "ab cd " * 40 + prose(draw, 80)):
        for _, _, start, end, size, sketch in zip(*passages.paragraphs(text)):
            own = shingle_set(text[start:end], passages.SHINGLE)
            assert (size, sketch) == (len(own), links.parity(own, 1)[0])


def test_items_of_different_groups_are_paired_once(spark):
    """Made-up items that share many keys, more than they carry along; all are near each other."""
    draw = random.Random(7)
    held = {i: set(draw.sample(range(60), draw.choice((2, 10, 40)))) for i in range(40)}
    rows = [(key, i, i % 4, 0, 4) for i, keys in held.items() for key in keys]
    open_keys = spark.createDataFrame(rows, "key long, id long, group long, main long, groups long")
    sketches = spark.createDataFrame([(i, 100, 0) for i in held], "id long, size long, parity0 long")
    found = [(row["a"], row["b"]) for row in links.crossed_pairs(open_keys, sketches, links.may_be_similar(1, 85), 1).collect()]
    assert set(found) == {(a, b) for a in held for b in held if a < b and a % 4 != b % 4 and held[a] & held[b]}
    assert len(found) < 1.2 * len(set(found))
    kept = {(row["key"], row["id"]) for row in links.distinct_keys(open_keys.union(open_keys.selectExpr("key + 100", "id", "group", "main", "groups"))).collect()}
    assert kept <= {(row[0], row[1]) for row in rows}


def test_exact_copies_are_compared_as_one(spark, monkeypatch):
    """Made-up texts with 30 copies each, and a version of each that is not similar enough."""
    draw = random.Random(8)
    compared, check = [], links.checked
    monkeypatch.setattr(links, "checked", lambda pairs, *rest: compared.append(pairs.count()) or check(pairs, *rest))
    texts = []
    for _ in range(4):
        words = prose(draw, 200).split()
        texts += [" ".join(words)] * 30 + [" ".join([*words[:170], *prose(draw, 30).split()])] * 30
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row["component_id"] for row in jaccard.similar_documents(docs.repartition(5)).collect()}
    assert found == {i: texts.index(text) for i, text in enumerate(texts)}
    assert sum(compared) < 30


def test_stored_tables_leave_no_shuffle_files(spark):
    def files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}

    before = files()
    tables.stored(spark.range(1000).repartition(3))
    stop = time.monotonic() + 20
    while (left := files() - before) and time.monotonic() < stop:
        time.sleep(0.2)
    assert not left


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row["group"] for row in links.components(chain).collect()} == {0}


def test_removed_bytes_equal_brute_force(spark):
    draw = random.Random(5)
    common, line = prose(draw, 60), "=" * 130
    texts = [common, f"x {common} y", line * 3, None, "", prose(draw, 30) + line, f"é{common[:150]}é{common[100:]}", "ab" * 200, common, prose(draw, 200)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = {x for p in range(len(data) - 99) if seen.setdefault(data[p:p + 100], (i, p)) < (i, p) for x in range(p, p + 100)}
        expected[i] = bytes(byte for n, byte in enumerate(data) if n not in covered)
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    for parts in (1, 7):
        found = suffixes.without_repeats(docs.repartition(parts)).collect()
        assert {row["doc_id"]: bytes(row["kept"]) for row in found} == expected
    whole = suffixes.without_repeats(docs, whole_characters=True).collect()
    assert all(bytes(row["kept"]).decode() is not None for row in whole)
    assert suffixes.without_repeats(docs.limit(0)).count() == 0


def test_suffix_classes_need_the_blind_trie():
    head = b"h" * suffixes.SHALLOW
    tails = [b"abcd", b"abce", b"abcd", b"zzzz", b"abce", b"aaaa"]
    import numpy as np
    classes = suffixes.sorted_classes(np.stack([np.frombuffer(head + tail, np.uint8) for tail in tails]))
    assert classes[0] == classes[2] != classes[1] == classes[4] and classes[3] == classes[5] == -1


def test_shared_passages_are_found_and_others_left_alone(spark):
    draw = random.Random(9)
    shared = prose(draw, 51)
    texts = [f"{prose(draw, 80)} {shared} {prose(draw, 40)}" for _ in range(4)] + [prose(draw, 150) for _ in range(6)] + [None, "", "short text"]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    for parts in (1, 5):
        found = passages.repeated_passages(docs.repartition(parts)).collect()
        assert {row["doc_id"]: row["n_removed"] > 0 for row in found} == {0: False, 1: True, 2: True, 3: True}


def test_edited_passages_are_found(spark):
    """Made-up passages of 57 words, repeated in another document with the middle word changed."""
    draw = random.Random(11)
    rows = []
    for i in range(100):
        passage = prose(draw, 57).split()
        edited = [*passage[:28], "edited", *passage[29:]]
        rows += [(2 * i + n, f"{prose(draw, 70)} {' '.join(words)} {prose(draw, 70)}", "x", 1) for n, words in enumerate((passage, edited))]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).where("n_removed > 0").collect()
    assert all(row["doc_id"] % 2 and row["kept_in"] == [row["doc_id"] - 1] for row in found)
    assert len(found) >= 93
    texts = {row[0]: row[1].encode() for row in rows}
    outside = [len(texts[row["doc_id"]][x["start"]:x["end"]].split()) for row in found for x in row["removed"]]
    assert max(outside) <= 57 + 2 * 5


def test_copies_of_short_texts_are_found(spark):
    draw = random.Random(12)
    texts = [prose(draw, words) for words in (1, 4, 5, 12, 29, *range(30, 52))]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts + texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).where("n_removed > 0").collect()
    assert {row["doc_id"] for row in found} == set(range(len(texts), 2 * len(texts)))
