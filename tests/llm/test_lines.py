"""Repeated lines against a plain loop over small made-up documents."""

import random

from gearwatch.llm import lines

SCHEMA = "doc_id long, text string, kept string, lines int"
WHITE = " \t\n\x0b\x0c\r"


def plain(rows, least=10):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))
    first = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                first[key(line)] = min(first.get(key(line), doc), doc)
    found = []
    for doc, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if doc is None or len(key(line)) < least or first[key(line)] == doc]
        found.append((doc, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def found(spark, rows, parts):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return sorted((tuple(row) for row in lines.without_repeated_lines(docs).collect()), key=str)


def test_lines_equal_a_plain_loop(spark):
    draw = random.Random(4)
    pool = ["Subscribe to our letter", "subscribe TO our letter  ", "\tshort", "exactly 10", "only nine", "É capital letter", "é capital letter", "", "x" * 5000]
    rows = [(i, "\n".join(draw.choice([*pool, f"own line {i} {n}"]) for n in range(draw.randrange(9))), "own", 7) for i in range(60)]
    rows += [(100, None, "own", 7), (101, "", "own", 7), (102, "\n\n", "own", 7), (103, "Subscribe to our letter\nnew\r\nnew words here\nnew words here", None, None)]
    rows += [rows[-1], (None, "Subscribe to our letter", None, None), (-5, "exactly 10", None, None)]
    for parts in (1, 7):
        assert found(spark, rows, parts) == plain(rows)


def test_a_line_in_every_document_stays_in_the_first(spark):
    rows = [(i, f"a very common line\nline of document {i}", None, None) for i in range(2000)]
    assert found(spark, rows, 40) == plain(rows)


def test_false_suspects_stay(spark, monkeypatch):
    """With filters of few bits nearly every line is a suspect, and the result is the same."""
    monkeypatch.setattr(lines, "hashed", lambda keys: lines.np.array([len(key) for key in keys], lines.np.uint64))
    rows = [(i, f"line of document {i}\na very common line", None, None) for i in range(50)]
    assert found(spark, rows, 3) == plain(rows)


def test_no_documents(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
