"""Token ids and prefix counts equal those of the tokenizer libraries."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
import tokenizers

from gearwatch.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["'re", "'ll", "'", "r", " ", "  ", "\n", "\t", " the", "hello", "é", "漢", "🙂", "<|endoftext|>", "<|end", "oftext|>", "!", "==", "1", "zzzz", "　", "aaaaaaaa"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    return ["", "a", " " * 300, "=" * 500, *("".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(500))]


def read(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library(texts, name):
    own = bpe.from_ranks(read(name))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, special_tokens={}, mergeable_ranks={token.encode("latin-1"): i for token, i in own.ids.items()})
    for text in texts:
        assert np.frombuffer(bpe.encode_text(own, text), "<u4").tolist() == library.encode_ordinary(text), text


def test_prefix_counts_equal_encoding_each_prefix(texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    vocabulary, special = bpe.from_json(read("byte_bpe_50k.json"))
    for text in texts[1:120]:
        expected = [len(library.encode(text[:n + 1], add_special_tokens=False).ids) for n in range(len(text))]
        assert bpe.prefix_counts(vocabulary, special, text).tolist() == expected, text


def test_round_trip_and_odd_rows(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "Köln 漢 🙂", "x"), (1, "Köln 漢 🙂", "x"), (2, "", "y"), (3, None, None)], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert sorted((row["doc_id"], bytes(row["decoded"]).decode()) for row in rows) == [(1, "Köln 漢 🙂"), (1, "Köln 漢 🙂"), (2, ""), (3, "")]
    counts = bpe.count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), 2).collect()
    assert {(row["doc_id"], row["n_tokens"] == 0, row["fits_chars"] > 0) for row in counts} == {(1, False, True), (2, True, False), (3, True, False)}
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_long_pieces_take_linear_time():
    vocabulary = bpe.from_ranks(read("byte_bpe_50k.tiktoken"))
    draw = random.Random(5)
    times = []
    for size in (50_000, 400_000):
        piece = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        start = time.process_time()
        assert "".join(vocabulary.encode(piece)) == piece
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0]
