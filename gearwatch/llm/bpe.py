"""Exact byte-level BPE: encoding, decoding, and token counts at every prefix of a text.

Bytes are mapped to Latin-1 characters, so that a pyahocorasick automaton can hold the vocabulary.  A sequence of
tokens is what the merges give exactly when each two neighbours stay apart after merging their joined bytes.  That
test is memoised, and both the encoder and the prefix counts need only a few of them for each byte.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.memo import Memo
from gearwatch.session import ship_package

#: How texts are split before merging: contractions, then runs of letters, digits, other signs and white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for ASCII texts, for which the standard module takes half the time.
SPLIT_ASCII = re.compile(SPLIT.pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9").replace(" ?A-Za-z+| ?0-9+", " ?[A-Za-z]+| ?[0-9]+"), re.ASCII)
SPACES = regex.compile(r"\s\s+")
ROWS_AT_ONCE = 512


class Vocabulary:
    """Tokens as Latin-1 strings with their ids, and the rank of each merge of two tokens."""

    def __init__(self, ids: dict[str, int], rank: Callable[[str, str], int | None]):
        self.ids, self.rank = ids, rank
        self.longest = max(map(len, ids))
        self.automaton = ahocorasick.Automaton()
        for token in ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.halves = Memo(self._halves)
        self.shorter = Memo(self._shorter)
        self.fits = Memo(self._fits)
        self.packed = Memo(self._packed)
        self.counts = Memo(self._counts)

    def _halves(self, token: str) -> tuple[str, str, int]:
        """The two tokens whose merge makes ``token``, and the rank of that merge; single bytes have rank -1."""
        if len(token) == 1:
            return "", "", -1
        pairs = ((token[:n], token[n:]) for n in range(1, len(token)))
        splits = {pair: r for pair in pairs if pair[0] in self.ids and pair[1] in self.ids and (r := self.rank(*pair)) is not None}
        if len(splits) > 1:
            made = next(pair for pair in splits if self.fits_before(pair, splits[pair]))
            return *made, splits[made]
        (left, right), rank = next(iter(splits.items()))
        return left, right, rank

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbours stay apart; an empty first one asks about a text's first token, which always fits."""
        return not pair[0] or self.fits_before(pair, len(self.ids) + 1)

    def fits_before(self, pair: tuple[str, str], until: int) -> bool:
        """Whether no merge of a rank below ``until`` joins the end of the first token and the start of the second.

        Goes back in time: undoes the latest merge next to the border, and asks at each step whether the two parts
        that touch would have merged before one of them was taken by its other neighbour."""
        left, right = pair
        left_until = right_until = until
        while True:
            rank = self.rank(left, right)
            if rank is not None and rank < left_until and (rank <= right_until if right_until < until else rank < until):
                return False
            left_made, right_made = self.halves[left], self.halves[right]
            if left_made[2] < 0 and right_made[2] < 0:
                return True
            if left_made[2] > right_made[2]:
                left, left_until = left_made[1], left_made[2]
            else:
                right, right_until = right_made[0], right_made[2]

    def _shorter(self, token: str) -> str:
        """The longest token that begins ``token`` and is shorter, or an empty string."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")

    def encode(self, piece: str) -> list[str]:
        """Tokens of one piece: take the longest match that fits its predecessor, and go back where none does.

        A position from which no token leads on is never tried again, so the work is linear in the piece."""
        if piece in self.ids:
            return [piece]
        fits, shorter, longest = self.fits, self.shorter, self.automaton.iter_long
        tokens, dead = [""], set()
        at, size = 0, len(piece)
        while at < size:
            token = next(longest(piece[at:at + self.longest]))[1]
            while not token or not fits[tokens[-1], token] or at + len(token) in dead:
                if token:
                    token = shorter[token]
                else:
                    dead.add(at)
                    token = tokens.pop()
                    at -= len(token)
                    token = shorter[token]
            tokens.append(token)
            at += len(token)
        return tokens[1:]

    def _packed(self, piece: str) -> bytes:
        tokens = self.encode(piece.encode().decode("latin-1"))
        return np.array([self.ids[token] for token in tokens], "<u4").tobytes()

    def _counts(self, piece: str) -> bytes:
        """Token counts after each character of a piece, as unsigned 32-bit integers.

        The last token of a prefix is the one token ending there that fits the last token of the rest."""
        text = piece.encode().decode("latin-1")
        last, count = [""] * (len(text) + 1), [0] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            start = end + 1 - len(token)
            if not count[end + 1] and self.fits[last[start], token]:
                last[end + 1], count[end + 1] = token, count[start] + 1
        out = np.array(count[1:], "<u4")
        if len(text) != len(piece):
            out = out[np.cumsum([len(char.encode()) for char in piece]) - 1]
        if piece in ("'re", "'ve", "'ll"):
            out[1] = 2  # without its last letter this is an apostrophe and a word
        return out.tobytes()


@lru_cache(maxsize=2)
def from_ranks(data: bytes) -> Vocabulary:
    """Vocabulary of a rank file: a base64 token and its rank on each line."""
    ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    return Vocabulary(ranks, lambda a, b: ranks.get(a + b))


@lru_cache(maxsize=2)
def from_json(data: bytes) -> tuple[Vocabulary, tuple[str, ...]]:
    """Vocabulary and special strings of a JSON tokenizer, whose tokens write each byte as a printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(b for b in range(256) if b not in shown)}
    spec = json.loads(data)
    special = tuple(token["content"] for token in spec["added_tokens"])
    plain = lambda token: "".join(map(byte.__getitem__, token))
    ids = {plain(token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    ranks = {tuple(map(plain, pair if isinstance(pair, list) else pair.split(" "))): i for i, pair in enumerate(spec["model"]["merges"])}
    return Vocabulary(ids, lambda a, b: ranks.get((a, b))), special


def split(text: str) -> list[str]:
    return (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)


def encode_text(vocabulary: Vocabulary, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    return b"".join(map(vocabulary.packed.__getitem__, split(text)))


def _plain_counts(vocabulary: Vocabulary, text: str) -> np.ndarray:
    pieces = split(text)
    counts = np.frombuffer(b"".join(map(vocabulary.counts.__getitem__, pieces)), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    whole = counts[np.cumsum(sizes) - 1] if pieces else counts
    counts += np.repeat(np.cumsum(whole) - whole, sizes)
    for spaces in SPACES.finditer(text):  # a prefix that ends in white space keeps it in one piece
        start, end = spaces.span()
        own = np.frombuffer(vocabulary.counts[spaces[0]], "<u4")
        counts[end - 1] = own[-1] + (counts[start - 1] if start else 0)
    return counts


def prefix_counts(vocabulary: Vocabulary, special: tuple[str, ...], text: str) -> np.ndarray:
    """Exact token count of ``text[:n]`` for n from 1 to its length; each special string counts as one token."""
    if not any(token in text for token in special):
        return _plain_counts(vocabulary, text)
    done, total, at = [], 0, 0
    for match in regex.finditer("|".join(map(regex.escape, sorted(special, key=len, reverse=True))), text):
        own = _plain_counts(vocabulary, text[at:match.start()])
        inside = _plain_counts(vocabulary, text[at:match.end()])[len(own):]
        inside[-1] = (own[-1] if len(own) else 0) + 1
        done += [own + total, inside + total]
        total += inside[-1]
        at = match.end()
    return np.concatenate([*done, _plain_counts(vocabulary, text[at:]) + total])


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _over_texts(docs: DataFrame, id_col: str, text_col: str, columns: dict[str, pa.DataType], schema: str, row: Callable[[str], tuple]) -> DataFrame:
    """One result row for each document, from its whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                made = zip(*(row(text.as_py()) for text in part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, made, columns.values())], ["id", *columns])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return own.mapInArrow(run, f"id long, {schema}").withColumnRenamed("id", id_col)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``id_col`` and ``ids``, token ids as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids.  Repeated rows stay, other columns are left out."""
    data = docs.sparkSession.sparkContext.broadcast(_read(rank_file))
    return _over_texts(docs, id_col, text_col, {"ids": pa.binary()}, "ids binary", lambda text: (encode_text(from_ranks(data.value), text),))


def decode(tokens: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids stand for; null ids give null."""
    data = tokens.sparkSession.sparkContext.broadcast(_read(rank_file))
    ship_package(tokens.sparkSession)

    @F.arrow_udf("binary")
    def back(ids: pa.Array) -> pa.Array:
        token = token_bytes(data.value)
        text = lambda packed: None if packed is None else b"".join(map(token.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return pa.array((text(packed.as_py()) for packed in ids), pa.binary())

    return tokens.withColumn("decoded", back(ids_col))


@lru_cache(maxsize=2)
def token_bytes(data: bytes) -> dict[int, bytes]:
    return {i: token.encode("latin-1") for token, i in from_ranks(data).ids.items()}


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text, and the characters of its longest prefix within ``budget`` tokens.

    Returns ``id_col``, ``n_bytes``, ``n_tokens`` and ``fits_chars``.  Null and empty texts have no tokens."""
    data = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def row(text: str) -> tuple[int, int, int]:
        counts = prefix_counts(*from_json(data.value), text)
        within = np.flatnonzero(counts <= budget)
        return len(text.encode()), int(counts[-1]) if text else 0, int(within[-1]) + 1 if len(within) else 0

    columns = dict.fromkeys(("n_bytes", "n_tokens", "fits_chars"), pa.int64())
    return _over_texts(docs, id_col, text_col, columns, "n_bytes long, n_tokens long, fits_chars long", row)
