"""Byte-pair encoding by depth-first traversal of a trie of the distinct words.

BPE has a useful property: the tokens of a word's prefix are the tokens of a
shorter prefix plus one last token.  So each trie node needs only its *last
token*, and two words that share a prefix share the states along it.  Sorting
the distinct words of a batch visits their trie depth first; only the path from
the root to the current word is held in memory.

A token can follow another one if no merge would ever cross their boundary.
That is decided from the merge ranks alone and remembered per pair.

The vocabulary is read from a ``tokenizer.json`` file with a BPE model, an NFC,
whitespace and lower-case normaliser, a pattern that cuts texts into words, and
a byte-level alphabet.  Ids and decoded texts equal those of the ``tokenizers``
library (without added special tokens, padding or truncation).

Python's Unicode tables may be of another version than the library's.  Texts
with characters on which they differ are lower-cased and cut by the library.

NULL and empty texts encode to no ids and decode to an empty text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm import texts

CACHED_BYTES = 48 << 20  # of remembered pieces and their ids, in each of two generations
CACHED_PAIRS = 500_000  # of neighbouring tokens
PART_BYTES = 1 << 20  # texts that are encoded together
_FINAL = 0x4000  # a symbol that ends a word is its character moved up by this
_NEVER = 1 << 60
# runs of anything but Unicode white space
_PIECES = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def _disputed(library: Tokenizer) -> str:
    """Ranges, as in a character class, of code points on which Python's Unicode tables and the library's may differ.

    These are the ones that Python does not know, and marks that the library sorts otherwise.
    """
    def moved(c: str) -> bool:
        return any(library.normalizer.normalize_str(x) != unicodedata.normalize("NFC", x).lower() for x in (f"x{c}\u0301", f"x\u0301{c}", f"x{c}\u0334"))

    odd = [unicodedata.category(c) == "Cn" or unicodedata.combining(c) > 0 and moved(c) for c in map(chr, range(0x110000))]
    edges = np.flatnonzero(np.diff(odd, prepend=False, append=False)).tolist()
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2]))


class Vocabulary:
    """Tokens, merge ranks and splitting rules of one tokenizer file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, suffix = parsed["model"], parsed["model"]["end_of_word_suffix"]
        steps = [n["type"] for n in parsed["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not suffix or steps != ["NFC", "Replace", "Lowercase"] or parsed["decoder"]:
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.names = {i: t for t, i in (model["vocab"] | self.special).items()}
        # the library's splitting rules without its tokens
        self.rules = json.dumps(parsed | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None})
        self.disputed = _disputed(Tokenizer.from_str(self.rules))

        def symbols(token: str) -> str:
            if not token.endswith(suffix):
                return token
            body = token[:-len(suffix)]
            return body[:-1] + chr(ord(body[-1]) + _FINAL)

        self.ids = {symbols(t): i for t, i in model["vocab"].items()}
        size = max(self.names) + 1
        self.length = [0] * size
        for t, i in self.ids.items():
            self.length[i] = len(t)
        self.born, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.rank: dict[tuple[int, int], int] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            x, y, made = model["vocab"][a], model["vocab"][b], model["vocab"][a + (b if suffix not in a else "")]
            self.rank[x, y], self.born[made], self.left[made], self.right[made] = r, r, x, y
        self.steady = [self.born[t] < 0 or not self._crossed(self.left[t], self.right[t], self.born[t]) for t in range(size)]
        self._prepare()

    def _prepare(self) -> None:
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0
        self._odd = re.compile(f"[{self.disputed}]")
        self._library = Tokenizer.from_str(self.rules)
        self._split = regex.compile(f"(?:{self.pattern})|\n")
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._bytes = str.maketrans({chr(b): c for b, c in enumerate(_byte_alphabet()) if b != 10})
        self._packed = [t.to_bytes(4, "little") for t in range(len(self.length))]
        self._heads = {t[:n] for t in self.ids for n in range(len(t) + 1)}
        self._states: dict[str, dict] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _crossed(self, a: int, b: int, own: int = -1) -> bool:
        """Whether a merge other than ``own`` joins the end of ``a`` to the start of ``b``.

        Goes back in time through the merges that built both sides.  Two
        neighbours merge if that comes before either is used up; of equal
        ranks, the leftmost comes first.
        """
        a_ends = b_ends = _NEVER
        while True:
            r = self.rank.get((a, b), _NEVER)
            if r != own and r < a_ends and r <= b_ends and r < _NEVER:
                return True
            if self.born[a] > self.born[b]:
                a_ends, a = self.born[a], self.right[a]
            elif self.born[b] >= 0:
                b_ends, b = self.born[b], self.left[b]
            else:
                return False

    def _move(self, state: dict, symbol: str) -> tuple[dict, list[tuple[int, int]]]:
        """Where ``symbol`` leads from ``state``, and the tokens (with lengths) that may end there.

        A state is the longest end of the text so far that starts some token.
        States and moves are made when first needed.
        """
        end = state[""] + symbol
        while end not in self._heads:
            end = end[1:]
        tokens = [self.ids.get(end[i:]) for i in range(len(end))]
        ends = [(t, self.length[t]) for t in tokens if t is not None and self.steady[t]]
        state[symbol] = move = (self._states.setdefault(end, {"": end}), ends)
        return move

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each distinct word (in byte-level symbols, the last one final)."""
        length, apart, packed = self.length, self._apart, self._packed
        out: dict[str, bytes] = {}
        # along the current path of the trie: each prefix's last token and state
        before, last, states = "", [-1], [self._states.setdefault("", {"": ""})]
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], states[shared + 1:]
            state = states[-1]
            for end in range(shared, len(word)):
                symbol = word[end]
                state, ends = state.get(symbol) or self._move(state, symbol)
                for t, size in ends:
                    start = end + 1 - size
                    if not start:
                        break
                    pair = last[start] << 20 | t
                    free = apart.get(pair)
                    if free is None:
                        free = apart[pair] = not self._crossed(last[start], t)
                    if free:
                        break
                else:
                    raise ValueError(f"no token ends {word[:end + 1]!r}")
                last.append(t)
                states.append(state)
            tokens, end = [], len(word)
            while end:
                t = last[end]
                tokens.append(packed[t])
                end -= length[t]
            tokens.reverse()
            out[word] = b"".join(tokens)
            before = word
        return out

    def _cut(self, pieces: Sequence[str]) -> list[list[str]]:
        """The words of each piece in byte-level symbols."""
        # one pass over all pieces, a newline after each; then the same in byte-level symbols
        cut = self._split.findall("\n".join(pieces) + "\n")
        symbols = "\r".join(cut).encode().decode("latin-1").translate(self._bytes | {13: "\r"}).split("\r")
        ends = [i for i, w in enumerate(symbols) if w == "\n"]
        return [symbols[a + 1:b] for a, b in zip([-1, *ends], ends)]

    def _cut_by_library(self, piece: str) -> list[str]:
        return [w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(piece)]

    def _learn(self, pieces: Sequence[str]) -> None:
        """Encode unseen pieces (runs without white space) and remember their packed ids."""
        odd = {p for p in pieces if not p.isascii() and self._odd.search(p)}
        plain = [p for p in pieces if p not in odd]
        rows = {p: self._cut_by_library(p) for p in odd} | (dict(zip(plain, self._cut(plain))) if plain else {})
        final = {w: w[:-1] + chr(ord(w[-1]) + _FINAL) for row in rows.values() for w in row}
        found = self.encode_words(set(final.values()))
        for piece, row in rows.items():
            self._remember(piece, b"".join([found[final[w]] for w in row]))

    def _remember(self, piece: str, ids: bytes) -> None:
        self._known[piece] = ids
        self._held += 2 * len(piece) + len(ids) + 180  # of which 180 for two objects and their entry

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if self._odd.search("".join(set(text))):
            return self._library.normalizer.normalize_str(text)
        # a capital sigma becomes the plain small one wherever it stands, unlike in str.lower
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, batch: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        rows = []
        for text in batch:
            text = text or ""
            parts = self._specials.split(text) if any(t in text for t in self.special) else [text]
            row: list[str | bytes] = []
            for i, part in enumerate(parts):
                if i % 2:
                    row.append(self.special[part].to_bytes(4, "little"))
                else:
                    row += _PIECES.findall(self._normal(part))
            rows.append(row)
        if self._held > CACHED_BYTES:
            # pieces that occur again move on to the next generation, the others go with this one
            self._known, self._older, self._held = {}, self._known, 0
        if len(self._apart) > CACHED_PAIRS:
            self._apart.clear()
        known = self._known
        new = {p for row in rows for p in row if p not in known and isinstance(p, str)}
        for piece in new & self._older.keys():
            self._remember(piece, self._older[piece])
        new -= known.keys()
        if new:
            self._learn(list(new))
        return [b"".join([p if isinstance(p, bytes) else known[p] for p in row]) for row in rows]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, special ones included, joined by single spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str) -> Vocabulary:
    """Parse a tokenizer file on the driver; the result is a few megabytes for any corpus."""
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def _with_columns(df: DataFrame, vocabulary: Vocabulary, source: str, outs: dict[str, str], work) -> DataFrame:
    """Add columns ``outs`` (name and type), computed by ``work(vocabulary, values)`` from column ``source`` of each batch."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [c for c in df.columns if c not in outs]
    # one struct holds all other columns under names of their own
    given = df.select(F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)]).alias("rest"), F.col(f"`{source}`").alias("value"))
    places = [f"out{i}" for i in range(len(outs))]
    schema = given.select("rest", *[F.lit(None).cast(kind).alias(p) for p, kind in zip(places, outs.values())]).schema
    kinds = [pa.binary() if kind == "binary" else pa.string() for kind in outs.values()]

    def run(batch: pa.RecordBatch):
        # a part at a time, so that long texts do not add up
        value, at = batch.column(1), 0
        sizes = pc.fill_null(pc.binary_length(value), 0).to_numpy(zero_copy_only=False).cumsum()
        while at < len(value):
            below = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, below + PART_BYTES)))
            part = batch.slice(at, end - at)
            done = work(shared.value, part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, done, kinds)], names=["rest", *places])
            at = end

    made = texts.map_texts(given, schema, run)
    return made.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(rest)], *[F.col(p).alias(out) for p, out in zip(places, outs)])


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "ids") -> DataFrame:
    """Add binary column ``out``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    A column that already has the name ``out`` is replaced; all others stay.
    """
    return _with_columns(df, vocabulary, text, {out: "binary"}, lambda v, values: [v.encode(values)])


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add string column ``out``: the text that packed ``ids`` stand for (NULL reads as no ids)."""
    return _with_columns(df, vocabulary, ids, {out: "string"}, lambda v, values: [[v.decode(x or b"") for x in values]])


def round_trip(df: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "ids", back: str = "decoded") -> DataFrame:
    """Add both the ids of ``text`` and the text that they decode to, in one pass with one vocabulary per worker."""
    def work(v: Vocabulary, values: list[str | None]) -> list[list]:
        ids = v.encode(values)
        return [ids, [v.decode(x) for x in ids]]

    return _with_columns(df, vocabulary, text, {out: "binary", back: "string"}, work)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; keep the ids' number and a digest of both directions."""
    both = round_trip(docs.select("doc_id", "text"), read_vocabulary(path))
    return both.select("doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded texts of all documents."""
    return encoded_digests(texts.documents(spark, base_dir), vocabulary_path())
