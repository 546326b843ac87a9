"""Byte-level BPE encoding and decoding as a tree of text parts.

Encoding is treated as a monoid: a part of a text has a value (its tokens), and
the values of two neighbouring parts can be joined into the value of the whole.
A text is halved until its parts are short; parts are encoded on their own and
joined up the tree.  This bounds what the tokenizer works on at once, however
long a text is.

Why joining only has to look at the cut: the tokenizer first splits the text into
pieces with a pattern that is matched again from the end of each piece and looks
at most ``LOOK_AHEAD`` characters past it, and never back.  So

* left of the cut, every piece that ends at least ``LOOK_AHEAD`` characters before
  it is a piece of the whole text too;
* right of the cut, once a piece of the whole text starts where a piece of the
  right part starts, all later pieces are the same.

The text between those two places is encoded anew.  It grows until such a place is
found or the right part ends.  Decoding joins the bytes of the parts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from emporia.llm.tables import per_text, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the tokenizer splits text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: "'" is a piece of its own unless two letters such as "re" follow.
LOOK_AHEAD = 2
#: Characters that are encoded in one go.
LEAF = 1 << 16
WINDOW = 64


class TreeEncoder:
    """Encodes and decodes texts of any length with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: bytes, leaf: int = LEAF, window: int = WINDOW):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.pieces = regex.compile(PATTERN)
        self.lengths = {rank: len(token) for token, rank in vocabulary.items()}
        self.leaf, self.window = max(1, leaf), max(1, window)

    def encode(self, text: str) -> array:
        """The ids that the tokenizer gives the whole text, without special tokens."""
        if len(text) <= self.leaf:
            return array("I", self.encoding.encode_ordinary(text))
        middle = len(text) // 2
        return self._join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def decode(self, ids: array) -> Iterator[bytes]:
        """The text's bytes, part by part."""
        for start in range(0, len(ids), self.leaf):
            yield self.encoding.decode_bytes(ids[start:start + self.leaf].tolist())

    def _join(self, left: str, left_ids: array, right: str, right_ids: array) -> array:
        begin = self._last_sure_start(left)
        between, end = self._bridge(left[begin:], right)
        keep = self._tokens_in(reversed(left_ids), len(left[begin:].encode()))
        skip = self._tokens_in(right_ids, len(right[:end].encode()))
        return left_ids[:len(left_ids) - keep] + between + right_ids[skip:]

    def _last_sure_start(self, left: str) -> int:
        """Where the first piece starts that the right part might change.

        Pieces are matched from the start of a word near the end, or of the text if no word is near.
        """
        start, width = None, self.window
        while start is None and width < len(left):
            start = self._word_start(left, len(left) - width)
            width *= 2
        for piece in self.pieces.finditer(left, start or 0):
            if piece.end() > len(left) - LOOK_AHEAD - 1:
                return piece.start()
        return len(left)

    @staticmethod
    def _word_start(left: str, near: int) -> int | None:
        """The first place from ``near`` on where a piece starts whatever comes before it.

        A single space between a character that is not white space and a letter
        belongs to the letter's piece, and no piece runs across it.
        """
        for at in range(max(1, near), len(left) - 1):
            if left[at] == " " and not left[at - 1].isspace() and left[at + 1].isalpha():
                return at
        return None

    def _bridge(self, tail: str, right: str) -> tuple[array, int]:
        """Tokens from the tail of the left part to the first place where ``right`` alone starts a piece as well.

        Pieces are encoded one by one, since text that ends after a piece may be split otherwise.
        """
        width = self.window
        while width < len(right):
            part = right[:width]
            sure = width - LOOK_AHEAD - 1
            alone = {0} | {piece.end() for piece in self.pieces.finditer(part)}
            between = array("I")
            for piece in self.pieces.finditer(tail + part):
                end = piece.end() - len(tail)
                if end > sure:
                    break
                between.extend(self.encoding.encode_ordinary(piece[0]))
                if end in alone:
                    return between, end
            width *= 2
        return array("I", self.encoding.encode_ordinary(tail + right)), len(right)

    def _tokens_in(self, ids, n_bytes: int) -> int:
        """How many of the first ids make up exactly ``n_bytes`` bytes."""
        count = 0
        for token in ids:
            if n_bytes <= 0:
                break
            n_bytes -= self.lengths[token]
            count += 1
        return count


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> TreeEncoder:
    """One encoder per vocabulary and Python worker."""
    return TreeEncoder(ranks)


@lru_cache(maxsize=2)
def _decimals(size: int) -> list[str]:
    return [str(i) for i in range(size)]


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary, read where the job is submitted and sent to the tasks, which need no access to the folder."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode the column ``text`` and replace it by n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 covers the decimal ids joined by commas, decoded_sha256 the decoded
    bytes.  A NULL text counts as empty: no tokens, and the digests of no bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(data: bytes) -> tuple[int, str, str]:
        encoder = _encoder(shared.value)
        ids = encoder.encode(data.decode("utf-8", "replace"))
        names, listed, decoded = _decimals(encoder.encoding.n_vocab), hashlib.sha256(), hashlib.sha256()
        listed.update(",".join([names[i] for i in ids]).encode())
        for part in encoder.decode(ids):
            decoded.update(part)
        return len(ids), listed.hexdigest(), decoded.hexdigest()

    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    docs = docs.drop(*added)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
                       + [f"{name} {kind}" for name, kind in added.items()])
    return docs.mapInArrow(per_text(digests, [pa.int64(), pa.string(), pa.string()], list(added)), schema)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``token_ids`` (array of int) to the documents; a NULL text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("token_ids")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _encoder(shared.value)
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "token_ids"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["token_ids array<int>"])
    return docs.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every whole document, as digests, and the digest of what they decode to."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return token_digests(docs, read_ranks(tokenizer_dir))
