"""Byte-pair encoding and decoding of whole texts.

Encoding is exact and needs no merge loop. An Aho-Corasick automaton over the
vocabulary finds the longest token at every byte of a piece; the encoder takes
these greedily and asks a pair-compatibility table whether merging would keep
two neighbouring tokens apart. If not, it tries the next shorter token, and
where none is left it goes back one token. A token sequence in which every
neighbouring pair is compatible is the one that the merges produce, so the
first sequence to reach the end of the piece is the answer. No (position,
token) is tried twice, which keeps the time linear in the piece.

Decoding looks each token up in one byte string through a table of offsets.

A text's ids are carried as packed little-endian unsigned 32-bit integers, the
layout of binary training shards.
"""

from __future__ import annotations

import json

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# The split pattern of byte-level vocabularies. White space is spelled out as
# Unicode's White_Space property, which leaves out the separators U+001C to U+001F.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces whose encoding a task remembers before it starts afresh (about 150 bytes each).
REMEMBERED_PIECES = 700_000
FOREVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one byte-level vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}

        self.merge = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(merges)}
        self.made = {t: self.merge[pair] for t, pair in self.parts.items()}  # single bytes are never made
        self.compatible: dict[tuple[int, int], bool] = {}

        self.size = {i: len(text) for i, text in self.bytes.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in ids.items():
            if i not in self.special.values() and self._is_reachable(i):
                self.automaton.add_word(self.bytes[i].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}

        self.pieces = regex.compile(PIECES)
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.specials = regex.compile(f"({'|'.join(names)})") if names else None
        self.seen: dict[str, bytes] = {}

        size = max(self.bytes) + 1
        self.blob = np.frombuffer(b"".join(self.bytes.get(i, b"") for i in range(size)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(self.bytes.get(i, b"")) for i in range(size)])])

    def _is_reachable(self, token: int) -> bool:
        """Whether merging the token's own bytes ends in this token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self._stay_apart(left, right, until=self.made[token])

    def _stay_apart(self, left: int, right: int, until: int = FOREVER) -> bool:
        """Whether no merge ranked before ``until`` joins bytes of both tokens.

        Takes the merges that built the two tokens back, latest first. Of two
        parts that touch, a merge across the border wins if it ranks before the
        merge that used up either part; at equal rank the one further left wins.
        """
        left_used = right_used = until
        while True:
            across = self.merge.get((left, right), FOREVER)
            if across < left_used and across <= right_used:
                return False
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_used, left = left_made, self.parts[left][1]
            else:
                right_used, right = right_made, self.parts[right][0]

    def _pair_fits(self, left: int, right: int) -> bool:
        fits = self.compatible.get((left, right))
        if fits is None:
            fits = self.compatible[left, right] = self._stay_apart(left, right)
        return fits

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.bytes[token].decode("latin-1")
            self.shorter[token] = next(
                (self.automaton.get(text[:n]) for n in range(len(text) - 1, 0, -1) if self.automaton.exists(text[:n])), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        text, size, fits = piece.decode("latin-1"), self.size, self.compatible.get
        longest = self.automaton.iter_long(text)  # (end, token), each from where the one before ends
        out = [-1]
        last, at, token = -1, 0, next(longest)[1]
        dead = set()  # places from which no sequence of tokens reaches the end
        while True:
            end = at + size[token]
            if end not in dead and (last < 0 or fits((last, token)) or self._pair_fits(last, token)):
                out.append(token)
                if end == len(text):
                    return out[1:]
                longest = longest or self.automaton.iter_long(text, end)
                last, at, token = token, end, next(longest)[1]
                continue
            longest = None
            shorter = self._next_shorter(token)
            while shorter is None:
                dead.add(at)
                token = out.pop()
                last = out[-1]
                at -= size[token]
                shorter = self._next_shorter(token)
            token = shorter

    def _encode_plain(self, text: str) -> bytes:
        seen = self.seen
        packed = []
        for piece in self.pieces.findall(text):
            ids = seen.get(piece)
            if ids is None:
                if len(seen) >= REMEMBERED_PIECES:
                    seen.clear()
                    self.compatible.clear()
                ids = b"".join([self.packed[i] for i in self.encode_piece(piece.encode())])
                if len(piece) < 100:
                    seen[piece] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> bytes:
        """Packed ids; the vocabulary's special tokens are recognised in the text."""
        if self.specials is None:
            return self._encode_plain(text)
        parts = self.specials.split(text)
        return b"".join(self.packed[self.special[p]] if i % 2 else self._encode_plain(p)
                        for i, p in enumerate(parts) if p)

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        if not len(ids):
            return ""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        before = np.cumsum(sizes) - sizes
        places = np.repeat(starts - before, sizes)
        places += np.arange(len(places))
        return self.blob[places].tobytes().decode("utf-8", "replace")


def _codec(shared) -> Codec:
    """The codec of this Python worker. It is kept with the broadcast vocabulary, so
    that later tasks find the pieces that earlier ones have encoded."""
    held = shared.value
    if "codec" not in held:
        held["codec"] = Codec(held["vocabulary"])
    return held["codec"]


class TextCodec:
    """Column functions that encode and decode with one vocabulary file.

    The file (``tokenizers`` JSON of a byte-level BPE) is read once, where the
    job is started, and sent to the tasks.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as f:
            shared = spark.sparkContext.broadcast({"vocabulary": f.read()})

        @arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(shared)
            return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

        @arrow_udf("string")
        def decode(packed: pa.Array) -> pa.Array:
            codec = _codec(shared)
            return pa.array([codec.decode(p.as_py() or b"") for p in packed], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Packed ids of each text; a NULL text counts as empty."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        return self._decode(ids)


def token_digests(docs: DataFrame, codec: TextCodec) -> DataFrame:
    """Per document: its id, the number of tokens, and SHA-256 digests of the
    packed ids and of the text decoded from them.

    Repeated rows and NULL ids are kept as they come; a NULL or empty text has
    no tokens. Other columns are ignored.
    """
    encoded = docs.select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode(codec.decode("ids"), "UTF-8"), 256).alias("decoded_sha256"))
