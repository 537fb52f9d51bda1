"""Byte-pair encoding of a SentencePiece vocabulary, found by backtracking, and its decoding.

Byte-pair encoding merges the best-ranked neighbours again and again. Its result can be found
from left to right instead: take the longest piece that matches at the current place, and keep
it if it can stand beside the piece before it, otherwise try the next shorter one. If none
fits, step back over the last piece; a bit field remembers places that failed, so none is tried
twice. Two pieces can stand side by side exactly when merging their joint text again gives
those two pieces back. A sequence whose neighbours all can is the encoding, and there is only
one.

Matches come from an Aho-Corasick trie over the pieces. Where two characters stand side by side
in no piece, such as a letter and the space after it, no merge can cross. So a text is cut there
first, and its parts are encoded on their own. Parts repeat, so each worker remembers those it
has seen lately, within a fixed number.

Characters outside the vocabulary become byte pieces. A null text is an empty one and has no
tokens. Decoding gives the text back, except that the space mark itself turns into a space.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carstar.llm.words import hash_ranges, slabs
from carstar.sources.tables import read_table

SPACE = "▁"
REMEMBERED_PARTS = 40_000
REMEMBERED_PAIRS = 600_000


@dataclass(slots=True)
class Part:
    """An encoded part of a text: its ids, the ids as a comma-ended list, its decoded bytes."""

    ids: list[int]
    listed: bytes
    plain: bytes


class PieceEncoder:
    """Encoder and decoder for the merge-type vocabulary in a ``.model`` file."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        count = pieces.get_piece_size()
        self.byte_ids = [0] * 256
        self.id_of: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.text_of: dict[int, str | bytes] = {}
        for i in range(count):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text_of[i] = bytes([int(piece[3:5], 16)])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                self.id_of[piece] = i
                self.rank[piece] = pieces.get_score(i)
                self.text_of[i] = piece
        self.characters = {piece for piece in self.id_of if len(piece) == 1}
        self.trie = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.trie.add_word(piece, i)
        self._find_last_merges()
        #: The next shorter piece that starts a piece, or -1.
        self.shorter = {
            i: next((self.id_of[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.id_of), -1)
            for piece, i in self.id_of.items()
        }
        self.plain = {i: t if isinstance(t, bytes) else t.replace(SPACE, " ").encode() for i, t in self.text_of.items()}
        self._beside: dict[int, bool] = {}
        #: Whether no piece has these two bytes (first * 256 + second) side by side, and the
        #: second one starts a character.
        self.apart = np.repeat([(np.arange(256) & 0xC0) != 0x80], 256, 0).ravel()
        for piece in self.id_of:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8).astype(int)
            self.apart[data[:-1] * 256 + data[1:]] = False
        self._lately: dict[int, Part] = {}
        self._earlier: dict[int, Part] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces left after merging the best-ranked neighbours, leftmost first, to the end."""
        return self._merge(text)[0]

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """What :meth:`merge` returns, and the two parts that the last merge joined."""
        rank, none = self.rank.get, -math.inf
        parts, last = list(text), None
        ranks = [rank(a + b, none) for a, b in itertools.pairwise(parts)]
        while ranks and (best := max(ranks)) > none:
            at = ranks.index(best)
            last = parts[at], parts[at + 1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], none)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], none)
        return parts, last

    def _find_last_merges(self) -> None:
        """For each piece, the two parts it is merged from, if both always form before it."""
        self.made_of: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.id_of, key=len):
            if len(piece) > 1:
                parts, last = self._merge(piece)
                if parts == [piece] and all(len(x) == 1 or x in self.made_of and self.rank[x] > self.rank[piece] for x in last):
                    self.made_of[piece] = last

    def can_follow(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives the two pieces again.

        Follows the merges at the border back in time. The symbols that touch there are taken
        apart again, the one formed last first; the pieces stay two if at no time joining the
        touching symbols had a better rank than the merge that came next.
        """
        made_of, rank, none = self.made_of, self.rank, -math.inf
        if (len(left) > 1 and left not in made_of) or (len(right) > 1 and right not in made_of):
            return self.merge(left + right) == [left, right]
        next_merge, next_is_left = none, True
        while True:
            joined = rank.get(left + right, none)
            if joined > next_merge or (joined == next_merge > none and not next_is_left):
                return False
            left_rank = rank[left] if len(left) > 1 else math.inf
            right_rank = rank[right] if len(right) > 1 else math.inf
            if left_rank == right_rank == math.inf:
                return True
            next_is_left = left_rank < right_rank
            if next_is_left:
                next_merge, left = left_rank, made_of[left][1]
            else:
                next_merge, right = right_rank, made_of[right][0]

    def _remerge(self, left: int, right: int) -> bool:
        if len(self._beside) >= REMEMBERED_PAIRS:
            self._beside.clear()
        known = self._beside[left << 20 | right] = self.can_follow(self.text_of[left], self.text_of[right])
        return known

    def _known_run(self, text: str) -> list[int]:
        """Ids for a text whose every character is in the vocabulary."""
        id_of, shorter, text_of, beside = self.id_of, self.shorter, self.text_of, self._beside
        found: list[int] = []
        at, failed, end = 0, 0, len(text)
        piece = None  # the piece to try at this place; None: the longest one that matches
        while at < end:
            if piece is None:
                size = self.trie.longest_prefix(text[at : at + 64] if at else text)
                while (piece := id_of.get(text[at : at + size])) is None:
                    size -= 1
            while piece >= 0:
                if not (failed and failed >> (at + len(text_of[piece])) & 1):
                    if not found:
                        break
                    fits = beside.get(found[-1] << 20 | piece)
                    if self._remerge(found[-1], piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                at += len(text_of[piece])
                piece = None
            else:
                failed |= 1 << at
                last = found.pop()
                at -= len(text_of[last])
                piece = shorter[last]
        return found

    def encode_part(self, text: str) -> list[int]:
        """Ids of a text, or a part of one, whose spaces are marked."""
        if self.characters.issuperset(text):
            return self._known_run(text)
        ids: list[int] = []
        start = 0
        for at, character in enumerate(text):
            if character not in self.characters:
                ids += self._known_run(text[start:at])
                ids += [self.byte_ids[b] for b in character.encode()]
                start = at + 1
        return ids + self._known_run(text[start:])

    def encode(self, text: str) -> list[int]:
        """Ids of one text."""
        return [i for parts in self.parts_of(pa.array([text])) for part in parts for i in part.ids]

    def parts_of(self, texts: pa.Array) -> Iterator[list[Part]]:
        """The encoded parts of each text, in order; encoding puts one space before a text."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        for slab in slabs(texts):
            filled = np.diff(slab.bounds) > 0
            data = np.insert(slab.data, slab.bounds[:-1][filled], 0x20)
            bounds = slab.bounds + np.concatenate([[0], np.cumsum(filled)])
            cut = np.zeros(len(data), bool)
            if len(data):
                pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
                cut[1:] = self.apart[pairs]
                cut[bounds[:-1][filled]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))
            hashes, first, which = np.unique(hash_ranges(data, starts, ends, lower=False), return_index=True, return_inverse=True)
            raw = data.tobytes()
            found = [self._part(h, raw, a, b) for h, a, b in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)]
            parts = [found[i] for i in which.tolist()]
            edges = np.searchsorted(starts, bounds).tolist()
            for a, b in itertools.pairwise(edges):
                yield parts[a:b]

    def _part(self, key: int, raw: bytes, start: int, end: int) -> Part:
        part = self._lately.get(key)
        if part is None:
            part = self._earlier.get(key)
            if part is None:
                ids = self.encode_part(raw[start:end].decode().replace(" ", SPACE))
                part = Part(ids, b"".join(b"%d," % i for i in ids), self._bytes(ids))
            if len(self._lately) >= REMEMBERED_PARTS:
                self._earlier, self._lately = self._lately, {}
            if end - start <= 64:
                self._lately[key] = part
        return part

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        return self._bytes(ids).removeprefix(b" ").decode("utf-8", "replace")

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.plain[i] for i in ids])

    def digests(self, texts: pa.Array) -> Iterator[tuple[int, str, str, list[Part]]]:
        """Per text: number of tokens, SHA-256 of the comma-joined ids and of the decoded text, parts."""
        for parts in self.parts_of(texts):
            listed = b"".join([p.listed for p in parts])[:-1]
            plain = b"".join([p.plain for p in parts]).removeprefix(b" ")
            yield listed.count(b",") + bool(listed), hashlib.sha256(listed).hexdigest(), hashlib.sha256(plain).hexdigest(), parts


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so words stay known from task to task."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Per row: ``doc_id``, ``ids`` (all token ids) and ``decoded`` (the text they stand for)."""
    shared = documents.sparkSession.sparkContext.broadcast(_read(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [[i for p in parts for i in p.ids] for parts in encoder.parts_of(part["text"])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array([encoder.decode(x) for x in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def digest_documents(documents: DataFrame, model_file: str, with_ids: bool = False) -> DataFrame:
    """Per row: ``doc_id``, the number of tokens, digests of the ids and the decoded text.

    ``with_ids`` adds the ids themselves.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_read(model_file))
    types = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                rows, ids = [], []
                for *row, parts in encoder.digests(part["text"]):
                    rows.append(row)
                    if with_ids:
                        ids.append(np.array([i for p in parts for i in p.ids], np.int32))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)]
                columns += [pa.array(ids, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=["doc_id", *types, *["ids"] * with_ids])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    )


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document.

    ``model_file`` defaults to the 32,000-piece vocabulary in the folder named by TOKENIZER_DIR.
    """
    return digest_documents(read_table(spark, data_dir, "documents"), model_file or default_model())
