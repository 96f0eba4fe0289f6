"""Encoding texts into SentencePiece ids, and decoding them, with a streaming Viterbi search.

A text is cut into the vocabulary's pieces along the best path: the highest sum of scores for a
unigram vocabulary, the path that merging arrives at for one made of merges. The search looks back
only as far as the longest piece. Whenever all paths that can still win come through one boundary,
the ids before it are final and leave the window, so texts of any length are encoded in little
memory. The pieces that end at a boundary are known from one step per character, without cutting
out and looking up every end of the text. No piece reaches over the start of a word, nor from
letters to punctuation if none in the vocabulary holds both; the search therefore starts afresh
there, and what it found for a word is remembered for the next time.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.text_hash import slices

SPACE = "▁"
#: Words, and pairs of pieces, that a worker remembers, and how much less an unknown character scores than any piece.
REMEMBERED, PENALTY = 800_000, 10.0


def _words(pieces: Iterable[str]) -> re.Pattern[str]:
    """Matches the parts of a text that no piece reaches out of, if spaces stand only at the start of pieces.

    Characters belong to one group if a piece holds both, or if others link them in this way. The
    largest groups are told apart; all other characters count as one more.
    """
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        group = set(piece) - {SPACE}
        if not group <= groups.get(piece[-1], set()):
            group = group.union(*(groups.get(c, ()) for c in group))
            groups.update(dict.fromkeys(group, group))
    largest = sorted({re.escape("".join(sorted(g))) for g in groups.values()}, key=lambda g: (len(g), g))[-8:]
    classes = [f"[{g}]+" for g in reversed(largest)] + [f"[^{SPACE}{''.join(largest)}]+"]
    return re.compile(f"{SPACE}*(?:{'|'.join(classes)})|{SPACE}+")


class _Tail(dict[str, "_Tail"]):
    """The longest end of what was read that begins a piece, with the tail that each next character leads to."""

    __slots__ = ("ends", "pieces", "text")

    def __init__(self, text: str, pieces: Pieces) -> None:
        self.text, self.pieces = text, pieces
        found = [(n, pieces.table.get(text[-n:])) for n in range(len(text), 0, -1)]
        self.ends = [(n, k) for n, k in found if k is not None]  # length and id of the pieces that end here, longest first

    def __missing__(self, character: str) -> _Tail:
        text, pieces = self.text + character, self.pieces
        while text not in pieces.heads:
            text = text[1:]
        tail = pieces.heads[text]
        if tail is None:
            tail = pieces.heads[text] = _Tail(text, pieces)
        if character in pieces.heads:  # others are too many to keep
            self[character] = tail
        return tail


class Pieces:
    """A SentencePiece vocabulary with its normaliser."""

    def __init__(self, pieces: list[tuple[str, float]], bytes_: dict[int, int], unknown: int, merges: bool, normalise: Callable[[str], str] = str) -> None:
        """``pieces`` in id order (an empty one is never matched), the ids of ``bytes_``, and whether scores rank ``merges``."""
        self.bytes, self.unknown, self.merges, self.normalise = bytes_, unknown, merges, normalise
        self.names, self.scores = [p for p, _ in pieces], [s for _, s in pieces]
        self.table = {p: k for k, p in enumerate(self.names) if p}
        self.ranks = {p: s for p, s in pieces if p}
        self.longest = max(map(len, self.table), default=1)
        self.sizes = [*map(len, self.names), 1]  # the last is that of an unknown character, whose piece is -1
        self.heads: dict[str, _Tail | None] = dict.fromkeys(p[:k] for p in self.table for k in range(1, len(p) + 1))
        self.heads[""] = self.start = _Tail("", self)
        self.least = min((s for p, s in pieces if p), default=0.0) - PENALTY
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.table)
        self.words = _words(self.table if merges else ())  # sums that start in other places would round differently
        shown = {k: bytes([b]) for b, k in bytes_.items()}
        self.spelled = [shown.get(k, p.replace(SPACE, " ").encode()) for k, p in enumerate(self.names)]
        self.spelled[unknown] = " ⁇ ".encode()
        self.known: dict[str, bytes] = {}
        self.joined: dict[int, bool] = {}

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        """From the content of a model file."""
        from sentencepiece import SentencePieceProcessor

        p = SentencePieceProcessor(model_proto=model)
        special = lambda k: p.is_control(k) or p.is_unknown(k) or p.is_byte(k) or p.is_unused(k)
        pieces = [("" if special(k) else p.id_to_piece(k), p.get_score(k)) for k in range(len(p))]
        scores = [s for piece, s in pieces if piece]
        merges = all(s <= 0 and s == int(s) for s in scores)  # ranks, no chances
        return cls(pieces, {int(p.id_to_piece(k)[3:5], 16): k for k in range(len(p)) if p.is_byte(k)}, p.unk_id(), merges, p.normalize)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging, again and again, the neighbours that make the best-scored piece."""
        parts, score, never = list(text), self.ranks.get, float("-inf")
        gains = [score(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > never:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            for k in range(max(i - 1, 0), min(i + 1, len(gains))):
                gains[k] = score(parts[k] + parts[k + 1], never)
        return parts

    def _joins(self, first: int, second: int) -> bool:
        """Whether merging leaves two pieces side by side as they are; before the first piece of a run, ``first`` is -1."""
        if len(self.joined) > REMEMBERED:
            self.joined.clear()
        parts = [self.names[k] for k in (first, second) if k >= 0]
        found = self.joined[first * len(self.names) + second] = self.merge("".join(parts)) == parts
        return found

    def search(self, text: str) -> list[int]:
        """Ids of the best path through an already normalised text.

        For a vocabulary of merges, a path counts only if merging would keep each two neighbours
        apart; one such path leads to every boundary. Otherwise the highest sum of scores wins.
        """
        ids: list[int] = []
        tail, scores, sizes, longest, merges = self.start, self.scores, self.sizes, self.longest, self.merges
        joined, many = self.joined.get, len(self.names)
        done, pieces, totals = 0, [-1], [0.0]  # by boundary, from ``done`` on
        for character in text:
            tail, piece = tail[character], -1
            if merges:
                for size, own in tail.ends:
                    before = pieces[-size]
                    joins = joined(before * many + own)
                    if joins or (joins is None and self._joins(before, own)):
                        piece = own
                        break
            else:
                total = totals[-1] + self.least
                for size, own in reversed(tail.ends):
                    if totals[-size] + scores[own] >= total:
                        piece, total = own, totals[-size] + scores[own]
                totals.append(total)
            pieces.append(piece)
            if len(pieces) > 8 * longest:
                end = len(pieces) - 1
                alive = set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(last - sizes[pieces[last]])
                (shared,) = alive
                if shared > 0:
                    ids += self._path(text[done : done + shared], pieces)
                    pieces, totals = pieces[shared:], [t - totals[shared] for t in totals[shared:]]
                    done += shared
        return ids + self._path(text[done:], pieces)

    def _spell(self, character: str) -> list[int]:
        """The ids of a character that no piece covers."""
        return [self.bytes[b] for b in character.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def _path(self, text: str, pieces: list[int]) -> list[int]:
        """The ids that lead to the end of a text, from the last piece before each boundary."""
        path, end = [], len(text)
        while end > 0:
            piece = pieces[end]
            if piece >= 0:
                path.append(piece)
            else:
                path += self._spell(text[end - 1])[::-1]
            end -= self.sizes[piece]
        return path[::-1]

    def _word(self, word: str) -> bytes:
        """The ids that the search finds for a word, as 32-bit integers, remembered unless it is very long."""
        ids = array("i", self.search(word)).tobytes()
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        text = self.normalise(text)
        if not self.by_word:
            return np.array(self.search(text), np.int32)
        get, word = self.known.get, self._word
        return np.frombuffer(b"".join([get(w) or word(w) for w in self.words.findall(text)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        ids = np.where((ids >= 0) & (ids < len(self.spelled)), ids, self.unknown)
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_load = functools.lru_cache(maxsize=2)(Pieces.load)


def _encode(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces = _load(model.value)
    for whole in batches:
        for batch in slices(whole, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [pieces.encode(text) for text in texts]
            ends = np.r_[0, np.cumsum([len(f) for f in found])].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            exact = [pieces.decode(f) == text for f, text in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pa.array(exact)], ["id", "ids", "exact"])


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, the ``ids`` of each whole text, and whether decoding them gives the ``exact`` text.

    ``model`` is the content of a SentencePiece model file. Characters that no piece covers become
    their bytes, or the unknown id if the vocabulary has no bytes. A NULL or empty text has no ids.
    Repeated rows come back as often as they came in; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    encode = functools.partial(_encode, model=docs.sparkSession.sparkContext.broadcast(model))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids array<int>, exact boolean").withColumnRenamed("id", id_col)


def _decode(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces = _load(model.value)
    for batch in batches:
        texts = [None if ids is None else pieces.decode(np.array([-1 if k is None else k for k in ids], np.int32)) for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The id column and ``text`` for rows with ``ids``; a NULL array gives a NULL text.

    An id that is NULL or outside the vocabulary reads like the unknown id.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.col("ids").cast("array<int>").alias("ids"))
    decode = functools.partial(_decode, model=encoded.sparkSession.sparkContext.broadcast(model))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)
