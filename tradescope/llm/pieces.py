"""Encoding texts into the pieces of a byte-pair SentencePiece model, and decoding them.

A text is cut into words, each with the spaces before it: no piece reaches
from a letter over a following space. Every distinct word of a run of texts is
encoded once, all words together, in flat arrays of symbols. In each round a
word merges its best pair of neighbours, the leftmost first, and the arrays
close up. Words without a pair that the vocabulary holds are finished and
leave. Characters that no piece covers are written as bytes.

The vocabulary is read from the model's file on the driver and broadcast; its
size is fixed by the model. Texts are never shuffled.
"""

from __future__ import annotations

import os
import re
from codecs import register_error
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.columns import whole_text

SPACE_MARK = "▁"
WORD = re.compile(" +[^ ]*")
RUN_CHARS = 4_000_000
CHARACTERS = 0x110000
NEVER = np.iinfo(np.int32).max
# Types of pieces in a model's file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Each byte that is not part of a valid character is shown as one replacement character.
register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Vocabulary:
    """Pieces of a model, and which pairs of symbols merge into which piece.

    A symbol is a piece's id, or for a character that is no piece the number
    of pieces plus its code point.
    """

    def __init__(self, model_file: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(model_file)
        spaces = model.normalizer_spec
        plain = not spaces.precompiled_charsmap and not spaces.remove_extra_whitespaces
        kinds = np.array([p.type for p in model.pieces])
        if not (plain and spaces.add_dummy_prefix and spaces.escape_whitespaces and model.trainer_spec.byte_fallback):
            raise ValueError("only models that keep all characters, mark spaces and fall back to bytes are supported")
        if model.trainer_spec.model_type != 2 or not np.isin(kinds, (NORMAL, UNKNOWN, CONTROL, BYTE)).all():
            raise ValueError("only byte-pair models without pieces of the user's own are supported")
        texts = [p.piece.replace(SPACE_MARK, " ") for p in model.pieces]
        if any(" " in text.lstrip(" ") for text in texts):
            raise ValueError("only models whose pieces have spaces at their start are supported")

        self.size = len(texts)
        self.end = texts.index("</s>")
        self.byte_ids = np.array([texts.index(f"<0x{b:02X}>") for b in range(256)])
        ids = {text: i for i, text in enumerate(texts) if kinds[i] == NORMAL}
        _, place = np.unique([-p.score for p in model.pieces], return_inverse=True)
        self.last_rank = max(place[i] for i in ids.values())

        def symbol(text: str) -> int | None:
            return ids.get(text, self.size + ord(text) if len(text) == 1 else None)

        pairs = {}
        for text, piece in ids.items():
            for k in range(1, len(text)):
                left, right = symbol(text[:k]), symbol(text[k:])
                if left is not None and right is not None:
                    pairs[self._key(left, right)] = piece
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.ranks = place[self.merged].astype(np.int32)
        # A piece that is part of none of equal or better rank can be made in several places at once.
        best_use = np.full(self.size + CHARACTERS, NEVER, np.int32)
        for part in (self.keys // (self.size + CHARACTERS), self.keys % (self.size + CHARACTERS)):
            np.minimum.at(best_use, part, self.ranks)
        self.alone = best_use[: self.size] <= place
        together = {(ord(a), ord(b)) for text in ids for a, b in zip(text, text[1:])}
        self.neighbours = np.array(sorted(a * CHARACTERS + b for a, b in together), np.int64)
        self.first_symbols = np.arange(self.size, self.size + CHARACTERS)
        for text, piece in ids.items():
            if len(text) == 1:
                self.first_symbols[ord(text)] = piece

        self.shown = [text.encode() for text in texts]
        self.shown[int(np.flatnonzero(kinds == UNKNOWN)[0])] = model.trainer_spec.unk_surface.encode()
        for b, i in enumerate(self.byte_ids):
            self.shown[i] = bytes([b])
        self.invisible = frozenset(np.flatnonzero(kinds == CONTROL).tolist())
        self.spaced = frozenset(i for text, i in ids.items() if text.startswith(" "))

    def _key(self, left, right):
        return left * (self.size + CHARACTERS) + right

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the piece of each pair; the rank is NEVER where the vocabulary lacks it."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ranks[at], NEVER), self.merged[at]

    def apart(self, codes: np.ndarray) -> np.ndarray:
        """For each character but the last, if no piece holds it together with the next one."""
        keys = codes[:-1] * np.int64(CHARACTERS) + codes[1:]
        return self.neighbours[np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)] != keys

    @cached_property
    def last_pairs(self) -> dict[tuple[int, int], int]:
        last = self.ranks == self.last_rank
        left, right = np.divmod(self.keys[last], self.size + CHARACTERS)
        return dict(zip(zip(left.tolist(), right.tolist(), strict=True), self.merged[last].tolist(), strict=True))


def _merged_in_order(symbols: list[int], pairs: dict[tuple[int, int], int]) -> list[int]:
    """Merge pairs that all have the same rank, always the leftmost one."""
    out = []
    for symbol in symbols:
        out.append(symbol)
        while len(out) > 1 and (piece := pairs.get((out[-2], out[-1]))) is not None:
            out[-2:] = [piece]
    return out


def _chosen(best: np.ndarray, word: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Of the pairs that are best in their word, those that merge now.

    They are every other one of pairs that overlap, or only the word's first if
    the piece that it makes may at once merge again.
    """
    place = np.arange(len(best))
    begins = np.ones(len(best), bool)
    begins[1:] = np.diff(best) != 1
    every_other = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
    firsts = np.ones(len(best), bool)
    firsts[1:] = np.diff(word) != 0
    held_back = np.repeat(np.logical_or.reduceat(alone, np.flatnonzero(firsts)), np.diff(np.append(np.flatnonzero(firsts), len(best))))
    return best[np.where(held_back, firsts, every_other)]


def merged_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words after all merges, and the words' bounds in them.

    Words are first cut where no piece could reach across, so that long ones
    without spaces take few rounds.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbols = vocabulary.first_symbols[codes]
    begins = np.concatenate([[0], np.cumsum(list(map(len, words)), dtype=np.int64)])
    cut = np.zeros(len(codes) + 1, np.int64)
    cut[1:-1] = vocabulary.apart(codes)
    cut[begins[1:-1]] = 1
    word = np.cumsum(cut[:-1])
    first_parts = np.append(word[begins[:-1]], word[-1:] + 1)
    done = []
    rank, piece = vocabulary.pairs(symbols[:-1], symbols[1:])
    rank, piece = np.append(rank, NEVER), np.append(piece, 0)
    rank[:-1][word[1:] != word[:-1]] = NEVER
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(np.append(starts, len(word)))
        lowest = np.minimum.reduceat(rank, starts)
        for k in np.flatnonzero(lowest == vocabulary.last_rank):
            own = slice(starts[k], starts[k] + lengths[k])
            rest = _merged_in_order(symbols[own].tolist(), vocabulary.last_pairs)
            done.append((np.full(len(rest), word[own.start]), np.array(rest)))
        finished = np.repeat(lowest == NEVER, lengths)
        done.append((word[finished], symbols[finished]))
        going = np.repeat(lowest < vocabulary.last_rank, lengths)
        lowest = np.repeat(lowest, lengths)[going]
        symbols, word, rank, piece = symbols[going], word[going], rank[going], piece[going]
        best = np.flatnonzero(rank == lowest)
        if not len(best):
            break
        best = _chosen(best, word[best], vocabulary.alone[piece[best]])
        symbols[best] = piece[best]
        kept = np.ones(len(symbols), bool)
        kept[best + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[best] = True
        symbols, word, rank, piece, changed = (x[kept] for x in (symbols, word, rank, piece, changed))
        # Only pairs with a new symbol on either side change.
        changed[:-1] |= changed[1:]
        at = np.flatnonzero(changed)
        inside = at[:-1] if len(at) and at[-1] == len(symbols) - 1 else at
        rank[at] = NEVER
        inside = inside[word[inside] == word[inside + 1]]
        rank[inside], piece[inside] = vocabulary.pairs(symbols[inside], symbols[inside + 1])
    of, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (word, symbols)
    order = np.argsort(of, kind="stable")
    return symbols[order], np.searchsorted(of[order], first_parts)


def _as_ids(symbols: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the symbols, with the bytes of those that are no pieces."""
    foreign = symbols >= vocabulary.size
    codes = symbols[foreign] - vocabulary.size
    lengths = np.ones(len(symbols), np.int64)
    lengths[foreign] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    ids = np.repeat(symbols, lengths)
    text = codes.astype("<u4").tobytes().decode("utf-32-le")
    ids[np.repeat(foreign, lengths)] = vocabulary.byte_ids[np.frombuffer(text.encode(), np.uint8)]
    return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]


def encode(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each with the end id, and the texts' bounds in them."""
    numbers = defaultdict(count().__next__)
    # A text that isn't empty gets a space in front.
    words = [[numbers[w] for w in WORD.findall(" " + t.replace(SPACE_MARK, " "))] if t else [] for t in texts]
    end = len(numbers)
    ids, bounds = _as_ids(*merged_words(list(numbers), vocabulary), vocabulary)
    ids, bounds = np.append(ids, vocabulary.end), np.append(bounds, len(ids) + 1)
    used = np.fromiter((n for own in words for n in (*own, end)), np.int64)
    lengths = np.diff(bounds)[used]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[used] - ends + lengths, lengths)
    last_words = np.cumsum([len(own) + 1 for own in words]) - 1
    return ids[places], np.concatenate([[0], ends[last_words]]) if len(texts) else np.zeros(1, np.int64)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of some ids: without control pieces, and without the space that encoding put in front."""
    hidden = [k for k, i in enumerate(ids) if i in vocabulary.invisible]
    shown = [ids[a + 1 : b] for a, b in zip([-1, *hidden], [*hidden, len(ids)], strict=True) if a + 1 < b]
    # Bytes on both sides of a control piece never form one character.
    text = "".join(b"".join(map(vocabulary.shown.__getitem__, own)).decode("utf-8", "replace-each-byte") for own in shown)
    return text[1:] if shown and shown[0][0] in vocabulary.spaced else text


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts (null: empty) in lists of bounded length; only a single longer text exceeds it."""
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars > RUN_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def codec(spark: SparkSession, model_path: str) -> tuple[Column, Column]:
    """Two functions of columns: from texts to arrays of ids, and from arrays of ids to texts.

    `model_path` names a .model file that the driver can read. Null texts are
    encoded as empty ones, which have the end id only; null arrays give empty
    texts.
    """
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(Vocabulary(file.read()))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [encode(run, shared.value) for run in _runs(texts)]
            lists = [pa.ListArray.from_arrays(pa.array(b, pa.int32()), pa.array(i, pa.int32())) for i, b in parts]
            yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array((decode(ids.values.to_numpy().tolist() if ids.is_valid else [], shared.value) for ids in lists), pa.string())

    return encoded, decoded


def document_pieces(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them.

    The model's file lies in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    encoded, decoded = codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], model))
    ids = docs.select("doc_id", encoded(whole_text("text")).alias("ids"))
    both = ids.select("doc_id", "ids", decoded("ids").alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
