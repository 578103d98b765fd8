"""SentencePiece encoding and decoding over a word lattice.

A text is cut wherever no piece reaches across. All substrings of the distinct
words between the cuts, up to the longest piece, are looked up in the piece
table; those found are the edges of a lattice, grouped by where they end. A
Viterbi pass folds the ends from left to right, for all words at once, and keeps
the one edge with which a valid path can end there. A task remembers the words
it has encoded, so frequent ones are folded once.

For a byte-pair model a path is valid if each piece and its neighbour stay as
they are when their joined text is merged by the model's own priorities.
Exactly one path is, and it is the encoding that merging the whole word gives.
Whether two neighbours stay follows from how each grew at the border between
them: at no time may joining the parts there come before the next growth.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
# Characters that are encoded at a time, which bounds a task's memory; a longer text is taken whole.
CHUNK_CHARS = 1 << 18
# Checked neighbours, and characters of encoded words, that a task remembers before it starts afresh.
REMEMBERED = 2_000_000


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Numbered(dict):
    """Words with their numbers, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


@dataclass
class PieceTable:
    """Pieces with their ids and scores, and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]

    def __post_init__(self) -> None:
        self.halves = {p: self.last_merge(p) for p in self.ids if len(p) > 1}
        # Piece 0 is a character that no piece has; merging never gives some others.
        self.pieces = ["", *(p for p in self.ids if len(p) == 1 or self.halves[p])]
        self.lengths = np.array([1, *map(len, self.pieces[1:])], np.int32)
        self.numbers = np.array([-1, *(self.ids[p] for p in self.pieces[1:])], np.int32)

        chars = sorted({c for p in self.ids for c in p})
        if not all(c in self.ids for c in chars):
            raise ValueError("a character of a piece is no piece itself")
        code = {c: i + 1 for i, c in enumerate(chars)}
        self.codes = np.zeros(sys.maxunicode + 1, np.uint16)
        self.codes[[ord(c) for c in chars]] = list(code.values())
        self.width = len(code) + 1
        # One bit for each pair of characters: whether a piece has them side by side.
        inner = np.zeros(self.width**2, bool)
        inner[[code[a] * self.width + code[b] for p in self.ids for a, b in zip(p, p[1:])]] = True
        self.inner_pairs = np.packbits(inner, bitorder="little")
        self.forget_words()

        # Starts of pieces as a tree: (node, character) leads to the next node.
        nodes = {c: i for c, i in code.items()}
        steps = {-1: 0}
        for piece in self.pieces[1:]:
            for i in range(2, len(piece) + 1):
                node = nodes.setdefault(piece[:i], len(nodes) + 1)
                steps[nodes[piece[: i - 1]] * self.width + code[piece[i - 1]]] = node
        self.step_keys = np.array(sorted(steps), np.int64)
        self.step_nodes = np.array([steps[k] for k in self.step_keys.tolist()], np.int64)
        self.node_piece = np.zeros(len(nodes) + 1, np.int32)
        for i, piece in enumerate(self.pieces[1:], 1):
            self.node_piece[nodes[piece]] = i
        self.pair_keys, self.pair_stays = np.array([-1], np.int64), np.array([False])

        texts = [b""] * (max(*self.ids.values(), *self.byte_ids) + 1)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode("utf-8")
        for byte, i in enumerate(self.byte_ids):
            texts[i] = bytes([byte])
        self.text_sizes = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge ends in the piece, or None if merging its
        characters by score, leftmost first, never gives it."""
        parts = list(piece)
        while len(parts) > 2:
            best = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == -np.inf:
                return None
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def growth(self, piece: str, side: int) -> list[str]:
        """What stood at the left (0) or right (1) border of a piece as it grew."""
        out = [piece]
        while len(out[-1]) > 1:
            out.append(self.halves[out[-1]][side])
        return out[::-1]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether both pieces stay as they are side by side."""
        a, b = self.growth(left, 1), self.growth(right, 0)
        i = j = 0
        while True:
            joined = self.scores.get(a[i] + b[j], -np.inf)
            grow_left = self.scores[a[i + 1]] if i + 1 < len(a) else -np.inf
            grow_right = self.scores[b[j + 1]] if j + 1 < len(b) else -np.inf
            # Of equal scores the leftmost merge comes first.
            if joined > -np.inf and joined > grow_left and joined >= grow_right:
                return False
            if grow_left == grow_right == -np.inf:
                return True
            if grow_left >= grow_right:
                i += 1
            else:
                j += 1

    def stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """neighbours() for arrays of piece numbers; next to piece 0 all stay."""
        keys = left.astype(np.int64) * len(self.pieces) + right
        at, known = find(self.pair_keys, keys)
        if not known.all():
            new = np.unique(keys[~known])
            pairs = [(self.pieces[k // len(self.pieces)], self.pieces[k % len(self.pieces)]) for k in new.tolist()]
            stays = np.array([not a or not b or self.neighbours(a, b) for a, b in pairs])
            if len(self.pair_keys) < REMEMBERED:
                new, stays = np.append(self.pair_keys, new), np.append(self.pair_stays, stays)
            else:
                old = np.unique(keys[known], return_index=True)
                new, stays = np.append(old[0], new), np.append(self.pair_stays[at[known][old[1]]], stays)
            order = np.argsort(new, kind="stable")
            self.pair_keys, self.pair_stays = new[order], stays[order]
            at, _ = find(self.pair_keys, keys)
        return self.pair_stays[at]

    def forget_words(self) -> None:
        self.words = Numbered()
        self.word_ids, self.word_sizes, self.word_chars = np.empty(0, np.int32), np.empty(0, np.int64), 0

    def char_codes(self, text: str) -> np.ndarray:
        """A number for each character, 0 for one that no piece has."""
        return self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        ends = np.cumsum([len(t) for t in marked])
        whole = "".join(marked)
        n = len(whole)
        if not n:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        chars = self.char_codes(whole)
        pairs = chars[:-1] * self.width + chars[1:]
        cut = np.ones(n + 1, bool)
        cut[1:n] = (self.inner_pairs[pairs >> 3] >> (pairs & 7).astype(np.uint8)) & 1 == 0
        cut[ends] = cut[0] = True
        cuts = np.flatnonzero(cut)
        places = cuts.tolist()
        words = [whole[a:b] for a, b in zip(places, places[1:])]

        if self.word_chars > REMEMBERED:
            self.forget_words()
        known = len(self.words)
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if len(self.words) > known:
            new = list(islice(self.words, known, None))
            ids, sizes = self.fold(new)
            self.word_ids, self.word_sizes = np.append(self.word_ids, ids), np.append(self.word_sizes, sizes)
            self.word_chars += sum(map(len, new))
        sizes = self.word_sizes[numbers]
        done = np.cumsum(sizes)
        shift = np.repeat((np.cumsum(self.word_sizes) - self.word_sizes)[numbers] - (done - sizes), sizes)
        ids = self.word_ids[shift + np.arange(len(shift))]
        return ids, np.diff(np.append(0, done)[np.searchsorted(cuts, ends)], prepend=0)

    def fold(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        whole = "".join(words)
        n, chars = len(whole), self.char_codes(whole)
        cuts = np.cumsum([0, *map(len, words)])
        cut = np.zeros(n + 1, bool)
        cut[cuts] = True
        word = np.repeat(np.arange(len(words)), np.diff(cuts))
        word_start, word_end = cuts[:-1][word], cuts[1:][word]

        # Edges of the lattice: every piece at every place, by growing length.
        start, node = np.arange(n), chars
        edges = [(start, self.node_piece[node])]
        size = 1
        while len(start):
            size += 1
            inside = start + size <= word_end[start]
            start, node = start[inside], node[inside]
            at, known = find(self.step_keys, node * self.width + chars[start + size - 1])
            start, node = start[known], self.step_nodes[at[known]]
            piece = self.node_piece[node]
            edges.append((start[piece > 0], piece[piece > 0]))
        start, piece = (np.concatenate(x) for x in zip(*edges))
        end = start + self.lengths[piece]

        # The fold: last[j] is the piece with which a valid path ends at j.
        depth = end - word_start[start]
        narrow = np.uint16 if depth.max() < 1 << 16 else np.int64  # sorts much faster
        order = np.argsort(depth.astype(narrow), kind="stable")
        last = np.zeros(n + 1, np.int32)
        first = start == word_start[start]
        for level in np.split(order, np.cumsum(np.bincount(depth))[:-1]):
            left = np.where(first[level], 0, last[start[level]])
            level = level[self.stay(left, piece[level])]
            last[end[level]] = piece[level]

        chosen = np.full(n, -1, np.int32)
        here = cuts[1:]
        while len(here):
            ending = last[here]
            here = here - self.lengths[ending]
            chosen[here] = ending
            here = here[~cut[here]]
        starts = np.flatnonzero(chosen >= 0)
        ids = self.numbers[chosen[starts]]
        widths = np.ones(len(ids), np.int64)
        strange = {i: whole[starts[i]].encode("utf-8") for i in np.flatnonzero(ids < 0).tolist()}
        for i, char in strange.items():
            widths[i] = len(char)
        places = np.cumsum(widths) - widths
        ids = np.repeat(ids, widths)
        for i, char in strange.items():
            ids[places[i] : places[i] + len(char)] = [self.byte_ids[b] for b in char]
        bounds = np.append(places, len(ids))[np.searchsorted(starts, cuts)]
        return ids, np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that rows of ids stand for."""
        sizes = self.text_sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.text_starts[ids] - (ends - sizes), sizes)
        whole = self.text_bytes[shift + np.arange(len(shift))].tobytes()
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))].tolist()
        return [whole[a + 1 : b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


def read_pieces(model: str | None = None) -> PieceTable:
    """The piece table of a byte-pair SentencePiece model file with byte
    pieces; by default that in the folder TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    ids = {sp.id_to_piece(i): i for i in plain}
    return PieceTable(ids, {p: sp.get_score(i) for p, i in ids.items()}, [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def tokenize(
    docs: DataFrame, table: PieceTable, text_col: str = "text", ids_col: str = "token_ids", restored_col: str | None = None
) -> DataFrame:
    """The documents with their token ids and, if restored_col is named,
    whether decoding these gives the text back. Empty text has no ids, null
    text null ones. The new columns replace others of their names."""
    added = [ids_col, *([restored_col] if restored_col else [])]
    rest = docs.drop(*added)
    schema = T.StructType([*rest.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    if restored_col:
        schema.add(restored_col, T.BooleanType())

    def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = pa.compute.utf8_length(batch[text_col]).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes + 1) // CHUNK_CHARS
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                yield batch.slice(a, b - a)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = part[text_col].to_pylist()
                ids, counts = table.encode([t or "" for t in texts])
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                missing = pa.array([t is None for t in texts])
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing)]
                if restored_col:
                    back = table.decode(ids, counts)
                    columns.append(pa.array([a == (b or "") for a, b in zip(back, texts)]))
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *added])

    return rest.mapInArrow(encode, schema)


def detokenize(docs: DataFrame, table: PieceTable, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """The documents with the text that their token ids stand for; null ids give null."""
    rest = docs.drop(text_col)
    schema = T.StructType([*rest.schema.fields, T.StructField(text_col, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = part[ids_col].to_pylist()
                counts = np.array([len(r or ()) for r in rows], np.int64)
                ids = np.concatenate([np.empty(0, np.int64), *(np.array(r, np.int64) for r in rows if r)])
                texts = [None if r is None else t for r, t in zip(rows, table.decode(ids.astype(np.int64), counts))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text_col])

    return rest.mapInArrow(decode, schema)
