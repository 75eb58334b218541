"""SentencePiece encoding with merge-dropout, and lossless decoding.

A text is built up from characters by merges, best first, from an agenda. With
dropout, a keyed hash decides for each candidate merge whether it is skipped. The
key holds the document and the word's place in it, so that every occurrence of a
word draws its own segmentation, which is reproducible all the same.

What follows from a skip does not depend on the draw. For each word, a tree
remembers the merges up to the end when no more are skipped, with a branch for
each merge that may be; an occurrence only looks up where its own draws lead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm import packs, rolling
from cyclewatch.llm.suffix_order import _ragged

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Bytes that a task's remembered segmentations may take, and what one takes besides its numbers, about.
REMEMBERED = 80_000_000
ENTRY = 150
#: Longest word with a tree: it takes at most 3 * 21 candidates, a bit each. Longer ones are merged at each occurrence.
BRANCHING = 22
#: Characters encoded at a time, about, and texts in one batch of results.
PART = 500_000
ROWS = 500
#: Words whose draws are looked up at a time.
DRAWS = 200_000
#: Words merged side by side, and their greatest length; longer ones are merged alone.
BLOCK = 5000
SHORT = 64
#: No such merge; no part here any more.
NONE = 1 << 30
GONE = -(1 << 30)
_ALL = 2**64 - 1
WORDS = re.compile(" *[^ ]+| +")
BETWEEN = re.compile("(?<=[^ ]) ")


def _parts(text: str) -> Iterator[str]:
    """A long text, cut between words."""
    at = 0
    while at < len(text):
        cut = BETWEEN.search(text, at + PART)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _hash(key, candidate):
    """32 bits for a candidate merge of the word occurrence with this key: numbers or arrays of them."""
    h = (key ^ candidate) * 0xBF58476D1CE4E5B9 & _ALL
    return ((h ^ h >> 31) * 0x94D049BB133111EB & _ALL) >> 32


class Growing:
    """An array that takes more values at its end."""

    def __init__(self, dtype):
        self.data, self.size = np.zeros(1 << 16, dtype), 0

    def add(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.data):
            self.data = np.concatenate([self.data[:self.size], np.zeros(2 * size - self.size, self.data.dtype)])
        self.data[self.size:size] = values
        self.size = size


class Ways:
    """Segmentations of words. Each has the candidates merged since its last skip, and each of these leads to the one where it is skipped."""

    def __init__(self):
        self.whole: dict[str, int] = {}
        self.words: list[str] = []
        #: By segmentation: its skipped candidates, as bits; the candidates before its own; its own; its pieces.
        self.skipped, self.before = Growing(np.uint64), Growing(np.int64)
        self.first, self.count = Growing(np.int64), Growing(np.int64)
        self.start, self.size = Growing(np.int64), Growing(np.int64)
        self.pieces = Growing(np.int32)
        #: By candidate: its place in the word and in the order of merges, and the segmentation that skips it, or -1.
        self.candidate, self.branch = Growing(np.uint64), Growing(np.int64)

    def memory(self) -> int:
        return sum(x.data.nbytes for x in vars(self).values() if isinstance(x, Growing)) + ENTRY * len(self.words)


class Pieces:
    """A merge-type SentencePiece vocabulary with byte fallback."""

    def __init__(self, model: bytes, seed: int = 0):
        self.seed = seed
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(p.get_piece_size())
        self.bytes = [0] * 256
        self.ids, self.text = {}, [b""] * len(every)
        for k in every:
            piece = p.id_to_piece(k)
            if p.is_byte(k):
                self.bytes[int(piece[1:-1], 16)] = k
                self.text[k] = bytes([int(piece[1:-1], 16)])
            elif not (p.is_control(k) or p.is_unknown(k) or p.is_unused(k)):
                self.ids[piece.replace(SPACE, " ")] = k
                self.text[k] = piece.replace(SPACE, " ").encode()
        order = sorted(self.ids, key=lambda x: -p.get_score(self.ids[x]))
        #: Place of each piece in the order of merges, and the pieces in that order.
        self.rank = {x: r for r, x in enumerate(order)}
        self.ranked = np.array([self.ids[x] for x in order], np.int32)
        #: The same for pairs of pieces, and each character's piece or -1 less its number.
        merges = sorted((self.ids[x[:k]] << 32 | self.ids[x[k:]], r) for x, r in self.rank.items()
                        for k in range(1, len(x)) if x[:k] in self.ids and x[k:] in self.ids)
        self.pairs, self.pair_rank = np.array([*merges, (2**62, 0)], np.int64).T.copy()
        self.characters = -1 - np.arange(0x110000, dtype=np.int32)
        for x, k in self.ids.items():
            if len(x) == 1:
                self.characters[ord(x)] = k
        self.ways = Ways()

    def merge(self, words: list[str], limit: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of pieces, and where each word's start and how many they are.

        A candidate is skipped if its hash under the word's key is below ``limit``.
        """
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for a in range(0, len(words), BLOCK):
            own = keys[order[a:a + BLOCK]]
            block = [words[k] for k in order[a:a + BLOCK].tolist()]
            if len(block[-1]) <= SHORT:
                made = self._short(block, lambda turn, row, candidate: _hash(own[row], candidate) < limit)
            else:
                parts = [self._long(w, limit, key) for w, key in zip(block, own.tolist())]
                made = self._spelt(np.array([self.ids[x] if x in self.ids else -ord(x) - 1 for x in chain.from_iterable(parts)], np.int32),
                                   np.array([len(x) for x in parts]))
            ids.append(made[0])
            sizes.append(made[1])
        start, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        size[order] = np.concatenate(sizes)
        start[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate(ids), start, size

    def _spelt(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with characters that have no piece, given as negative numbers, spelt in bytes; and how many each word has."""
        strange = np.flatnonzero(ids < 0)
        if not len(strange):
            return ids, sizes
        spelt = [[self.bytes[b] for b in chr(-x - 1).encode()] for x in ids[strange].tolist()]
        many = np.ones(len(ids), np.int64)
        many[strange] = [len(x) for x in spelt]
        word = np.repeat(np.arange(len(sizes)), sizes)
        ids = np.repeat(ids, many)
        ids[_ragged((np.cumsum(many) - many)[strange], many[strange])] = list(chain.from_iterable(spelt))
        return ids, np.bincount(np.repeat(word, many), minlength=len(sizes))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the order of merges of each pair of pieces, or NONE."""
        pair = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], NONE)

    def _grow(self, words: list[str], skipped: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Add segmentations of words, given the bits of the candidates to skip, and return their numbers."""
        ways, numbers = self.ways, np.empty(len(words), np.int64)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for a in range(0, len(words), BLOCK):
            at = order[a:a + BLOCK]
            block = [words[k] for k in at.tolist()]
            bits, since, seen = skipped[at], before[at], []

            def skips(turn: int, row: np.ndarray, candidate: np.ndarray) -> np.ndarray:
                own = since[row] <= turn
                seen.append((row[own], candidate[own]))
                return (bits[row] >> np.uint64(turn) & np.uint64(1)).astype(bool)

            ids, size = self._short(block, skips)
            row, candidate = (np.concatenate(x) for x in zip(*seen)) if seen else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
            count = np.bincount(row, minlength=len(block))
            numbers[at] = ways.first.size + np.arange(len(block))
            ways.skipped.add(bits)
            ways.before.add(since)
            ways.first.add(ways.candidate.size + np.cumsum(count) - count)
            ways.count.add(count)
            ways.start.add(ways.pieces.size + np.cumsum(size) - size)
            ways.size.add(size)
            ways.candidate.add(candidate[np.argsort(row, kind="stable")])
            ways.branch.add(np.full(len(row), -1))
            ways.pieces.add(ids)
            ways.words += block
        return numbers

    def _drawn(self, way: np.ndarray, keys: np.ndarray, limit: int) -> np.ndarray:
        """The segmentation of each word occurrence, from the one without a skip on: its first skip leads to the next."""
        ways, way, live = self.ways, way.copy(), np.arange(len(way))
        while limit and len(live):
            count = ways.count.data[way[live]]
            at = _ragged(ways.first.data[way[live]], count)
            hit = np.flatnonzero(_hash(np.repeat(keys[live], count), ways.candidate.data[at]) < limit)
            of = np.repeat(np.arange(len(live)), count)[hit]
            first = np.diff(of, prepend=-1) > 0
            live, at = live[of[first]], at[hit[first]]
            new, one = np.unique(at, return_index=True)
            some = ways.branch.data[new] < 0
            new, old = new[some], way[live[one[some]]]
            if len(new):
                turn = ways.before.data[old] + new - ways.first.data[old]
                ways.branch.data[new] = self._grow([ways.words[k] for k in old.tolist()], ways.skipped.data[old] | np.uint64(1) << turn.astype(np.uint64), turn + 1)
            way[live] = ways.branch.data[at]
        return way

    def _short(self, words: list[str], skips: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's agenda is a row with a candidate after each part; all words take their best one at a time.

        ``skips`` tells from the turn, the words' rows and their candidates which ones are skipped.
        """
        sizes = np.array([len(w) for w in words])
        rows, width = len(words), int(sizes.max()) + 1
        part = np.full((rows, width), GONE, np.int32)
        part[np.arange(width) < sizes[:, None]] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        agenda = np.full((rows, width), NONE, np.int32)
        agenda[:, :-1] = self._ranks(part[:, :-1], part[:, 1:])
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = np.tile(np.arange(-1, width - 1), (rows, 1))
        row = np.arange(rows)
        for turn in count():
            k = agenda[row].argmin(axis=1)
            best = agenda[row, k]
            live = best < NONE
            row, k, best = row[live], k[live], best[live]
            if not len(row):
                break
            agenda[row, k] = NONE
            taken = ~skips(turn, row, k.astype(np.uint64) << np.uint64(20) | best.astype(np.uint64))
            r, k, best = row[taken], k[taken], best[taken]
            z = after[r, k]
            end = after[r, z]
            part[r, k] = self.ranked[best]
            part[r, z], agenda[r, z] = GONE, NONE
            after[r, k] = end
            inner = end < width
            before[r[inner], end[inner]] = k[inner]
            agenda[r[inner], k[inner]] = self._ranks(part[r[inner], k[inner]], part[r[inner], end[inner]])
            b = before[r, k]
            inner = b >= 0
            r, k, b = r[inner], k[inner], b[inner]
            agenda[r, b] = self._ranks(part[r, b], part[r, k])
        there = part != GONE
        return self._spelt(part[there], there.sum(axis=1))

    def _long(self, word: str, limit: int, key: int) -> list[str]:
        """The agenda is a heap, and the parts are linked, so that time grows little faster than the length."""
        rank, part, n = self.rank, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[x], k, x) for k in range(n - 1) if (x := part[k] + part[k + 1]) in rank]
        heapify(agenda)
        while agenda:
            r, k, made = heappop(agenda)
            if not part[k] or (z := after[k]) >= n or part[k] + part[z] != made or _hash(key, k << 20 | r) < limit:
                continue
            part[k], part[z] = made, ""
            after[k] = end = after[z]
            if end < n:
                before[end] = k
                if (x := made + part[end]) in rank:
                    heappush(agenda, (rank[x], k, x))
            if (b := before[k]) >= 0 and (x := part[b] + made) in rank:
                heappush(agenda, (rank[x], b, x))
        return [x for x in part if x]

    def encode(self, texts: list[str], dropout: float = 0.0, keys: np.ndarray | None = None) -> list[np.ndarray]:
        """Ids of each text's pieces; a space is put in front, as the vocabulary expects. An empty text has none.

        With dropout, each word draws by its text's key, its place in the text and the seed.
        """
        limit = int(dropout * 2**32)
        keys = rolling.mixed((np.zeros(len(texts), np.uint64) if keys is None else keys) + np.uint64((self.seed + 1) * rolling.BASE & _ALL))
        done: list[list[np.ndarray]] = [[np.zeros(0, np.int32)] for _ in texts]
        held: list[tuple[int, list[str], int]] = []
        size = 0
        for k, text in enumerate(texts):
            place = 0
            for part in _parts(" " + text if text else ""):
                # No piece has a space after another character, so each word is merged alone.
                held.append((k, WORDS.findall(part), place))
                place += len(held[-1][1])
                size += len(part)
                if size >= PART:
                    self._together(held, keys, limit, done)
                    held, size = [], 0
        self._together(held, keys, limit, done)
        return [np.concatenate(x) for x in done]

    def _together(self, held: list[tuple[int, list[str], int]], keys: np.ndarray, limit: int, done: list[list[np.ndarray]]) -> None:
        """Encode parts of texts, given as the text's number, words and the first one's place, and add their ids to ``done``."""
        if not held:
            return
        if self.ways.memory() > REMEMBERED:
            self.ways = Ways()
        ways, (text, cut, first) = self.ways, zip(*held)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        words = list(chain.from_iterable(cut))
        place = _ragged(np.array(first, np.int64), counts).astype(np.uint64)
        own = rolling.mixed(np.repeat(keys[list(text)], counts) + place * np.uint64(rolling.BASE))
        new = [w for w in dict.fromkeys(words) if len(w) <= BRANCHING and w not in ways.whole]
        ways.whole.update(zip(new, self._grow(new, np.zeros(len(new), np.uint64), np.zeros(len(new), np.int64)).tolist()))
        way = np.fromiter(map(ways.whole.get, words, repeat(-1)), np.int64, len(words))
        start, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        short, long = np.flatnonzero(way >= 0), np.flatnonzero(way < 0)
        for a in range(0, len(short), DRAWS):
            some = short[a:a + DRAWS]
            drawn = self._drawn(way[some], own[some], limit)
            start[some], size[some] = ways.start.data[drawn], ways.size.data[drawn]
        ids, start[long], size[long] = self.merge([words[k] for k in long.tolist()], limit, own[long])
        ends = np.append(0, np.cumsum(size))
        every = np.empty(ends[-1], np.int32)
        for some, pool in ((short, ways.pieces.data), (long, ids)):
            every[_ragged(ends[some], size[some])] = pool[_ragged(start[some], size[some])]
        for k, ids in zip(text, np.split(every, ends[np.cumsum(counts)][:-1])):
            done[k].append(ids)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(2)
def loaded(model: bytes, dropout: float, seed: int) -> Pieces:
    """One vocabulary, with its remembered words, for all tasks of a Python worker."""
    return Pieces(model, seed)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(documents: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns one row per input row: doc_id, tokens (array of ids), n_tokens and
    lossless, whether decoding gave back the text. Every word of every document
    draws its own skips; only rows with the same id and text are cut up alike. A
    null or empty text has no tokens. Other columns are ignored.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model, dropout, seed)
        for whole in batches:
            for batch in (whole.slice(k, ROWS) for k in range(0, whole.num_rows, ROWS)):
                texts = batch["text"].to_pylist()
                tokens = pieces.encode(texts, dropout, batch["key"].to_numpy().view(np.uint64))
                sizes = np.array([len(t) for t in tokens], np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"],
                    "tokens": pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(tokens)),
                    "n_tokens": pa.array(sizes), "lossless": pa.array([pieces.decode(t) == x for t, x in zip(tokens, texts)])})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            packs.document_key().alias("key"))
    return rows.mapInArrow(each, "doc_id long, tokens array<int>, n_tokens int, lossless boolean")
