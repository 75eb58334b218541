"""Token ids in wavelet matrices: compressed files that can be read, counted and searched.

A file holds the ids of whole documents as bit planes, the highest bit first. Each
plane is ordered by the bits of the planes above it, zeros before ones, so that the
number of ones before a place leads from any id to its bit in the next plane. The
planes are compressed in blocks, and the header has the number of ones before each
block: one id, or one more occurrence of an id, costs a block per plane.

File: magic, header length (4 bytes), header (Zstandard, JSON), then the blocks.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cyclewatch.llm.archive import _open
from cyclewatch.llm.packs import document_key, stored
from cyclewatch.llm.suffix_order import _ragged
from cyclewatch.session import scratch_dir

MODEL = "word_bpe_49k.json"
END = 1
MAGIC = b"WAVELET1"
#: Bits of a plane in one compressed block, and ids in one file, about.
BLOCK_BITS = 1 << 19
FILE_TOKENS = 4_000_000
#: What a document adds to that besides its ids, so that a file of empty texts has an end too.
SHORTEST = 8
#: Bytes of memory for remembered words, about; what a word takes besides its letters; and bytes of text cut into words at a time.
REMEMBERED = 160_000_000
ENTRY = 120
PART_BYTES = 3_000_000
#: How the tokenizer cuts words into runs, as its file has it; and the same for words of Latin letters, digits and signs,
#: which need no normalization but lower case.
SPLIT = json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
RUNS = re.compile("\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^0-9a-zß-öø-ſ\n]+")
#: Byte-level vocabularies write bytes that can't be printed as the characters from 256 on.
BYTES = dict(zip([b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)], range(256, 512)))
_PART = re.compile(rb"[ \t\n\r]")


def write_planes(ids: np.ndarray, documents: list[tuple[int | None, int]]) -> bytes:
    """A file with ``ids``; ``documents`` has each document's id and number of tokens."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    planes, blocks, rest = [], [], ids.astype(np.uint16 if width <= 16 else np.uint32)
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for level in reversed(range(width)):
        bits = (rest >> rest.dtype.type(level) & 1).astype(bool)
        ones, before = [], 0
        for k in range(0, len(bits), BLOCK_BITS):
            part = bits[k:k + BLOCK_BITS]
            blocks.append(squeeze(np.packbits(part).tobytes()))
            ones.append([before, len(blocks[-1])])
            before += int(np.count_nonzero(part))
        planes.append({"zeros": len(bits) - before, "blocks": ones})
        rest = np.concatenate([rest.compress(~bits), rest.compress(bits)])
    header = squeeze(json.dumps({"length": len(ids), "block_bits": BLOCK_BITS, "planes": planes, "documents": documents}).encode())
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *blocks])


class WaveletFile:
    """Reads a file of token ids without unpacking more of it than a question needs."""

    def __init__(self, path: str):
        system, self.path = _open(path)
        self.file = system.open_input_file(self.path)
        magic, size = struct.unpack("<8sI", self.file.read(12))
        if magic != MAGIC:
            raise ValueError(f"{path} holds no wavelet matrix")
        header = json.loads(zstandard.ZstdDecompressor().decompress(self.file.read(size)))
        self.length, self.block_bits, self.documents = header["length"], header["block_bits"], header["documents"]
        self.zeros = [p["zeros"] for p in header["planes"]]
        self.ones = [[b[0] for b in p["blocks"]] for p in header["planes"]]
        sizes = [b[1] for p in header["planes"] for b in p["blocks"]]
        self.places = np.append(0, np.cumsum(sizes)) + 12 + size
        self.block = lru_cache(64)(self._block)

    def __enter__(self) -> WaveletFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def _block(self, plane: int, number: int) -> np.ndarray:
        k = plane * len(self.ones[0]) + number
        self.file.seek(int(self.places[k]))
        data = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.places[k + 1] - self.places[k])))
        return np.unpackbits(np.frombuffer(data, np.uint8), count=min(self.block_bits, self.length - number * self.block_bits))

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before place ``at``."""
        if at >= self.length:
            return self.length - self.zeros[plane]
        number, within = divmod(at, self.block_bits)
        return self.ones[plane][number] + int(np.count_nonzero(self.block(plane, number)[:within]))

    def _find(self, plane: int, bit: int, k: int) -> int:
        """The place of the k-th one or zero (from 0) of a plane."""
        before = [n if bit else i * self.block_bits - n for i, n in enumerate(self.ones[plane])]
        number = int(np.searchsorted(before, k, side="right")) - 1
        return number * self.block_bits + int(np.flatnonzero(self.block(plane, number) == bit)[k - before[number]])

    def access(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        token = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.block(plane, at // self.block_bits)[at % self.block_bits])
            ones = self._ones(plane, at)
            token, at = token << 1 | bit, zeros + ones if bit else at - ones
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two places lie below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, z = self._ones(plane, start), self._ones(plane, end)
            start, end = (zeros + a, zeros + z) if token >> len(self.zeros) - 1 - plane & 1 else (start - a, end - z)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` to before ``end``."""
        a, z = self._range(token, start, self.length if end is None else end)
        return z - a

    def select(self, token: int, k: int) -> int:
        """The place of the k-th occurrence of ``token``, from 0."""
        start, end = self._range(token, 0, self.length)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at = start + k
        for plane in reversed(range(len(self.zeros))):
            bit = token >> len(self.zeros) - 1 - plane & 1
            at = self._find(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """All ids, by putting each plane's order back into that of the one above."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for plane in reversed(range(len(self.zeros))):
            above, zeros, ones = np.empty_like(out), 0, self.zeros[plane]
            for number in range(len(self.ones[plane])):
                bits = self._block(plane, number).astype(bool)
                part = above[number * self.block_bits:][:len(bits)]
                # Places are found first, since writing through a mask is much slower.
                low, high = np.flatnonzero(~bits), np.flatnonzero(bits)
                part[low] = out[zeros:zeros + len(low)]
                part[high] = out[ones:ones + len(high)] | kind(1 << len(self.zeros) - 1 - plane)
                zeros, ones = zeros + len(low), ones + len(high)
            out = above
        return out.astype(np.uint32)


class Remembered:
    """Ids by what they stand for: a number for each word or run, and one array with the ids of all."""

    def __init__(self):
        self.numbers: dict = {}
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, new: list, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.numbers.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size, self.ids = np.append(self.size, sizes), np.append(self.ids, ids)

    def add_each(self, new: list, found: Iterable[list[int]]) -> None:
        """The same for a list of ids each. None is kept, since many live lists make Python's garbage collector busy."""
        ids, sizes = array("I"), array("q")
        for one in found:
            ids.extend(one)
            sizes.append(len(one))
        self.add(new, np.array(sizes, np.int64), np.array(ids, np.uint32))

    def of(self, which: np.ndarray) -> np.ndarray:
        """The ids of all these numbers, one after another."""
        return self.ids[_ragged(self.start[which], self.size[which])]


class Words:
    """A tokenizer whose ids for words between white space are remembered."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        #: Runs can be cut here only if the tokenizer cuts them in the same way.
        self.model, self.cuts = self.tokenizer.model, SPLIT in model
        self._clear()

    def _clear(self) -> None:
        self.words, self.runs = Remembered(), Remembered()
        self.runs.add_each(["\n"], [[]])
        self.memory = 0

    def _run(self, run: str) -> list[int]:
        """Ids of one run, from the tokenizer's model alone."""
        return [t.id for t in self.model.tokenize(run if run.isascii() else run.encode().decode("latin-1").translate(BYTES))]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words and remember their ids."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [self.cuts and PLAIN.fullmatch(t) is not None for t in texts]
        others = [not x for x in plain]
        # Plain words are cut into runs all at once, with a line feed after each.
        runs = RUNS.findall("\n".join([*compress(texts, plain), ""]).lower())
        new = [r for r in dict.fromkeys(runs) if r not in self.runs.numbers]
        self.runs.add_each(new, map(self._run, new))
        which = np.fromiter(map(self.runs.numbers.__getitem__, runs), np.int64, len(runs))
        ends = np.cumsum(self.runs.size[which])[which == 0]
        self.words.add(list(compress(words, plain)), np.diff(ends, prepend=0), self.runs.of(which))
        found = self.tokenizer.encode_batch_fast(list(compress(texts, others)), add_special_tokens=False)
        self.words.add_each(list(compress(words, others)), (e.ids for e in found))
        self.memory += sum(map(len, words)) + ENTRY * (len(words) + len(new))

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of whole texts. No token holds white space, so each word has the ids that it has alone."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            if len(text) > PART_BYTES:
                yield from self._together(held)
                yield np.concatenate([ids for part in _parts(text) for ids in self._together([part])])
                held, size = [], 0
                continue
            held.append(text)
            size += len(text)
            if size >= PART_BYTES:
                yield from self._together(held)
                held, size = [], 0
        yield from self._together(held)

    def _together(self, texts: list[bytes]) -> list[np.ndarray]:
        if not texts:
            return []
        if self.memory > REMEMBERED:
            self._clear()
        cut = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        words = cut.values.view(pa.binary()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        known = self.words.numbers
        new = [w for w in distinct if w not in known]
        if new:
            self._learn(new)
        which = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ends = np.append(0, np.cumsum(self.words.size[which]))[cut.offsets.to_numpy()[1:]]
        return np.split(self.words.of(which), ends[:-1])


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text, cut at white space."""
    at = 0
    while at < len(text):
        cut = _PART.search(text, at + PART_BYTES)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end


@lru_cache(2)
def _words(model: str) -> Words:
    """One tokenizer, with its remembered words, for all tasks of a Python worker."""
    return Words(model)


def read_tokenizer(folder: str | None = None, name: str = MODEL) -> str:
    """A tokenizer's description from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


FILES = "part long, number int, path string, tokens long"


def write_tokens(documents: DataFrame, model: str, folder: str | None = None, end: int = END, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the token ids of all texts to wavelet files in ``folder``, in ascending order of doc_id; return their index.

    Every text is encoded whole and ends with the id ``end``, so a null or empty
    one has just that. A null doc_id comes last, and rows that repeat a doc_id
    follow one another. Other columns are ignored. A file holds whole documents and
    closes at ``file_tokens`` ids, so only a longer document makes a longer file.

    The index has a row per file: path, tokens and start, the number of ids in all
    files before it. A task that is run again writes new files; those in the index,
    which Spark commits last, are the result. All executors must reach ``folder``;
    by default it is new and in the shared checkpoint folder.
    """
    folder = folder or scratch_dir(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = _words(model), 0
        held: list[np.ndarray] = []
        names: list[tuple[int | None, int]] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.wavelet"
            system, place = _open(path)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            with system.open_output_stream(place, compression=None) as f:
                f.write(write_planes(np.concatenate(held), names))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "number": pa.array([number], pa.int32()),
                "path": [path], "tokens": pa.array([size], pa.int64())})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist())):
                held.append(np.append(ids, np.uint32(end)))
                names.append((doc_id, len(held[-1])))
                size += len(held[-1])
                if size + SHORTEST * len(names) >= file_tokens:
                    yield close()
                    held, names, size, number = [], [], 0, number + 1
        if held:
            yield close()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                            document_key().alias("key"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("key")]
    files = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(write, FILES), "token-files")
    # A row per file of millions of ids: what one machine sorts here is a list of files.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_tokens(index: DataFrame, tokens: bool = True) -> DataFrame:
    """Every document of the files in ``index``: doc_id, start (ids before it in all files), n_tokens, ids_crc32 and tokens.

    The checksum is taken over the ids as little-endian 32-bit integers. Without
    ``tokens``, that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with WaveletFile(path) as f:
                    data = f.tokens().astype("<i4")
                    ids, sizes = zip(*f.documents)
                ends = np.cumsum(sizes)
                for k in range(0, len(ids), 10_000):
                    parts = [data[z - n:z] for z, n in zip(ends[k:k + 10_000], sizes[k:k + 10_000])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[k:k + 10_000], pa.int64()), "start": pa.array(start + (ends - sizes)[k:k + 10_000], pa.int64()),
                        "n_tokens": pa.array(sizes[k:k + 10_000], pa.int64()), "ids_crc32": pa.array([zlib.crc32(x.data) for x in parts], pa.int64()),
                        "tokens": pa.array(parts if tokens else [None] * len(parts), pa.list_(pa.int32()))})

    files = max(1, index.count())
    return index.select("path", "start").repartition(files).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, tokens array<int>")
