"""Hard negatives, token files and resampling against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cyclewatch.llm import hard_negatives, resampling, wavelet


def brute_negatives(rows, positives=5, negatives=5):
    kept = [(i, y, [int(np.floor(256 * float(x))) for x in v]) for i, v, y in rows
            if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)]
    last = 1 << 62
    out = Counter()
    for a, (i, y, v) in enumerate(kept):
        if i is None or i % 100:
            continue
        scored = sorted((-sum(x * z for x, z in zip(v, w)), last if j is None else j, k == y) for b, (j, k, w) in enumerate(kept) if a != b)
        for p, j, _ in [x for x in scored if x[2]][:positives]:
            near = [x for x in scored if not x[2] and 80 * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            out.update((i, None if j == last else j, r + 1, None if n == last else n, -p, -s) for r, (s, n, _) in enumerate(near))
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 64)
    r = np.random.default_rng(11)
    centres = r.normal(size=(4, 9))
    rows = [(k, (centres[k % 4] * r.random() + r.normal(size=9) / 3).astype("float32").tolist(), int(r.integers(4))) for k in range(900)]
    rows += [(k, rows[5][1], k % 3) for k in range(900, 1050)] + [rows[100], rows[100], (None, rows[3][1], 1), (1100, None, 1), (1200, [1.0, None], 1),
             (1300, [float("nan")] * 9, 1), (1400, rows[7][1], None), (1500, [1.0, 2.0], 2), (1600, [], 2), (1700, [0.0] * 9, 3)]
    frame = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<float>, label int, shard string").repartition(3)
    for shard_rows in (200, 5000):
        got = hard_negatives.hard_negatives(frame, frame["vec_id"] % 100 == 0, shard_rows=shard_rows)
        assert Counter(map(tuple, got.collect())) == brute_negatives(rows)
    assert hard_negatives.hard_negatives(frame.limit(0), frame["vec_id"] % 100 == 0).count() == 0


def test_segment_bounds_hold_and_tighten():
    r = np.random.default_rng(12)
    a, b = r.normal(size=(30, 50)), r.normal(size=(40, 50)) + 1
    exact, before = a @ b.T, np.inf
    for left, right in zip(hard_negatives.Summary.of(a).levels(), hard_negatives.Summary.of(b).levels()):
        low, high = left.bounds(right)
        assert (low <= exact).all() and (exact <= high).all()
        assert (high - low).mean() < before
        before = (high - low).mean()


@pytest.fixture(scope="module")
def tokenizer():
    return wavelet.read_tokenizer()


def test_long_texts_are_encoded_in_parts(tokenizer, monkeypatch):
    monkeypatch.setattr(wavelet, "PART_BYTES", 40)
    texts = [b"a b", b"It's one longer text, and it is cut\tinto\n\nparts of a few words each. " * 3, b"", b" ", b"w" * 100, b"a\x01b \x01 c\x01\x01 x", b"last one",
             "I'LL it''s don't'd 12a3!'s Éàß-ŒUVRE İSTANBUL ŉ × ª² naïve e\u0301 ΟΔΟΣ <|endoftext|> \x7f \xad".encode()]
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    assert [x.tolist() for x in wavelet.Words(tokenizer).encode(texts)] == [plain.encode(t.decode(), add_special_tokens=False).ids for t in texts]


def test_token_files_hold_every_document_in_order(spark, tokenizer, data_dir):
    r = random.Random(13)
    texts = [x["text"] for x in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    rows = [(k * 7 % 211, t) for k, t in enumerate(texts)] + [(500, None), (501, ""), (502, " \n"), (None, "last"), (503, "á ́b é ①\x1f x y I'll <|endoftext|>"), (504, "w" * 300)]
    r.shuffle(rows)
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    frame = spark.createDataFrame([(*x, "x") for x in rows], "doc_id long, text string, start string").repartition(4)
    index = wavelet.write_tokens(frame, tokenizer, file_tokens=20_000)
    got = sorted(wavelet.read_tokens(index).collect(), key=lambda x: x["start"])
    ids = [x["doc_id"] for x in got]
    assert ids == [*sorted(x for x in ids if x is not None), None] and index.count() > 3
    want = Counter((d, *plain.encode(t or "", add_special_tokens=False).ids, 1) for d, t in rows)
    assert Counter((x["doc_id"], *x["tokens"]) for x in got) == want
    at = 0
    for x in got:
        assert (x["start"], x["n_tokens"]) == (at, len(x["tokens"]))
        assert x["ids_crc32"] == zlib.crc32(np.array(x["tokens"], "<u4").tobytes())
        at += x["n_tokens"]
    assert wavelet.read_tokens(wavelet.write_tokens(frame.limit(0), tokenizer)).count() == 0


def test_files_answer_without_being_unpacked(tmp_path, monkeypatch):
    monkeypatch.setattr(wavelet, "BLOCK_BITS", 1000)
    r = np.random.default_rng(14)
    ids = (r.exponential(60, size=5400).astype(np.uint32)) % 300
    (tmp_path / "a").write_bytes(wavelet.write_planes(ids, [(1, 5400)]))
    with wavelet.WaveletFile(str(tmp_path / "a")) as f:
        assert np.array_equal(f.tokens(), ids)
        for at in (0, 999, 1000, 5399, *r.integers(0, 5400, 50).tolist()):
            assert f.access(at) == ids[at]
        for token in (0, 1, 7, int(ids.max()), 299, 511, 5000):
            places = np.flatnonzero(ids == token)
            assert f.count(token) == len(places) and f.count(token, 500, 3001) == ((places >= 500) & (places < 3001)).sum()
            assert [f.select(token, k) for k in range(0, len(places), 9)] == places[::9].tolist()
        with pytest.raises(IndexError):
            f.select(0, 5400)


def brute_draw(rows, target, percent=25):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    buckets = lambda w: [zlib.crc32(x.encode()) % 10_000 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    s = Counter(b for _, t in rows for b in buckets(words(t)))
    t = Counter(b for x in target for b in buckets(words(x)))
    total, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = []
    for d, text in rows:
        own = buckets(words(text))
        gain = [math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted))) for b in own]
        weight = sum(gain) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        out.append([d, len(words(text)), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((x for x in out if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0]))
    for k, x in enumerate(able[:percent * len(able) // 100]):
        x[5] = k + 1
    return Counter(map(tuple, out))


def test_draw_matches_a_plain_version(spark, monkeypatch):
    r = random.Random(15)
    vocabulary = ["Ab", "c3", "déjà", "x", "naïve", "the", "of", "zug", "ＡＢ"]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice([" ", "-", "\n\n", "_. "]) for _ in range(n))
    rows = [(k, text(r.randint(0, 60))) for k in range(400)] + [(900, None), (901, ""), (902, " .-"), (None, text(30)), (5, text(25)), (903, text(3000))]
    target = ["of the zug " * 9, None, "", "the déjà of"]
    frame = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, weight int").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for size in (1_000_000, 50):
        monkeypatch.setattr(resampling, "PART_BYTES", size)
        assert Counter(map(tuple, resampling.resample(frame, wanted).collect())) == brute_draw(rows, target)
        assert Counter(resampling.features(rows[-1][1].encode(), 3)[1].tolist()) == Counter(
            zlib.crc32(" ".join(w).encode()) % 10_000 for n in (1, 2, 3)
            for words in [re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", rows[-1][1].replace("Ab", "ab"))]
            for w in zip(*(words[k:] for k in range(n))))
    assert resampling.resample(frame.limit(0), wanted.limit(0)).count() == 0
