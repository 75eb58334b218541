"""Repeated passages and shared suffixes against brute force over small, made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

from cyclewatch.llm.repeated_windows import remove_repeated_windows
from cyclewatch.llm.suffix_order import remove_shared_suffixes


def made_up(seed, rows=60):
    """Texts that share passages, some null, empty, repeated, or without an id."""
    r = random.Random(seed)
    words = ["ab", "c", "dé", "Zug", "x1", "\x1f", "naïve", " ", "y."]
    passages = [[r.choice(words) for _ in range(r.randint(4, 20))] for _ in range(8)]
    out = []
    for k in range(rows):
        text = []
        for _ in range(r.randint(0, 5)):
            text += r.choice(passages) if r.random() < 0.5 else [r.choice(words) + str(r.randint(0, 999)) for _ in range(9)]
        out.append((k * 3 % 61, r.choice([" ", "\n", " \t"]).join(text), f"extra{k}"))
    out += [out[5], out[5], (None, out[7][1], None), (None, None, None), (70, "", ""), (71, "a" * 300, ""),
            (72, "a" * 200, ""), (2**40, " ".join(out[9][1] for _ in range(50)), "long")]
    r.shuffle(out)
    return out


def brute_words(rows, width):
    texts = [(t or "").encode().split() for _, t, _ in rows]
    seen = Counter(tuple(w[i:i + width]) for w in texts for i in range(len(w) - width + 1))
    for (doc, _, _), w in zip(rows, texts):
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        yield doc, len(w), len(gone), hashlib.sha256(kept).hexdigest()


def brute_bytes(rows, length):
    ids = defaultdict(list)
    last = 2**63
    texts = [(last if d is None else d, (t or "").encode()) for d, t, _ in rows]
    for d, t in texts:
        for i in range(len(t) - length + 1):
            ids[t[i:i + length]].append(d)
    least = {k: min(v) for k, v in ids.items()}
    for d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if least[t[i:i + length]] < d:
                gone[i:i + length] = [True] * length
        spans = sum(x and not y for x, y in zip(gone, [False, *gone]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        yield None if d == last else d, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def by_text(rows):
    return sorted(map(str, rows))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, pack string").repartition(3)


def test_repeated_windows_match_brute_force(spark):
    for seed, width in ((1, 5), (2, 12)):
        rows = made_up(seed)
        got = remove_repeated_windows(frame(spark, rows), width).select("doc_id", "n_words", "n_removed", "kept_sha256")
        assert by_text(tuple(r) for r in got.collect()) == by_text(brute_words(rows, width))


def test_words_with_equal_rolling_hashes_are_told_apart(spark):
    # These two words have equal sums of letter times power modulo 2**64, whatever the base.
    order = [bin(k).count("1") % 2 for k in range(2048)]
    one, two = "".join("ab"[k] for k in order), "".join("ba"[k] for k in order)
    rest = " ".join(f"w{k}" for k in range(10))
    rows = [(1, f"{one} {rest}", None), (2, f"{two} {rest}", None), (3, f"x {rest} y", None)]
    got = remove_repeated_windows(frame(spark, rows), 11).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {1: 0, 2: 0, 3: 0}


def test_shared_suffixes_match_brute_force(spark):
    for seed, length in ((3, 50), (4, 24), (5, 27)):
        rows = made_up(seed)
        got = remove_shared_suffixes(frame(spark, rows), length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        assert by_text(tuple(r) for r in got.collect()) == by_text(brute_bytes(rows, length))


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, [])
    assert remove_repeated_windows(empty).count() == 0
    assert remove_shared_suffixes(empty).count() == 0
