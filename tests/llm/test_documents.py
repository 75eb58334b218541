"""Near-duplicates, leaks, secrets, languages and token ids. All texts and credentials are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

from cyclewatch.llm import contained_items, credentials, language, pieces, simhash

COLUMNS = "doc_id long, text string, secrets string, doc_key string, lang string"


def frame(spark, rows):
    """Rows of an id and a text, with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(d, t, "x", "y", "z") for d, t in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def near_copies():
    r = random.Random(4)
    rows = []
    for k in range(12):
        base = [r.choice("alpha beta gamma delta rho sigma tau pi mu nu".split()) + str(r.randint(0, 50)) for _ in range(120)]
        for c in range(r.randint(1, 9)):
            words = list(base)
            for _ in range(r.randint(0, 3)):
                words[r.randrange(120)] = "edited"
            rows.append((100 * c + k, " ".join(words)))
    rows += [(7000, "Two  words"), (7001, "two\twords"), (7002, ""), (7003, None), (7004, " \n"), (None, rows[0][1]), (None, "alone here"), rows[3], rows[3]]
    return rows


def brute_mark(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_match_all_pairs(spark):
    rows = near_copies()
    marks = [brute_mark(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    want = Counter((d, f"{m:016x}", least[g]) for (d, _), m, g in zip(rows, marks, group))
    got = simhash.near_duplicates(frame(spark, rows))
    assert Counter(tuple(r)[:3] for r in got.collect()) == want
    kept = simhash.keep_first_of_each(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "secrets", "doc_key", "lang"]
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(least.values())


def test_one_document_stays_whatever_its_columns_are_called(spark):
    # The third column has the name of a key that the operator makes itself; two rows differ only in which value is missing.
    rows = [(5, None, "a"), (None, "5", "b"), (None, "5", "b")]
    kept = simhash.keep_first_of_each(spark.createDataFrame(rows, "doc_id long, text string, near_key string"))
    assert Counter(map(tuple, kept.collect())) == Counter(rows[:2])


def test_positions_cover_every_pair():
    r = np.random.default_rng(5)
    for bits in range(1, 8):
        keys = simhash.key_positions(8 - bits)
        for _ in range(200):
            touched = set((r.permutation(64)[:bits] // 8).tolist())
            assert any(not touched & set(k) for k in keys)


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    marks = [0x1234 << 40 | (1 << k) - 1 for k in range(0, 40, 2)]
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), 3).collect()
    reached = {marks[0]}
    for _ in marks:
        reached |= {x for a, b in links if a in reached or b in reached for x in (a, b)}
    assert reached == set(marks)


def test_contained_items(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    item = [word() for _ in range(40)]
    noise = lambda n: [word() for _ in range(n)]
    broken = list(item)
    broken[20] = "changed"  # spoils 5 of 36 shingles
    rows = [(1, " ".join(noise(3000) + item + noise(3000))), (2, " ".join(noise(50) + [w.upper() + "," for w in item])),
            (3, " ".join(broken)), (4, " ".join(item[:24] + noise(100))), (5, " ".join(noise(90))), (6, None), (7, ""),
            (None, " ".join(item)), (8, "just three words"), (1, " ".join(item)), (1, " ".join(item))]
    items = [(50, " ".join(item), 1), (50, " ".join(item), 1), (51, "just three words", 2), (52, None, 3), (53, "", 4), (None, " ".join(noise(30)), 5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id long")
    found = contained_items.contained_items(frame(spark, rows), benchmark)
    assert Counter((x["doc_id"], x["item_id"]) for x in found.collect()) == Counter([(1, 50)] * 3 + [(2, 50), (3, 50), (None, 50), (8, 51)])
    assert sorted(x["doc_id"] for x in contained_items.drop_leaks(frame(spark, rows), benchmark).collect()) == [4, 5, 6, 7]
    assert contained_items.contained_items(frame(spark, []), benchmark).count() == 0
    assert contained_items.contained_items(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_certain_and_linked_secrets():
    kinds = lambda text: [(f["kind"], text[f["start"]:f["end"]]) for f in credentials.find(text)]
    assert kinds('é API_key : "abcdefgh" token=short') == [("assign", 'API_key : "abcdefgh')]
    assert kinds("AKIA" + "Q" * 12 + " AKIAQ") == [("access", "AKIA" + "Q" * 12)]
    assert kinds("0" * 32 + " " + "a" * 31) == [("hex", "0" * 32)]
    random_looking = "Zx9" + "kQ7" * 8
    assert kinds(f"see {random_looking}") == kinds("username = anna") == kinds("https://db.example.com/x") == []
    assert [k for k, _ in kinds("AKIA" + "Q" * 12 + " " + random_looking)] == ["access", "secret"]
    assert [k for k, _ in kinds(f"username=anna {random_looking}")] == []
    assert [k for k, _ in kinds(f"username=anna {random_looking} https://db.example.com")] == ["identifier", "secret", "endpoint"]
    assert kinds(f"username=anna {random_looking}\n\nhttps://db.example.com") == []
    assert kinds(f"username=anna {'x ' * 200}{random_looking} https://db.example.com") == []
    assert credentials.find(None) == credentials.find("") == []


def test_linking_matches_all_pairs():
    r = random.Random(7)
    spots = ["AKIA" + "Q" * 12, "user=bob", "Zx9" + "kQ7" * 8, "https://a.b/c", "password=12345678", "\n\n", "w" * 60]
    for _ in range(200):
        text = " ".join(r.choice(spots) for _ in range(25))
        sure = credentials.certain(text)
        weak = [x for x in credentials.weak(text) if not any(s < x[1] - 1 and e > x[0] + 1 for s, e, _ in sure)]
        role = lambda x: credentials.ROLES.get(x[2], x[2])
        cut = [0, *(k for k in range(len(text)) if credentials.SCOPE.match(text, k)), len(text)]

        def beside(x, wanted, pool):
            low = max(x[0] - 200, max(c for c in cut[:-1] if c <= x[0]))
            high = min(x[1] + 200, min(c for c in cut[1:] if c > x[0]))
            return any(role(y) == wanted and y[1] >= low and y[0] <= high for y in pool)

        want = []
        for x in weak:
            other = {"identifier": "secret", "secret": "identifier"}.get(x[2])
            every = sure + weak
            if other and (beside(x, other, sure) or beside(x, other, every) and beside(x, "endpoint", every)) or \
                    not other and beside(x, "identifier", every) and beside(x, "secret", every):
                want.append(x)
        assert sorted(credentials.linked(text, sure, 200)) == sorted(want)


def test_masks_replace_findings_only(spark):
    rows = [(1, "a password=12345678 b"), (2, "clean é"), (3, None), (4, ""), (None, "token = " + "0" * 40), (1, "a password=12345678 b")]
    got = credentials.mask_secrets(frame(spark, rows))
    assert got.columns == ["doc_id", "text", "secrets", "doc_key", "lang"]
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(
        [(1, "a [secret] b")] * 2 + [(2, "clean é"), (3, None), (4, ""), (None, "[secret]")])
    assert credentials.scan_secrets(frame(spark, rows)).count() == 6


def test_languages_of_held_out_texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.learn(rows.where("doc_id % 3 != 1"))
    held = rows.where("doc_id % 3 = 1").select("lang", language.language(model).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in held) > 0.96 * len(held)
    assert sum(r["found"]["accepted"] for r in held) > 0.98 * len(held)
    for text in (None, "", "123 !?", "½ ① ٣"):
        assert model.classify(text) == {"lang": "und", "score": 0.0, "accepted": False}


def test_copies_leave_the_sample_full(spark):
    rows = spark.range(20_000).selectExpr("if(id < 40, concat('text ', repeat(char(97 + id % 26), 3 + id div 26)), 'copied text') text", "'en' lang")
    learned = language.learn(rows, sample_texts=100).dictionaries["en"].split(b"text")
    assert len(learned) == 42


def test_no_labels_give_no_language(spark):
    empty = frame(spark, []).withColumn("lang", language.F.lit(None).cast("string"))
    assert language.learn(empty).classify("some text")["lang"] == "und"


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def test_pieces_match_the_library_without_dropout(model, documents):
    texts = [r["text"] for r in documents.select("text").collect()] + ["  a  b ", "x" * 500 + " é ① ﬁ", ""]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [t.tolist() for t in pieces.Pieces(model).encode(texts)] == library.encode(texts)


def test_dropout_varies_and_decodes(spark, model, documents):
    texts = [r["text"] for r in documents.select("text").collect()] + ["▁ a▁▁b ▁", "\0\x1f 😀", "the the the the the the", "ab" * 900]
    ways = [pieces.Pieces(model, seed).encode(texts, 0.3) for seed in (0, 0, 1)]
    some = pieces.Pieces(model)
    for way in ways:
        assert [some.decode(t) for t in way] == texts
    same = [[np.array_equal(a, b) for a, b in zip(ways[0], x)] for x in ways[1:]]
    assert all(same[0]) and sum(same[1]) < 0.2 * len(texts)
    rows = [(1, "a text"), (1, "a text"), (None, "b"), (2, None), (3, "")]
    got = pieces.encode_texts(frame(spark, rows), model).collect()
    assert len(got) == 5 and all(r["lossless"] and len(r["tokens"]) == r["n_tokens"] for r in got)


def test_every_occurrence_draws_its_own_skips(spark, model):
    some = pieces.Pieces(model)
    word = " segmentations"
    tokens = some.encode([word * 3000], 0.3)[0]
    cuts, at = [[]], 0
    for t in tokens.tolist():
        cuts[-1].append(t)
        at += len(some.text[t])
        if (at - 1) % len(word) == 0:
            cuts.append([])
    assert len(set(map(tuple, cuts))) > 50
    rows = [(k, "an internationally distributed text " * 3) for k in range(60)]
    copies = pieces.encode_texts(frame(spark, rows), model).collect()
    assert len({tuple(r["tokens"]) for r in copies}) > 30


def test_remembered_ways_equal_merging_each_occurrence(model, documents, monkeypatch):
    texts = [r["text"] for r in documents.select("text").limit(40).collect()] + ["é ① ﬁ 😀 of the of the"]
    keys = np.arange(len(texts), dtype=np.uint64)
    remembered = pieces.Pieces(model).encode(texts, 0.2, keys)
    monkeypatch.setattr(pieces, "PART", 70)
    monkeypatch.setattr(pieces, "REMEMBERED", 0)
    assert [t.tolist() for t in pieces.Pieces(model).encode(texts, 0.2, keys)] == [t.tolist() for t in remembered]
    monkeypatch.setattr(pieces, "BRANCHING", 0)
    assert [t.tolist() for t in pieces.Pieces(model).encode(texts, 0.2, keys)] == [t.tolist() for t in remembered]


def test_model_folder_is_an_argument(model):
    assert pieces.read_model(os.environ["TOKENIZER_DIR"]) == model
