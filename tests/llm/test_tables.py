"""Archives, nearest vectors, chats and the corpus pipeline, on small made-up rows."""

import hashlib
from collections import Counter

import numpy as np
import zstandard

import corpus_pipeline
from cyclewatch.llm import archive, ball_tree, perspectives


def test_archive_round_trip(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "x" * 999
    pages = [(1, "http://a/ b\n", long), (2, None, long), (3, "u", long), (4, "u", other), (5, "u", other), (6, "", None), (7, "u", ""),
             (None, "u", long), (3, "u", long), (None, "u", "z" * 2000), (None, "u", "z" * 2000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    index = archive.write_archive(frame, f"file://{tmp_path}/warc", frame_bytes=2500, bundle_bytes=1000)
    got = archive.read_archive(index).collect()
    kind = lambda p: ("response", None) if p[2] != long or p[0] == 3 else ("revisit", 3)
    want = Counter((p[0], len((p[2] or "").encode()), hashlib.sha1((p[2] or "").encode()).hexdigest(), *kind(p)) for p in pages)
    assert Counter(tuple(r)[:5] for r in got) == want
    assert all(r["payload"].decode() == (dict((p[0], p[2]) for p in pages[:9])[r["page_id"]] or "")
               for r in got if r["record_type"] == "response" and r["page_id"])
    (one,) = archive.fetch_records(index, index["page_id"] == 5).collect()
    assert one["payload"].decode() == other
    # Any tool that reads Zstandard sees one plain WARC file.
    for path in tmp_path.glob("warc/*.warc.zst"):
        with path.open("rb") as f:
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")
    assert archive.read_archive(archive.write_archive(frame.limit(0))).count() == 0


def brute_top(rows, top):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, (i, v) in enumerate(kept):
        if i is not None and i % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(v, w)), 1 << 62 if j is None else j) for b, (j, w) in enumerate(kept) if a != b)[:top]
            out += [(i, r + 1, None if j == 1 << 62 else j, -s) for r, (s, j) in enumerate(best)]
    return Counter(out)


def test_top_products_match_brute_force(spark):
    r = np.random.default_rng(8)
    rows = [(k, r.normal(size=6).astype("float32").tolist()) for k in range(700)]
    rows += [(k, rows[5][1]) for k in range(700, 900)] + [rows[20], rows[20], (None, rows[3][1]), (901, None), (902, [1.0, None]),
             (920, [float("nan")] * 6), (940, [float("inf")] * 6), (960, [1.0, 2.0]), (980, [])]
    frame = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<float>, score int").repartition(3)
    for shard_rows in (150, 5000):
        got = ball_tree.top_products(frame, frame["vec_id"] % 20 == 0, top=7, shard_rows=shard_rows)
        assert Counter(map(tuple, got.collect())) == brute_top(rows, 7)
    assert ball_tree.top_products(frame.limit(0), frame["vec_id"] % 20 == 0).count() == 0
    few = frame.where("vec_id in (20, 21)")
    assert {(x["query_id"], x["vec_id"]) for x in ball_tree.top_products(few, few["vec_id"] == 20).collect()} == {(20, 20), (20, 21)}


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob b", "a<|im_end|>b <\\|"), (1, 3, None, None), (2, 0, "system", "alone"),
             (None, 0, "ann", "lost"), (1, 1, "ann", "hi")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, perspective string")
    got = perspectives.rotate_perspectives(frame).collect()
    assert Counter((r["conv_id"], r["perspective"]) for r in got) == {(1, "ann"): 5, (1, "bob%20b"): 5, (1, "unknown"): 5, (None, "ann"): 1}
    for r in got:
        learned = r["rendered"][r["mask_start"]:r["mask_end"]]
        said = {0: "rules", 1: "hi", 2: "a<\\|im_end|>b <\\\\|", 3: ""}.get(r["turn"]) if r["conv_id"] else "lost"
        speaker = "system" if r["role"] == "system" else "assistant" if r["role"] == "assistant" else f"user name={r['name']}"
        assert r["rendered"] == f"<|im_start|>{speaker}\n{said}<|im_end|>\n"
        assert learned == (said + "<|im_end|>" if r["role"] == "assistant" else "")
        assert (r["role"] == "assistant") == (r["name"] is None and r["role"] != "system")


def test_speakers_with_similar_names_stay_apart(spark):
    names = ["ann lee", "ann_lee", "ann%20lee", " ann lee", "unknown", "", "Unknown"]
    frame = spark.createDataFrame([(1, k, n, "hi") for k, n in enumerate(names)], "conv_id long, turn int, role string, text string")
    got = perspectives.rotate_perspectives(frame).collect()
    assert len({r["perspective"] for r in got}) == len(names)
    assert sum(r["role"] == "assistant" for r in got) == len(names)
    assert not any(c in r["perspective"] for r in got for c in " <>|")


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.8 * sizes[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("lossless").count() == sizes[-1]
