"""The results of whole-table jobs, column by column, over small tables that the tests write."""

import hashlib
import random
import zlib

from cyclewatch.llm import queries

VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
UPPER = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def table(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def run(text, at, letters):
    """Where the run of ``letters`` from ``at`` ends."""
    while at < len(text) and text[at] in letters:
        at += 1
    return at


def assignment(text, at):
    """End and length of the value of an assignment that starts at ``at``."""
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        here = text[at:at + len(name)]
        if here.isascii() and here.lower() == name:
            k = at + len(name)
            k = run(text, k + (text[k:k + 1] in ("'", '"')), " ")
            if text[k:k + 1] in (":", "="):
                k = run(text, k + 1, " ")
                k += text[k:k + 1] in ("'", '"')
                end = run(text, k, VALUE)
                if end > k:
                    return end, end - k
    return None


def plain_secrets(text):
    """Findings letter by letter, without patterns."""
    def access(text, at):
        end = run(text, at + 4, UPPER) if text.startswith("AKIA", at) else 0
        return (end, end - at) if end > at + 4 else None

    def digits(text, at):
        end = run(text, at, set("0123456789abcdef"))
        return (end, end - at) if end > at else None

    out = []
    for order, (kind, match, least) in enumerate((("assign", assignment, 8), ("access", access, 16), ("hex", digits, 32))):
        at = 0
        while at < len(text):
            found = match(text, at)
            if found and found[1] >= least:
                out.append((at, order, f"{kind}:{at}:{found[0]}"))
            at = found[0] if found else at + 1
    return [x[2] for x in sorted(out)]


def test_secret_scan_matches_a_plain_scan(spark, tmp_path):
    # All credentials here are made up for the test.
    parts = ["password", "PassWd", "secret", "toKen", "token", "API_key", "apikey", "'", '"', " ", "  ", ":", "=", "==", "\n", "é", "\U0001f600", "short",
             "a1b2c3d4", "AKIA", "AKIAAKIA", "Q7" * 6, "0f" * 15, "0f" * 16, "abc", "x", "-._/+", "\t"]
    r = random.Random(21)
    rows = [(k, "".join(r.choices(parts, k=r.randint(0, 60))), "x") for k in range(400)]
    rows += [(400, "".join(r.choices(parts, k=20_000)), "x"), (401, None, None), (None, "token=abcdefgh", None), (3, rows[3][1], "x")]
    got = queries.secret_scan(spark, table(spark, tmp_path, rows, "doc_id long, text string, spans string")).collect()
    want = []
    for doc, text, _ in rows:
        spans = plain_secrets(text or "")
        want.append((doc, *(sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")), hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert sum(w[1] for w in want) > 50 and sum(w[2] for w in want) > 50 and sum(w[3] for w in want) > 50
    assert sorted(map(str, want)) == sorted(str((x["doc_id"], x["n_assign"], x["n_access"], x["n_hex"], x["base_sha256"])) for x in got)
    for x in got:
        starts = [int(s.split(":")[1]) for s in x["spans"].split(",") if s]
        assert starts == sorted(starts) and len(starts) >= x["n_assign"] + x["n_access"] + x["n_hex"]


def test_languages_say_what_was_held_out(spark, tmp_path):
    words = {"en": "the house and garden were quiet when she came home with water for every child".split(),
             "de": "das Haus und der Garten waren ruhig als sie mit Wasser für jedes Kind nach Hause kam".split()}
    r = random.Random(22)
    rows = [(k, " ".join(r.choices(words[lang], k=60)), lang) for k in range(300) for lang in [("en", "de")[k % 2]]]
    odd = [(900, None, "en"), (901, "", None), (902, "½ ① 12 !?", "de")]
    got = queries.document_languages(spark, table(spark, tmp_path, rows + odd, "doc_id long, text string, lang string")).collect()
    assert len(got) == 303 and all(x["held_out"] == (zlib.crc32(str(x["doc_id"]).encode()) % 3 == 1) and 0 <= x["score"] <= 1 for x in got)
    found = {x["doc_id"]: x["lang_pred"] for x in got}
    assert [found[k] for k in (900, 901, 902)] == ["und"] * 3
    assert all(found[k] == lang for k, _, lang in rows)
