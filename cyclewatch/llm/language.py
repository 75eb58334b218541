"""Language ID by compression: a text is in the language whose dictionary makes it smallest.

Each language has a raw-content Zstandard dictionary, made from a bounded sample
of labelled texts. A text is cut into short pieces, so that all of it is measured
against the dictionaries and not against its own beginning.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts to learn from for each language, about; an excerpt of each; and a dictionary's size.
SAMPLE_TEXTS = 700
EXCERPT_CHARS = 1000
DICTIONARY_BYTES = 500_000
PIECE_BYTES = 1024
LEVEL = 6
#: Where the sizes of whole pieces are too close, much shorter ones are tried.
FINE_BYTES = 12
#: Two languages whose sizes differ by a smaller share are too close to tell.
MARGIN = 0.0005
UNKNOWN = "und"

#: Letters, with the marks that belong to them, such as vowel signs.
_OTHER = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def _letters(text: str) -> bytes:
    """Lower-case words of letters, one space between them; nothing for a text without a letter."""
    return _OTHER.sub(" ", text.lower()).strip().encode("utf-8", "replace") if _LETTER.search(text) else b""


@dataclass
class Compressors:
    """Dictionaries by language, each with a compressor built where it is used."""

    dictionaries: dict[str, bytes]
    piece_bytes: int = PIECE_BYTES
    margin: float = MARGIN
    _made: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "piece_bytes": self.piece_bytes, "margin": self.margin, "_made": {}}

    def leaders(self, text: bytes, piece_bytes: int) -> tuple[str, float]:
        """The language with the smallest size, and its lead as a share of the next size."""
        if not self._made:
            for lang, data in sorted(self.dictionaries.items()):
                d = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                d.precompute_compress(level=LEVEL)
                self._made[lang] = zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False)
        pieces = [text[k:k + piece_bytes] for k in range(0, len(text), piece_bytes)]
        (size, lang), *others = sorted((sum(len(c.compress(x)) for x in pieces), lang) for lang, c in self._made.items())
        return lang, (others[0][0] - size) / others[0][0] if others else 1.0

    def classify(self, text: str | None) -> dict:
        letters = _letters(text or "")
        if not letters or not self.dictionaries:
            return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
        lang, gap = self.leaders(letters, self.piece_bytes)
        if gap < self.margin:
            lang, gap = self.leaders(letters, FINE_BYTES)
        return {"lang": lang, "score": min(1.0, gap * 5), "accepted": gap >= self.margin}


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, margin: float = MARGIN) -> Compressors:
    """Build dictionaries from the columns ``text`` and ``lang`` of rows where both are given.

    About ``sample_texts`` distinct texts of each language are drawn by a hash of
    the text, or all if there are fewer, however often each is copied. What reaches the driver is bounded by this number,
    the excerpt length and the number of languages.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return Compressors({}, margin=margin)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT_CHARS) / 2) + 1).cast("int")
    sample = (rows.where(drawn < share[F.col("lang")]).select("lang", F.substring("text", middle, F.lit(EXCERPT_CHARS)).alias("text"))
              .distinct().orderBy(F.xxhash64("text"), "text"))
    parts = defaultdict(list)
    for r in sample.collect():
        parts[r["lang"]].append(_letters(r["text"]))
    return Compressors({lang: b" ".join(p)[:DICTIONARY_BYTES] for lang, p in parts.items()}, margin=margin)


def language(model: Compressors, text: str = "text") -> Column:
    """A struct (lang, score, accepted) for column ``text``.

    ``lang`` is ``und`` for a null text or one without a letter. ``score`` is from
    0 to 1 and grows with the lead over the next language. ``accepted`` is false
    where that lead is too narrow, and for ``und``.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def each(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.classify(t) for t in column], columns=["lang", "score", "accepted"])

    return each(F.col(text))


def keep_known_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` whose language can be told; all columns stay as they are."""
    return documents.where(language(learn(labelled))["accepted"])
