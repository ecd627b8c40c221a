"""Language identification by compression.

Each language has a zstandard raw-content dictionary of its most frequent
words.  A text belongs to the language whose dictionary makes it smallest; when
the second best is nearly as small, the answer is rejected.

The whole text is read and compressed as its distinct words, in pieces of PIECE
bytes, so a long text cannot drift away from the dictionary.  Repeated words
would only match each other, and digits and signs are the same in all languages:
both narrow the margin between languages.
"""

from __future__ import annotations

import functools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DICTIONARY_BYTES, PIECE = 20_000, 1024
#: Texts that each language is learnt from, at most.
TRAINING_ROWS = 256
#: Share of the size by which the best language must beat the second.
MARGIN = 0.005

#: A compressor stores what it can hardly shrink as it is, which hides small differences; zeros at the end make every piece shrink.
FILLER = bytes(64)

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Lower-case words; signs such as fractions and circled digits, which count as word characters, are none."""
    words = _WORD.findall(text.lower())
    return words if text.isascii() else [word for word in words if word.isalpha() or any(map(str.isalpha, word))]


_SETTINGS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "window_log": 15, "hash_log": 13, "chain_log": 13, "search_log": 2}


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS) -> dict[str, bytes]:
    """A dictionary for every language in ``labelled``, rare ones included.

    Rows without a language or a text teach nothing.  Each language is learnt
    from the rows with the smallest key hash in each of ``rows`` hash buckets,
    so the sample is bounded, spread over the table and the same on every run.
    """
    place = F.xxhash64(F.col(key))
    known = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    picks = known.groupBy(F.col(lang).alias("_lang"), F.pmod(place, F.lit(rows))).agg(F.min(place).alias("_place"))
    texts = known.select(F.col(lang).alias("_lang"), F.col(text).alias("_text"), place.alias("_place"))
    picked = texts.join(F.broadcast(picks.select("_lang", "_place")), ["_lang", "_place"])
    counts: dict[str, Counter] = {}
    for row in picked.select("_lang", "_text").toArrow().to_pylist():
        counts.setdefault(row["_lang"], Counter()).update(_words(row["_text"]))
    return {name: _dictionary(words) for name, words in sorted(counts.items())}


def _dictionary(words: Counter) -> bytes:
    """The most frequent words up to DICTIONARY_BYTES, the commonest last, where matches are cheapest."""
    chosen: list[str] = []
    size = 0
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        size += len(word.encode()) + 1
        if size > DICTIONARY_BYTES:
            break
        chosen.append(word)
    return (" " + " ".join(reversed(chosen)) + " ").encode().rjust(8)


@functools.lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters.from_level(3, **_SETTINGS)
    out = []
    for _, content in dictionaries:
        content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=params)
        out.append(zstandard.ZstdCompressor(dict_data=content, compression_params=params))
    return out


def _guess(text: str | None, names: list[str], compressors: list[zstandard.ZstdCompressor]) -> tuple[str, float]:
    words = list(dict.fromkeys(_words(text))) if text else []
    if not words or not names:
        return UNKNOWN, 0.0
    data = (" " + " ".join(words) + " ").encode()
    pieces = [data[k : k + PIECE] for k in range(0, len(data), PIECE)]
    sizes = np.array([sum(len(c.compress(p + FILLER)) for p in pieces) for c in compressors], float)
    best = int(sizes.argmin())
    rest = np.delete(sizes, best)
    return names[best], float(1 - sizes[best] / rest.min()) if len(rest) else 1.0


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """struct<lang, margin, rejected> of a text column.

    ``margin`` is the share by which the best language's size undercuts the
    second's.  Texts that are null or hold no letter are ``und`` and rejected;
    of equally small languages the first by name is taken, and rejected.
    """
    fixed = tuple(sorted(dictionaries.items()))

    @F.arrow_udf("struct<lang: string, margin: double, rejected: boolean>")
    def guess(texts: pa.Array) -> pa.Array:
        names, compressors = [name for name, _ in fixed], _compressors(fixed)
        found = [_guess(t, names, compressors) for t in texts.to_pylist()]
        langs, margins = [f[0] for f in found], np.array([f[1] for f in found], float)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(margins), pa.array(margins < MARGIN)], ["lang", "margin", "rejected"]
        )

    # So marked, filters on the result are not pushed below it, where they would compress every text again.
    return guess.asNondeterministic()(text)
