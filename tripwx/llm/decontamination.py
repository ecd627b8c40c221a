"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of all test items.  Walking through a
document, it knows after each word the longest run of words ending there that
some item contains, in one pass whatever the number of items.  Where that run
is long enough, or covers a whole short item, the words in it are marked.
"""

from __future__ import annotations

import functools
import pickle
import posixpath
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved

#: Words that must match in a row; a shorter item must match whole.
WINDOW = 10
#: A document whose marked words make up this share of all its words goes as a whole.
COVERAGE = 0.5
#: Words of test items that one automaton holds; larger benchmarks take several.
AUTOMATON_WORDS = 200_000
#: Bytes of text that a worker shows to one automaton before it loads the next.
STRETCH = 16 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lowered(text: str) -> str:
    """The text with A-Z in lower case, every character in its place."""
    return text.encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Words with A-Z in lower case."""
    return _WORD.findall(_lowered(text)) if text else []


class SuffixAutomaton:
    """All word runs of the items, and which items hold each window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.numbers: dict[str, int] = {}
        self.ids: list[str | None] = []
        runs = []
        for name, text in items:
            if own := [self.numbers.setdefault(w, len(self.numbers)) for w in words(text)]:
                self.ids.append(name)
                runs.append(own)
                state = 0
                for number in own:
                    state = self._extend(state, number)
        self._mark(runs)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, number: int) -> int:
        """The state for the run that ends in ``state`` and ``number``, parted from longer runs."""
        to = self.next[state][number]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(number) == to:
            self.next[state][number] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, number: int) -> int:
        if number in self.next[last]:
            return self._split(last, number)
        added = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and number not in self.next[last]:
            self.next[last][number] = added
            last = self.link[last]
        if last >= 0:
            self.link[added] = self._split(last, number)
        return added

    def _window_state(self, state: int, length: int, want: int) -> int:
        """The state of the last ``want`` words of a run of ``length`` words."""
        while state > 0 and self.length[self.link[state]] >= want:
            state = self.link[state]
        return state if length >= want else 0

    def _mark(self, runs: list[list[int]]) -> None:
        """Notes at the state of every window which items hold it, and at every state its longest window."""
        self.items: dict[int, dict[int, set[int]]] = {}
        for item, run in enumerate(runs):
            want, state = min(len(run), self.window), 0
            length = 0
            for number in run:
                state, length = self.step(state, length, number)
                if length >= want:
                    self.items.setdefault(self._window_state(state, length, want), {}).setdefault(want, set()).add(item)
        # Windows that end a run also end every longer run with the same ending.
        self.ending: list[list[tuple[int, frozenset[int]]]] = [[] for _ in self.next]
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            above = self.ending[self.link[state]] if state else []
            own = [(want, frozenset(found)) for want, found in self.items.get(state, {}).items()]
            self.ending[state] = sorted(own + above, key=lambda x: x[0]) if own else above

    def step(self, state: int, length: int, number: int) -> tuple[int, int]:
        """The longest matching run after one more word."""
        while state and number not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        to = self.next[state].get(number)
        return (to, length + 1) if to is not None else (0, 0)

    def scan(self, text: str | None) -> tuple[int, list[int], set[int]]:
        """Number of words, marked spans (first, end, first, end, ...) and items with a matching window."""
        own = words(text)
        numbers = list(map(self.numbers.get, own))
        spans: list[int] = []
        found: set[int] = set()
        following, link, longest, ending = self.next, self.link, self.length, self.ending
        state = length = 0
        for at, number in enumerate(numbers):
            if number is None:
                state = length = 0
                continue
            to = following[state].get(number)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = following[state].get(number)
            if to is None:
                length = 0
                continue
            state = to
            length += 1
            if ending[state]:
                reach = 0
                for want, items in ending[state]:
                    if want <= length:
                        reach = want
                        found |= items
                if reach:
                    first = at + 1 - reach
                    while spans and first <= spans[-1]:
                        first = min(first, spans[-2])
                        del spans[-2:]
                    spans += [first, at + 1]
        return len(own), spans, found


def _build(items: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Automata over the items of one partition, each with about ``limit`` words or one longer item."""
    held: list[tuple[str | None, str | None]] = []
    size = 0
    packed = lambda: pa.RecordBatch.from_arrays([pa.array([pickle.dumps(SuffixAutomaton(held))], pa.binary())], ["automaton"])
    for batch in items:
        for item in zip(*(column.to_pylist() for column in batch.columns)):
            more = len(words(item[1]))
            if size and size + more > limit:
                yield packed()
                held, size = [], 0
            if more:
                held.append(item)
                size += more
    if held:
        yield packed()


def _automata(benchmark: DataFrame, text: str, key: str) -> list[str]:
    """Names of files with the benchmark's automata, which every executor fetches when it first needs them.

    Tasks build the automata and save them to the shared checkpoint folder; only
    the files' names reach the driver.
    """
    spark, limit = benchmark.sparkSession, AUTOMATON_WORDS
    items = benchmark.select(F.col(key).cast("string").alias("name"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.regexp_count(F.lower("text"), F.lit(_WORD.pattern)))).first()[0] or 0
    built = items.repartition(total // limit + 1).mapInArrow(lambda batches: _build(batches, limit), "automaton binary")
    files = sorted(saved(built, "automata").inputFiles())
    for file in files:
        spark.sparkContext.addFile(file)
    return [posixpath.basename(file) for file in files]


@functools.lru_cache(maxsize=1)
def _loaded(file: str, row: int) -> SuffixAutomaton:
    return pickle.loads(pq.read_table(SparkFiles.get(file))["automaton"][row].as_py())


def _scan(files: list[str], cut: bool) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Scans texts against one automaton after the other.

    A worker holds one automaton at a time and shows it all texts of a stretch,
    so that loading it costs little beside the search.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places = [(file, row) for file in files for row in range(pq.read_metadata(SparkFiles.get(file)).num_rows)]
        stretch = STRETCH if len(places) > 1 else 0
        held: list[pa.Array] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= stretch:
                yield from _matches(held, places, cut)
                held = []
        if held:
            yield from _matches(held, places, cut)

    return scan


def _matches(batches: list[pa.Array], places: list[tuple[str, int]], cut: bool) -> Iterator[pa.Array]:
    """struct<n_words, spans, items, rest> of every text, batch by batch."""
    found: list[list[tuple[int, list[int], list[str | None]]]] = [[] for _ in batches]
    for file, row in places:
        automaton = _loaded(file, row)
        for k, batch in enumerate(batches):
            new = [(n, spans, [automaton.ids[i] for i in items]) for n, spans, items in map(automaton.scan, batch.to_pylist())]
            found[k] = [(n, _merged(a + b), x + y) for (n, a, x), (_, b, y) in zip(found[k], new)] if found[k] else new
    for batch, own in zip(batches, found):
        texts = batch.to_pylist()
        own = own or [(len(words(t)), [], []) for t in texts]
        yield pa.StructArray.from_arrays(
            [
                pa.array([n for n, _, _ in own], pa.int64()),
                pa.array([spans for _, spans, _ in own], pa.list_(pa.int32())),
                pa.array([items for _, _, items in own], pa.list_(pa.string())),
                pa.array([_cut(t, spans) for t, (_, spans, _) in zip(texts, own)] if cut else [None] * len(texts), pa.string()),
            ],
            ["n_words", "spans", "items", "rest"],
        )


def _merged(spans: list[int]) -> list[int]:
    out: list[int] = []
    for first, end in sorted(zip(spans[::2], spans[1::2])):
        if out and first <= out[-1]:
            out[-1] = max(end, out[-1])
        else:
            out += [first, end]
    return out


def match(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", cut: bool = False) -> DataFrame:
    """``documents`` with a struct ``match``: n_words, spans of marked words and ids of matching items.

    Spans are word positions, first and end in turn.  A null or empty text has
    no words; an item without words matches nothing; an item id that occurs
    twice is listed for each row that matches, and a missing one as null.  With
    ``cut``, the struct's rest is the text without marked words.  A column
    ``match`` is replaced.
    """
    found = "struct<n_words: long, spans: array<int>, items: array<string>, rest: string>"
    scan = F.arrow_udf(_scan(_automata(benchmark, item_text, item), cut), found)
    # So marked, filters on the result are not pushed below it, where they would scan every text again.
    return documents.withColumn("match", scan.asNondeterministic()(F.col(text)))


def _cut(text: str | None, spans: list[int]) -> str | None:
    """The text without the words in ``spans`` and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(_lowered(text))]
    kept, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(documents: DataFrame, benchmark: DataFrame, text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """``documents`` without marked spans; those covered to ``coverage`` or more go as a whole."""
    found = match(documents, benchmark, text, cut=True)
    spans = F.col("match.spans")
    hit = marked_words(spans)
    kept = found.filter((hit == 0) | (hit < coverage * F.col("match.n_words")))
    return kept.withColumn(text, F.col("match.rest")).select(documents.columns)


def marked_words(spans: Column) -> Column:
    """How many words the spans cover."""
    signed = F.transform(spans, lambda x, k: F.when(k % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)
