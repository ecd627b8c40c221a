"""Secret scanning with an incremental blob ledger.

Every historical version of a file is addressed by the SHA-256 of its content.
A ledger remembers which blobs were scanned under which version of the rules,
so a scan reads only unseen pairs, each content once however many paths hold
it, and its findings are joined back to every path.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwx.llm.common import saved

SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost, non-overlapping matches are secrets if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Change VERSION with the rules: blobs scanned under another version are scanned again.
VERSION = "1"
#: A run of hexadecimal digits is matched only when long enough, which finds the same runs as matching all and dropping short ones.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _matches(text: Column, place: int, rule: Rule) -> Column:
    """Matches of one rule in order: characters since the match before, length, and whether it is long enough to count."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    match = lambda x, k: F.struct(
        F.lit(place).alias("place"),
        k.alias("number"),
        F.length(x["before"]).alias("gap"),
        F.length(x["match"]).alias("length"),
        (F.length(x["part"]) >= rule.least).alias("counts"),
    )
    # The text after the last match has no match of its own.
    matches = F.transform(F.filter(found, lambda x: x["match"].isNotNull()), match)
    return F.when(text.rlike(rule.pattern), matches)


def secrets_in(texts: DataFrame, key: str, content: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, spans) of every text by start, then by the rules' order; positions count characters, ends are exclusive.

    Keys must be unique.  Matches become rows whose places are running sums, so
    the time grows with the number of matches in a text and not with its square.
    """
    none = F.array().cast("array<struct<place:int,number:int,gap:int,length:int,counts:boolean>>")
    matches = F.concat(*(F.coalesce(_matches(F.col(content), k, rule), none) for k, rule in enumerate(rules)))
    rows = texts.select(key, F.explode_outer(matches).alias("_match")).select(key, "_match.*")
    so_far = Window.partitionBy(key, "place").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    kind = F.array(*(F.lit(rule.kind) for rule in rules))[F.col("place")]
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "place", "end", kind.alias("kind"))
    spans = F.array_sort(F.collect_list(F.when(F.col("counts"), span)))
    return rows.withColumn("end", end).groupBy(key).agg(spans.cast(SPANS).alias("spans"))


def address(versions: DataFrame, content: str) -> DataFrame:
    """``versions`` with the column ``blob``, the SHA-256 of the content; null counts as empty."""
    return versions.withColumn("blob", F.sha2(F.coalesce(content, F.lit("")).cast("binary"), 256))


def scan_unseen(versions: DataFrame, keys: list[str], content: str, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows (blob, rules, spans) for blobs that ``ledger`` lacks under the present rules.

    One version per blob is chosen by its ``keys`` alone, so contents are dealt
    out once and never grouped.  Keys may be null or repeated: the blob is
    compared too, and of rows that agree in all of it one is recorded.
    """
    light = address(versions, content).select("blob", F.struct(*keys).alias("version"))
    if ledger is not None:
        light = light.join(ledger.filter(F.col("rules") == VERSION), "blob", "left_anti")
    chosen = light.groupBy("blob").agg(F.min("version").alias("_version")).withColumnRenamed("blob", "_blob")
    texts = address(versions, content).select("blob", F.struct(*keys).alias("version"), F.coalesce(content, F.lit("")).alias("_content"))
    same = (F.col("blob") == F.col("_blob")) & F.col("version").eqNullSafe(F.col("_version"))
    contents = texts.join(chosen.hint("shuffle_hash"), same).select("blob", "_content").dropDuplicates(["blob"])
    return secrets_in(contents, "blob", "_content").select("blob", F.lit(VERSION).alias("rules"), "spans")


def findings(versions: DataFrame, keys: list[str], content: str, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of every version (keys, blob, spans), and the ledger brought up to date.

    Versions without secrets have no spans.  The new part of the ledger is
    saved before it is read, so an interrupted job scans nothing twice.
    """
    new = saved(scan_unseen(versions, keys, content, ledger), "secret-ledger")
    whole = new if ledger is None else ledger.unionByName(new)
    hits = whole.filter((F.col("rules") == VERSION) & (F.size("spans") > 0)).select("blob", "spans")
    paths = address(versions, content).select(*keys, "blob").join(hits, "blob", "left")
    return paths.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))), whole
