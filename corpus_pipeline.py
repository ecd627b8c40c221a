"""From raw documents to token ids: the stages that prepare a training corpus.

``run(spark, data_dir)`` reads documents.parquet and benchmark.parquet from
``data_dir``.  Documents need the columns doc_id and text; lang teaches the
language stage, and lang and n_chars are brought up to date where they exist.
All other columns pass through, whatever their names.  Every stage takes all
that the one before it kept and is saved to the shared checkpoint folder, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwx.llm import bpe, decontamination, language, line_dedup, simhash
from tripwx.llm.common import read_table, saved
from tripwx.llm.queries import encoded

OWN = ("doc_id", "text")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text in one, so that none clashes with an operator's own columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN]
    return docs.select(*OWN, F.struct(*others).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with new values for those ``changed``."""
    value = lambda c: changed[c] if c in changed else F.col(c) if c in OWN else F.col("_others")[c]
    return packed.select(*(value(c).alias(c) for c in docs.columns))


def _length() -> Column:
    return F.length("text").cast("long")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Names each document's language; documents in no recognisable language go.

    Where no document has a language to learn from, all stay as they are.
    """
    dictionaries = language.learn(docs) if "lang" in docs.columns else {}
    if not dictionaries:
        return docs
    found = _packed(docs).withColumn("_guess", language.identify(F.col("text"), dictionaries))
    return _unpacked(found.filter(~F.col("_guess.rejected")), docs, lang=F.col("_guess.lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that three or more documents share stay only in the last of them."""
    return _unpacked(line_dedup.drop_repeated_lines(_packed(docs), line_dedup.LineIndex.of(docs)), docs, n_chars=_length())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return _unpacked(simhash.keep_first(_packed(docs)), docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of the benchmark are cut out; documents that mostly consist of them go."""
    return _unpacked(decontamination.decontaminate(_packed(docs), read_table(spark, data_dir, "benchmark")), docs, n_chars=_length())


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and checksums of the encoded documents."""
    return encoded(docs, bpe.vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("tokenisation", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
