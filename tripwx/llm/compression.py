"""Vector compression: each vector becomes one small number per part.

A vector is cut into equal parts, and every position has a codebook of typical
parts, learnt by Lloyd's rounds in whole numbers, so that results are exact and
the same on every cluster.

While learning, the rows live with an owner: they are stored in buckets by
position, codebook entry and salt, which splits an entry that most vectors
share.  Owners sum their resident members, and only these sums are merged.
Parts whose nearest entry changed move to their new owner in the next shuffle;
all others stay in their bucket and are never shuffled again.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved
from tripwx.sources.storage import checkpoint_root, fresh_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Steps into which one unit of a component is divided.
SCALE = 4096
#: Whole numbers beyond this bound are cut to it, so that squared distances stay exact.
LARGEST = 1 << 27
#: Members of an owner, about.  An entry has as many owners as all parts together would need, because most may share it.
#: More owners would only add files, since a task writes one for every bucket in which it has an owner.
OWNER_ROWS = 100_000
#: Buckets, at least, and rows in a bucket, about.
BUCKETS, BUCKET_ROWS = 16, 1_000_000
OWNER = ["position", "entry", "salt"]


def whole_numbers(vector: Column) -> Column:
    """Every component x as floor(SCALE * x)."""
    most = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(-most, F.least(most, x.cast("double") * SCALE))))


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite components and the length that most of them have (of equally many, the longest)."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)
    length = found.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.filter(F.size(vector) == (length["length"] if length else 0))


def _flat(parts: pa.Array, width: int) -> np.ndarray:
    return parts.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part, ties to the lower one, and its squared distance."""
    distance = ((parts[:, None, :] - codebook[None]) ** 2).sum(axis=2)
    entry = distance.argmin(axis=1)
    return entry, np.take_along_axis(distance, entry[:, None], axis=1)[:, 0]


def _entry_of(codebooks: np.ndarray) -> Column:
    """The nearest entry of the column ``part`` in the codebook of ``position``."""

    @F.arrow_udf("int")
    def find(positions: pa.Array, parts: pa.Array) -> pa.Array:
        position, flat = positions.to_numpy(), _flat(parts, codebooks.shape[2])
        found = np.zeros(len(position), np.int32)
        for k in np.unique(position):
            own = position == k
            found[own] = _nearest(flat[own], codebooks[k])[0]
        return pa.array(found)

    return find("position", "part")


class Members:
    """The parts of all vectors, stored with their owners.

    ``entry`` names the owner and ``next`` the entry that is nearest now.  Every
    round is a new table in the shared checkpoint folder; the catalog knows the
    present one only.
    """

    def __init__(self, parts: DataFrame, codebooks: np.ndarray):
        self.spark, self.name = parts.sparkSession, f"vector_parts_{uuid.uuid4().hex}"
        rows = parts.count()
        self.buckets = max(BUCKETS, -(-rows // BUCKET_ROWS))
        salts = max(1, -(-rows // OWNER_ROWS))
        placed = parts.withColumns({"entry": _entry_of(codebooks), "salt": F.pmod(F.xxhash64("key", "part"), F.lit(salts)).cast("int")})
        self._store(placed.select(*OWNER, "part", F.col("entry").alias("next")).repartition(self.buckets, *OWNER), 0)

    def _table(self, step: int) -> str:
        return f"{self.name}_{step}"

    def _store(self, members: DataFrame, step: int) -> None:
        path = fresh_path(checkpoint_root(self.spark), "vector-parts")
        members.write.bucketBy(self.buckets, *OWNER).option("path", path).saveAsTable(self._table(step))
        self.step = step

    def settled(self) -> DataFrame:
        """All members with their present owner; only those that changed are shuffled."""
        now = self.spark.table(self._table(self.step))
        moved = now.filter(F.col("next") != F.col("entry")).withColumn("entry", F.col("next"))
        return now.filter(F.col("next") == F.col("entry")).unionByName(moved.repartition(self.buckets, *OWNER))

    def assign(self, codebooks: np.ndarray) -> None:
        """Moves members to their owners and finds their nearest entries in new codebooks."""
        before = self.step
        self._store(self.settled().withColumn("next", _entry_of(codebooks)), before + 1)
        self.spark.sql(f"DROP TABLE {self._table(before)}")

    def means(self, codebooks: np.ndarray) -> np.ndarray:
        """Codebooks of rounded-down means; an entry without members stays."""
        sums = [F.sum(F.col("part")[k]).alias(f"sum{k}") for k in range(codebooks.shape[2])]
        owned = self.spark.table(self._table(self.step)).groupBy("position", "next").agg(F.count("*").alias("n"), *sums)
        after = codebooks.copy()
        for position, entry, n, *total in owned.collect():
            after[position, entry] = [x // n for x in total]
        return after

    def forget(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table(self.step)}")


def _parts(vector: str, parts: int) -> Column:
    """The parts of a vector in whole numbers; a length that ``parts`` doesn't divide is filled up with zeros."""
    numbers = whole_numbers(F.col(vector))
    missing = F.pmod(-F.size(vector), F.lit(parts))
    width = F.ceil(F.size(vector) / parts).cast("int")
    filled = F.concat(numbers, F.array_repeat(F.lit(0).cast("long"), missing))
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.slice(filled, k * width + 1, width))


def learn(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks [position, entry, component] for ``usable`` vectors.

    They start as the parts of the vectors with the smallest keys, as many as
    there are up to ``entries``.
    """
    cut = vectors.select(F.col(key).alias("key"), _parts(vector, parts).alias("parts"))
    first = [row["parts"] for row in cut.orderBy("key", "parts").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array(first, np.int64).transpose(1, 0, 2)
    members = Members(cut.select("key", F.posexplode("parts").alias("position", "part")), codebooks)
    try:
        for step in range(rounds):
            if step:
                members.assign(codebooks)
            codebooks = members.means(codebooks)
    finally:
        members.forget()
    return codebooks


def encode(vector: str, codebooks: np.ndarray) -> Column:
    """struct<code, error>: one byte per part, and the squared distance to what the code stands for."""

    @F.arrow_udf("struct<code: binary, error: long>")
    def find(cut: pa.Array) -> pa.Array:
        numbers = cut.flatten().flatten().to_numpy(zero_copy_only=False).reshape(len(cut), len(codebooks), -1)
        found = [_nearest(numbers[:, k], codebook) for k, codebook in enumerate(codebooks)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        errors = np.sum([distance for _, distance in found], axis=0)
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors, pa.int64())], ["code", "error"])

    return find(_parts(vector, len(codebooks)))


def decode(code: str, codebooks: np.ndarray) -> Column:
    """The vector (array<double>) that a code stands for: the middle of each step."""

    @F.arrow_udf("array<double>")
    def find(codes: pa.Array) -> pa.Array:
        entries = [np.frombuffer(code.as_py(), np.uint8) for code in codes]
        return pa.array([((codebooks[np.arange(len(own)), own] + 0.5) / SCALE).ravel() for own in entries], pa.list_(pa.float64()))

    return find(code)


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``, nulls being one; null if it exceeds a long.

    Groups with a thousandth of all rows or more, of which there are a thousand
    at most, are joined by broadcast; a shuffle meets only smaller ones.
    """
    rows = saved(rows, "grouped")
    sums = saved(rows.groupBy(F.col(group).alias("_group")).agg(F.try_sum(value).alias(name), F.count("*").alias("_n")), "group-sums")
    large = F.col("_n") * 1000 >= rows.count()
    same = F.col(group).eqNullSafe(F.col("_group"))
    frequent = F.broadcast(sums.filter(large))
    rare = rows.join(frequent, same, "left_anti").join(sums.filter(~large), same)
    return rows.join(frequent, same).unionByName(rare).drop("_group", "_n")
