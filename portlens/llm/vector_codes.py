"""Product quantisation of vectors in exact integer arithmetic.

Vectors are scaled to integers and cut into parts, and each part is replaced by
the number of the nearest entry in its position's codebook.  The dot products
behind the distances run as float64 matrix products, which are fast but exact
below 2**53 only.  Integers are therefore broken into limbs so short that no
sum of products gets there, and the limbs' results are put together as int64.
Codes don't depend on the machine, the BLAS library or the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.llm.columns import unused

#: Scaled components lie within this, so that squared distances of parts of 512 components fit in an int64.
LARGEST = 2**26


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """``numbers`` as digits of ``bits`` bits, lowest first; the last has the sign."""
    parts = []
    while numbers.size and (numbers.min() < -(1 << bits) or numbers.max() >= 1 << bits):
        parts.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*parts, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, exact as long as the results fit in an int64."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first entry at the least squared distance, and that distance."""
    distances = (entries * entries).sum(axis=1) - 2 * exact_products(rows, entries)
    code = distances.argmin(axis=1)
    return code, distances[np.arange(len(rows)), code] + (rows * rows).sum(axis=1)


@dataclass
class Codebooks:
    """For each part position the entries, one integer vector a row."""

    entries: list[np.ndarray]
    scale: int

    @property
    def dimensions(self) -> int:
        return sum(e.shape[1] for e in self.entries)

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The columns of each part position."""
        return np.split(vectors, np.cumsum([e.shape[1] for e in self.entries])[:-1], axis=1)

    def sha256(self) -> str:
        """A digest of all components in order, as decimal numbers."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def usable(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Rows whose vector is there and has finite components in range only."""
    fits = lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False))
    return vectors.filter(F.coalesce(F.forall(vector_col, fits) & (F.size(vector_col) > 0), F.lit(False)))


def scaled(column: pa.Array, books: Codebooks) -> np.ndarray:
    """A matrix of the integers floor(scale * x)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * books.scale).astype(np.int64).reshape(len(column), books.dimensions)


def part_sums(vectors: DataFrame, books: Codebooks) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """For each part position and entry: how many parts are nearest to it, and their sum."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
        for batch in batches:
            for total, part, entries in zip(totals, books.parts(scaled(batch.column(0), books)), books.entries, strict=True):
                np.add.at(total, nearest_entries(part, entries)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        rows = [(p, e, row.tolist()) for p, total in enumerate(totals) for e, row in enumerate(total) if row[-1]]
        yield pa.RecordBatch.from_pylist([{"part": p, "entry": e, "sums": s} for p, e, s in rows], pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("sums", pa.list_(pa.int64()))]))

    # Each task sends one row for each entry and component at most.
    found = vectors.mapInArrow(sums, "part int, entry int, sums array<long>").select("part", "entry", F.posexplode("sums"))
    out: dict[tuple[int, int], list[int]] = {}
    for row in found.groupBy("part", "entry", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("part", "entry", "pos").collect():
        out.setdefault((row.part, row.entry), []).append(int(row.total))
    return {key: (sums[-1], sums[:-1]) for key, sums in out.items()}


def fit_codebooks(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Codebooks of ``size`` entries for ``parts`` equal parts of the vectors.

    They start as the parts of the vectors with the smallest ids (fewer if there
    are fewer vectors; null ids come last, equal ids in order of their vectors).
    In each round an entry becomes the mean of the parts nearest to it, rounded
    down; an entry without parts stays.  Vectors that ``compress`` leaves out
    take no part.  If the dimensions can't be cut evenly, the first parts have
    one more.  None without any usable vector.
    """
    vectors = usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector", scale)
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        return None
    vectors = vectors.filter(F.size("vector") == common.n)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).collect()
    start = np.floor(np.array([row.vector for row in first], np.float64) * scale).astype(np.int64)
    books = Codebooks(np.array_split(start, parts, axis=1), scale)
    for _ in range(rounds):
        entries = [e.copy() for e in books.entries]
        for (part, entry), (count, sums) in part_sums(vectors.select("vector"), books).items():
            entries[part][entry] = [total // count for total in sums]
        books = Codebooks(entries, scale)
    return books


def compress(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance to what it stands for.

    Rows are left out if their vector is null, empty, of another length than
    the codebooks, or holds null or non-finite components or some that pass
    2**26 once scaled.  Repeated rows are each coded.  Columns of ``vectors``
    named ``code`` or ``error`` are replaced.
    """

    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [nearest_entries(part, entries) for part, entries in zip(books.parts(scaled(column, books)), books.entries, strict=True)]
            digits = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.StructArray.from_arrays([pa.array([bytes(row).hex() for row in digits], pa.string()), pa.array(sum(error for _, error in found), pa.int64())], ["code", "error"])

    if max(len(e) for e in books.entries) > 256:
        raise ValueError("two hex digits tell 256 entries apart at most")
    (name,) = unused(vectors, "coded")
    kept = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    rows = usable(vectors, vector_col, books.scale).filter(F.size(vector_col) == books.dimensions)
    coded = rows.withColumn(name, F.arrow_udf(codes, "struct<code string, error long>")(vector_col))
    return coded.select(*[F.col(f"`{c}`") for c in kept], f"{name}.code", f"{name}.error")
