"""Passages that an earlier document has already, byte for byte.

A passage repeats if the suffixes of the corpus that begin with it stand next to
each other in sorted order.  Suffixes are sorted one bucket at a time, and only
by their first ``length`` bytes:

1. Every suffix gets a mark, the smallest digest of the shorter strings in its
   first ``length`` bytes.  Equal suffixes have equal marks, and neighbours often
   share theirs.  Suffixes whose mark no other document has are left out.
2. The rest goes to the bucket of its mark.  Neighbours with one mark travel as one
   stretch of text, so a byte is sent a few times, not once for every suffix.
3. A bucket sorts its suffixes by their outermost bytes.  Ties are settled by ranks of
   a sample of its positions, a difference cover: for any two suffixes there is a
   step below ``PERIOD`` that takes both to sampled positions.

Digests only choose what is compared and where; equality is that of the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import compress, decompress
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.session import materialize

#: Every difference modulo 7 is one between two of these residues.
PERIOD, COVER = 7, (0, 1, 3)
#: The three steps from each residue to a sampled position.
STEPS = np.array([[step for step in range(PERIOD) if (r + step) % PERIOD in COVER] for r in range(PERIOD)])

#: A text, or a piece of a long one with ``lead`` and ``tail`` bytes of its neighbours.
ITEM = np.dtype([(name, np.int64) for name in ("id", "size", "text", "piece", "lead", "tail")])
NO_ID = np.iinfo(np.int64).max
CLEANED = "id long, text long, piece long, n_bytes long, n_removed long, n_spans long, opens boolean, closes boolean, kept binary"


def joined(a: np.ndarray, b: np.ndarray, gap: int) -> np.ndarray:
    """Digests of strings made of two strings whose digests are known, ``gap`` bytes apart."""
    a, b = a[: max(0, len(b) - gap)], b[gap:]
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


def string_digests(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the digest of the next ``length`` bytes."""
    digests, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < length:
        gap = min(size, length - size)
        digests, size = joined(digests, digests, gap), size + gap
    return digests


def ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` for each begin, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


def packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return decompress(data[8:], size, "zstd", asbytes=True) if size else b""


class Pack:
    """Some texts, the suffixes of ``length`` bytes in them, and the marks of these."""

    def __init__(self, row, length: int):
        self.items, self.data, self.length = np.frombuffer(row["items"], ITEM), np.frombuffer(unpacked(row["data"]), np.uint8), length
        inner = max(1, length * 5 // 8)
        self.window = length - inner + 1
        item = np.repeat(np.arange(len(self.items)), self.items["size"])
        last = max(0, len(self.data) - length + 1)
        self.starts = np.flatnonzero(item[:last] == item[length - 1 :][:last])
        self.item = item[self.starts]
        least, reach = string_digests(self.data, inner), 1
        while reach < self.window:
            gap = min(reach, self.window - reach)
            least, reach = np.minimum(least[: len(least) - gap], least[gap:]), reach + gap
        # The smallest of several digests is mostly small; an odd factor spreads them again.
        marks = least[self.starts] * np.uint64(0x9E3779B97F4A7C15)
        new = np.ones(len(marks), bool)
        new[1:] = (marks[1:] != marks[:-1]) | (self.item[1:] != self.item[:-1])
        first = np.flatnonzero(new)
        place = np.arange(len(marks)) - np.repeat(first, np.diff(np.append(first, len(marks))))
        # One mark can hold on for long where a text repeats itself.
        self.first = np.flatnonzero(new | (place % self.window == 0))
        self.count = np.diff(np.append(self.first, len(marks)))
        self.marks, self.owner = marks[self.first], self.items["id"][self.item[self.first]]
        self.distinct, self.mark = np.unique(self.marks, return_inverse=True)

    def stretches(self, elsewhere: np.ndarray, buckets: int) -> None:
        """Keeps the stretches whose mark another document has, and finds the distinct ones by bucket."""
        low, high = np.full(len(self.distinct), NO_ID), np.full(len(self.distinct), -NO_ID)
        np.minimum.at(low, self.mark, self.owner)
        np.maximum.at(high, self.mark, self.owner)
        kept = ((low != high) | elsewhere)[self.mark]
        self.first, self.count, self.marks, self.owner = self.first[kept], self.count[kept], self.marks[kept], self.owner[kept]
        begins, data = self.starts[self.first], self.data.tobytes()
        texts = [data[b:e] for b, e in zip(begins.tolist(), (begins + self.count + self.length - 1).tolist(), strict=True)]
        bucket = bucket_of(self.marks, buckets)
        order = np.argsort(bucket, kind="stable")
        number: dict[bytes, int] = {}
        self.stretch = np.zeros(len(texts), np.int64)
        self.stretch[order] = [number.setdefault(texts[i], len(number)) for i in order.tolist()]
        self.texts, size = list(number), len(number)
        self.low, self.bucket, self.sizes = np.full(size, NO_ID), np.zeros(size, np.int64), np.zeros(size, np.int64)
        np.minimum.at(self.low, self.stretch, self.owner)
        self.bucket[self.stretch], self.sizes[self.stretch] = bucket, self.count

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Which bytes lie in a suffix that an earlier document has."""
        begins = np.cumsum(self.sizes) - self.sizes
        gone = earlier[ranges(begins[self.stretch], self.count)] | np.repeat(self.owner > self.low[self.stretch], self.count)
        at = self.starts[ranges(self.first, self.count)][gone]
        edges = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + self.length, -1)
        return np.cumsum(edges)[:-1] > 0


def bucket_of(marks: np.ndarray, buckets: int) -> np.ndarray:
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    return np.searchsorted(edges, marks, side="right")


def answered(answers, count: int) -> np.ndarray:
    """The answers of all buckets to one pack, in the order of its questions."""
    parts = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in sorted(answers if answers is not None else [], key=lambda a: a["bucket"])]
    return np.concatenate([*parts, np.zeros(count, np.uint8)])[:count].astype(bool)


def replies(rows: pd.DataFrame, bits: np.ndarray, counts: list[int]) -> pd.DataFrame:
    parts = np.split(bits, np.cumsum(counts)[:-1])
    return pd.DataFrame({"pack": rows["pack"].to_numpy(), "bucket": rows["bucket"].to_numpy(), "n": counts, "bits": [np.packbits(p).tobytes() for p in parts]})


def shared_marks(rows: pd.DataFrame) -> pd.DataFrame:
    """Tells each pack which of its marks other packs have too."""
    marks = [np.frombuffer(m, np.uint64) for m in rows["marks"]]
    _, place, times = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    return replies(rows, times[place] > 1, [len(m) for m in marks])


def words(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (at most 8) bytes at each position as one number."""
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = (out << np.uint64(8)) | data[at + k]
    return out


def ranks(keys: list[np.ndarray]) -> np.ndarray:
    """The place of each row among the distinct rows in sorted order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.zeros(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def first_owners(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """The smallest owner of a string equal to the ``length`` bytes at each start."""
    edge, inner = PERIOD - 1, length - PERIOD + 1
    tie = ranks([words(data, starts, edge), words(data, starts + length - edge, edge)])
    least, tied = owner.copy(), np.flatnonzero(np.bincount(tie, minlength=1)[tie] > 1)
    if not len(tied):
        return least
    steps = STEPS[starts[tied] % PERIOD]
    sample, place = np.unique(starts[tied][:, None] + steps, return_inverse=True)
    rank = ranks([words(data, sample + k, min(8, inner - k)) for k in range(0, inner, 8)])[place.reshape(steps.shape)]
    # Equal strings agree in their outermost bytes and, after a step they share, in the rank of the rest.
    for step in range(PERIOD):
        row, column = np.nonzero(steps == step)
        if len(row):
            same = ranks([tie[tied[row]], rank[row, column]])
            low = np.full(same.max() + 1, NO_ID)
            np.minimum.at(low, same, owner[tied[row]])
            least[tied[row]] = np.minimum(least[tied[row]], low[same])
    return least


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", pack_bytes: int = 1_000_000, bucket_bytes: int = 4_000_000
) -> DataFrame:
    """Each document's ``kept`` bytes, without those in a ``length``-byte string of an earlier document.

    Earlier is the document with the smaller integer id; those without an id come
    last.  Strings are compared as UTF-8 bytes and as they are in ``docs``, not in
    what is left of it, and never reach across documents.  Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``.  A null text
    is empty; rows of the same id, or without one, don't count as earlier than each
    other.  ``length`` is at least 7.

    Documents travel in packs of about ``pack_bytes``, and a longer text in several.  A
    pack sends each stretch of text once, however often it occurs.  A bucket gets
    what about ``bucket_bytes`` of the documents send to it.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def written(items: list, data: list, split: bool) -> pd.DataFrame:
            joined_ = b"".join(data)
            return pd.DataFrame({"items": [np.array(items, ITEM).tobytes()], "data": [packed(joined_)], "n": [len(joined_)], "split": [split]})

        text = TaskContext.get().partitionId() << 40
        for batch in batches:
            items, data, size = [], [], 0
            for id_, value in zip(batch["id"], batch["text"], strict=True):
                whole = (value or "").encode("utf-8", "replace")
                if len(whole) > pack_bytes:
                    text += 1
                    for piece, a in enumerate(range(0, len(whole), pack_bytes)):
                        b = min(a + pack_bytes, len(whole))
                        low, high = max(0, a - length + 1), min(len(whole), b + length - 1)
                        yield written([(id_, high - low, text, piece, a - low, high - b)], [whole[low:high]], True)
                    continue
                if size + len(whole) > pack_bytes:
                    yield written(items, data, False)
                    items, data, size = [], [], 0
                items.append((id_, len(whole), 0, 0, 0, 0))
                data.append(whole)
                size += len(whole)
            if items:
                yield written(items, data, False)

    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    packs = materialize(source.mapInPandas(pack, "items binary, data binary, n long, split boolean").withColumn("pack", F.monotonically_increasing_id()))
    total = packs.agg(F.sum("n")).first()[0] or 0
    mark_buckets, buckets = total // (8 * bucket_bytes) + 1, total // bucket_bytes + 1

    def each(work: Callable[[Pack, dict], pd.DataFrame]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.to_dict("records"):
                    yield work(Pack(row, length), row)

        return run

    def answers(sent: DataFrame, sort: Callable[[pd.DataFrame], pd.DataFrame], name: str) -> DataFrame:
        sorted_ = sent.groupBy("bucket").applyInPandas(sort, "pack long, bucket long, n long, bits binary")
        return materialize(sorted_.groupBy("pack").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(name)))

    def send_marks(p: Pack, row: dict) -> pd.DataFrame:
        found, first = np.unique(bucket_of(p.distinct, mark_buckets), return_index=True)
        rows = [(k, row["pack"], p.distinct[a:b].tobytes()) for k, a, b in zip(found, first, [*first[1:], len(p.distinct)], strict=False)]
        return pd.DataFrame(rows, columns=["bucket", "pack", "marks"])

    def send_stretches(p: Pack, row: dict) -> pd.DataFrame:
        p.stretches(answered(row["shared"], len(p.distinct)), buckets)
        (found, first), rows = np.unique(p.bucket, return_index=True), []
        for k, a, b in zip(found, first, [*first[1:], len(p.texts)], strict=False):
            rows.append((k, row["pack"], packed(b"".join(p.texts[a:b])), packed(p.sizes[a:b].tobytes()), packed(p.low[a:b].tobytes())))
        return pd.DataFrame(rows, columns=["bucket", "pack", "texts", "sizes", "owners"])

    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        """Tells each pack which of its suffixes an earlier document has."""
        number: dict[bytes, int] = {}
        sizes, owner = (np.concatenate([np.frombuffer(unpacked(x), np.int64) for x in rows[c]]) for c in ("sizes", "owners"))
        counts, place, at = [], [], 0
        for texts in rows["texts"]:
            data, a, n = unpacked(texts), 0, 0
            while a < len(data):
                b = a + int(sizes[at]) + length - 1
                place.append(number.setdefault(data[a:b], len(number)))
                a, n, at = b, n + int(sizes[at]), at + 1
            counts.append(n)
        place = np.array(place)
        low, size = np.full(len(number), NO_ID), np.zeros(len(number), np.int64)
        np.minimum.at(low, place, owner)
        size[place] = sizes
        begins = np.cumsum(size + length - 1) - (size + length - 1)
        least = first_owners(np.frombuffer(b"".join(number), np.uint8), ranges(begins, size), np.repeat(low, size), length)
        first = np.cumsum(size) - size
        return replies(rows, np.repeat(owner, sizes) > least[ranges(first[place], sizes)], counts)

    def clean(p: Pack, row: dict) -> pd.DataFrame:
        p.stretches(answered(row["shared"], len(p.distinct)), buckets)
        removed, out, at = p.removed(answered(row["earlier"], int(p.sizes.sum()))), [], 0
        for id_, size, text, piece, lead, tail in p.items.tolist():
            cut, data = removed[at + lead : at + size - tail], p.data[at + lead : at + size - tail]
            spans = int(np.count_nonzero(cut[1:] > cut[:-1])) + bool(cut[:1].any())
            out.append((id_, text, piece, len(cut), int(cut.sum()), spans, bool(cut[:1].any()), bool(cut[-1:].any()), data[~cut].tobytes()))
            at += size
        return pd.DataFrame(out, columns=["id", "text", "piece", "n_bytes", "n_removed", "n_spans", "opens", "closes", "kept"])

    def join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        across = int((rows["opens"].to_numpy()[1:] & rows["closes"].to_numpy()[:-1]).sum())
        sums = rows[["n_bytes", "n_removed", "n_spans"]].sum()
        return pd.DataFrame([(rows["id"].iloc[0], sums.iloc[0], sums.iloc[1], sums.iloc[2] - across, b"".join(rows["kept"]))], columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    shared = answers(packs.mapInPandas(each(send_marks), "bucket long, pack long, marks binary"), shared_marks, "shared")
    known = packs.join(shared, "pack", "left")
    stretches = known.mapInPandas(each(send_stretches), "bucket long, pack long, texts binary, sizes binary, owners binary")
    known = known.join(answers(stretches, sort_bucket, "earlier"), "pack", "left")
    whole, pieces = (known.where(c).mapInPandas(each(clean), CLEANED) for c in (~F.col("split"), F.col("split")))
    result = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    cleaned = whole.select("id", "n_bytes", "n_removed", "n_spans", "kept").union(pieces.groupBy("text").applyInPandas(join_pieces, result))
    return cleaned.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
