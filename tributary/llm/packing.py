"""Packs tokenised documents into sequences of fixed length, partition by partition, with proven lower bounds.

1. Documents are tokenised and cut into pieces no longer than a sequence.
2. Pieces are dealt to partitions of bounded size.  Each is packed by best-fit decreasing, and
   dual-feasible functions give the least number of sequences that any packing of it needs.
3. A partition with a gap to its bound hands the pieces of its emptiest sequences on.  They are exchanged
   between fewer partitions and packed again, as long as that saves sequences and the bound of the
   whole table is not reached.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered, saved

SEQUENCE = 2048
#: Id that ends each document.
END = 0
#: Pieces packed together in one partition.
PARTITION_PIECES = 20_000
#: Share of a partition's pieces that may be exchanged.
EXCHANGED = 1 / 8

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, turn long"

#: How the tokenizer's vocabulary expects texts to be split before pairs are merged.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Cuts texts inside very long white space, where tokens part anyway; matching that in one go takes too much memory.
_LONG_WHITE = re.compile(f"(?<={_WHITE}{{1000}})(?={_WHITE}(?!{_WHITE}|$))")


def token_ids(encoding, text: str) -> bytes:
    """The ids of a text as little-endian 32-bit numbers."""
    return b"".join(array("I", encoding.encode_ordinary(part)).tobytes() for part in _LONG_WHITE.split(text))


def _piece_batches(ranks: bytes, length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})
        end = array("I", [END]).tobytes()
        for batch in batches:
            rows = []
            for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids = token_ids(encoding, text.as_py() or "") + end
                size = len(ids) // 4
                cuts = [0, *range(size % length or length, size + 1, length)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]), row) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 6, [pa.int64(), pa.int32(), *[pa.int64()] * 4])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "turn"])
    return pieces


def document_pieces(docs: DataFrame, ranks_file: str, length: int = SEQUENCE) -> DataFrame:
    """The pieces of every document's ids: place, length and CRC-32, and ``turn``, a random number.

    All pieces of a document but the first have the full length.  ``ranks_file`` holds the tokens of a byte-pair
    vocabulary with their ids; the tasks get its content, so it need not be shared.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    pieces = numbered(docs, "doc_id", "text").select("doc_id", "row", "text").mapInArrow(
        _piece_batches(ranks, length), PIECE)
    return pieces.withColumn("turn", F.xxhash64("turn", "piece"))


def least_sequences(counts: np.ndarray) -> float:
    """A number of sequences that no packing can go below; ``counts[s]`` pieces have size ``s``.

    Each dual-feasible function changes sizes so that pieces that fit one sequence still add up to one at most;
    the largest total is the bound.
    """
    length = len(counts) - 1
    size = np.arange(length + 1)
    many, total = np.cumsum(counts), np.cumsum(counts * size)
    low = np.arange(1, length // 2 + 1)  # pieces below are left out, those that then need a sequence alone count as one
    best = float(np.max(many[-1] - many[length - low] + (total[length - low] - total[low - 1]) / length))
    for k in range(1, 50):
        scaled = (k + 1) * size
        best = max(best, float(counts @ np.where(scaled % length == 0, size / length, scaled // length / k)))
    return best


def best_fit(sizes: np.ndarray, length: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and place in it for each piece, largest first into the fullest that has room; and the room left."""
    room, offsets, of = [], np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    some = 0  # bit r is set where a sequence has room for r more
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            target = by_room[left].pop()
            if not by_room[left]:
                some ^= 1 << left
        else:
            left, target = length, len(room)
            room.append(length)
        of[i], offsets[i] = target, length - left
        left -= size
        room[target] = left
        if left:
            by_room[left].append(target)
            some |= 1 << left
    return of, offsets, np.array(room, np.int64)


def _pack(length: int, stage: int):
    def pack(pieces: pa.Table) -> pa.Table:
        sizes = pieces["length"].to_numpy()
        of, offsets, room = best_fit(sizes, length)
        counts = np.bincount(sizes, minlength=length + 1)
        held, open_ = np.bincount(of), np.zeros(len(room), bool)
        if len(room) > least_sequences(counts):
            emptiest = np.argsort(-room, kind="stable")
            open_[emptiest[np.cumsum(held[emptiest]) <= max(len(sizes) * EXCHANGED, held[emptiest[0]])]] = True
            open_ &= room > 0
        base = (stage << 56) + (pieces["part"][0].as_py() << 24)
        return pieces.drop_columns(["part"]).append_column("sequence_id", pa.array(base + of)).append_column(
            "offset", pa.array(offsets)).append_column("open", pa.array(open_[of]))
    return pack


def packed(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` (see :func:`document_pieces`) with their ``sequence_id`` and ``offset`` in the sequence."""
    def pack(some: DataFrame, many: int, stage: int) -> tuple[DataFrame, int]:
        part = F.pmod(F.xxhash64(F.lit(stage), "turn"), F.lit(many // PARTITION_PIECES + 1))
        result = saved(some.withColumn("part", part).groupBy("part").applyInArrow(
            _pack(length, stage), f"{PIECE}, sequence_id long, offset long, open boolean"), "packed")
        return result, result.where("offset = 0").count()

    counts = np.zeros(length + 1, np.int64)
    for size, count in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[size] = count
    least, many, settled = np.ceil(least_sequences(counts) - 1e-6), int(counts.sum()), []
    now, total = pack(pieces, many, 0)
    while total > least and many > PARTITION_PIECES:
        waiting = now.where("open")
        many, used = waiting.agg(F.count(F.lit(1)), F.count(F.when(F.col("offset") == 0, 1))).first()
        again, needed = pack(waiting.select(*pieces.columns), many, len(settled) + 1)
        if needed >= used:
            break
        settled.append(now.where("not open"))
        now, total = again, total - used + needed
    return reduce(DataFrame.unionByName, settled, now).drop("open")


def packed_documents(docs: DataFrame, ranks_file: str, length: int = SEQUENCE) -> DataFrame:
    """All documents in as few sequences of ``length`` ids as best-fit packing finds; one row per piece.

    A document is its text's ids and an end id; null and empty texts are the end id alone.  Only documents longer
    than a sequence are cut.  Rows that repeat an id are packed each on their own.  An
    empty table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return packed(saved(document_pieces(docs, ranks_file, length), "pieces"), length).drop("turn")
