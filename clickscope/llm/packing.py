"""Pack documents into token sequences of a fixed length.

Documents are dealt into random groups, and each group is packed on its own by first-fit
decreasing: the longest document first, into the first sequence with room for it. A
tournament tree over the room of all sequences finds that place in a few steps. A group
gets exactly as much room as it has tokens, so a document that fits nowhere whole is cut
over the sequences with the most room, and no sequence ends with padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.chat_format import byte_pair_encoding, read_vocabulary

_RUN_TOKENS = 1 << 24


class Rooms:
    """A tournament tree: each node holds the most room of any sequence below it."""

    def __init__(self, rooms: list[int]):
        self.leaves = 1 << max(0, len(rooms) - 1).bit_length()
        self.most = [0] * self.leaves + rooms + [0] * (self.leaves - len(rooms))
        for node in range(self.leaves - 1, 0, -1):
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def take(self, size: int) -> tuple[int, int]:
        """Room in the first sequence that holds ``size``, or all of the roomiest one's: ``sequence, length``."""
        length, node = min(size, self.most[1]), 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        found = node - self.leaves
        self.most[node] -= length
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found, length


def sequence_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences for ``tokens``, and one for each power of two in what is left."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def first_fit_decreasing(sizes: list[int], longest: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces as ``document, start, length, sequence, offset``, and the number of sequences."""
    lengths = sequence_lengths(sum(sizes), longest)
    rooms, filled, pieces = Rooms(lengths), [0] * len(lengths), []
    for doc in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        start = 0
        while start < sizes[doc]:
            sequence, length = rooms.take(sizes[doc] - start)
            pieces.append((doc, start, length, sequence, filled[sequence]))
            start += length
            filled[sequence] += length
    return pieces, len(lengths)


def _pack_groups(ranks: bytes, end_id: int, longest: int):
    """Arrow task over ``group, doc, text`` sorted by group."""

    def packed(group: int, docs: list[pa.Scalar], ids: list[np.ndarray], first: int, kind: pa.DataType):
        pieces, sequences = first_fit_decreasing([len(i) for i in ids], longest)
        doc, start, length, sequence, offset = map(np.array, zip(*pieces))
        return pa.record_batch([
            pa.array([docs[i].as_py() for i in doc], kind), pa.array(start), pa.array(length),
            pa.array([ids[i][a:a + n].tobytes() for i, a, n in zip(doc, start, length)], pa.binary()),
            pa.array([len(ids[i]) for i in doc], pa.int64()), pa.array(sequence + (group << 32) + first), pa.array(offset),
        ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), first + sequences

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(ranks)
        current, first, tokens, docs, ids = None, 0, 0, [], []
        for batch in batches:
            kind = batch.schema.field(1).type
            for group, doc, text in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if docs and (group != current or tokens > _RUN_TOKENS):
                    result, first = packed(current, docs, ids, first, kind)
                    yield result
                    tokens, docs, ids = 0, [], []
                if group != current:
                    current, first = group, 0
                own = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                docs.append(doc)
                ids.append(np.append(own, end_id).astype("<u4"))
                tokens += len(own) + 1
        if docs:
            yield packed(current, docs, ids, first, kind)[0]

    return rows


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks: bytes | None = None,
    end_id: int = 1,
    longest: int = 2_048,
    group_docs: int = 1_024,
    seed: int = 11,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids, four bytes each, the lowest first. ``start`` counts
    the document's ids before the piece and ``offset`` the ids before it in its sequence. A
    document's ids are those of its whole text and ``end_id``; control strings in a text are
    ordinary text. Null and empty texts have ``end_id`` only. Sequences are ``longest`` ids
    long, but for the last few of a group, whose lengths are powers of two.

    ``group_docs`` is the mean number of documents in a group. Rows that repeat an id are
    packed each on its own, and if they swell a group it is packed in runs of bounded size.
    The same rows give the same pieces. An empty table gives an empty result.
    """
    if ranks is None:
        ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    groups = max(1, round(docs.count() / group_docs))
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(groups)).alias("group"),
        F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        texts.repartition("group").sortWithinPartitions("group", "doc", "text")
        .mapInArrow(_pack_groups(ranks, end_id, longest),
                    f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )
