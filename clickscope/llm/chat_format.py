"""Chats as token ids with a loss mask, assembled turn by turn.

Every text is encoded on its own and the ids reserved for control strings are put around
it, so no text can produce one. Control strings that occur in a text are escaped as well,
because the formatted string must not be ambiguous either. The loss mask is a running sum
over the ids that open and close an assistant's text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What stands before and after a text, by role. Other roles are named between ROLE marks.
_MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_ROLE, _END = "<<ROLE>>", "<</ROLE>>"
_CONTROLS = [mark for pair in _MARKS.values() for mark in pair] + [_ROLE, _END]
_REST = r"(?:</?(?:SYS|ROLE)>>|/?s>)"
_ESCAPE = re.compile(rf"(<(?=\\*{_REST})|\[(?=\\*/?INST\]))")
_UNESCAPE = re.compile(rf"(<(?=\\+{_REST})|\[(?=\\+/?INST\]))\\")


def escape(text: str) -> str:
    """One more backslash after the first character of each control string."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


@functools.lru_cache(maxsize=2)
def byte_pair_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a vocabulary of ranks."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("chat", pat_str=_SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


class ChatFormat:
    """Encodes and decodes turns with a byte-pair vocabulary and ids reserved above it."""

    def __init__(self, ranks: bytes):
        self.encoding = byte_pair_encoding(ranks)
        first = self.encoding.n_vocab
        self.ids = {mark: first + i for i, mark in enumerate(_CONTROLS)}
        self.marks = {i: mark for mark, i in self.ids.items()}

    def encode(self, role: str | None, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a turn, and 1 for each that the model is to learn."""
        write = lambda s: self.encoding.encode_ordinary(escape(s or ""))
        if role in _MARKS:
            before, after = (self.ids[mark] for mark in _MARKS[role])
            ids = [before, *write(text), after]
        else:
            ids = [self.ids[_ROLE], *write(role), self.ids[_END], *write(text), self.ids[_END]]
        turn = np.array(ids)
        opens, closes = (turn == self.ids[mark] for mark in _MARKS["assistant"])
        inside = np.cumsum(opens.astype(np.int8)) - np.cumsum(closes.astype(np.int8))
        return ids, (inside * ~opens).tolist()

    def text(self, ids: list[int]) -> str:
        """The formatted string."""
        cut = [i for i, t in enumerate(ids) if t in self.marks]
        return "".join(self.marks[ids[i]] + self._words(ids[i + 1:j]) for i, j in zip(cut, [*cut[1:], len(ids)]))

    def decode(self, ids: list[int]) -> tuple[str, str]:
        """Role and text of a turn."""
        mark = self.marks[ids[0]]
        if mark == _ROLE:
            end = ids.index(self.ids[_END])
            return unescape(self._words(ids[1:end])), unescape(self._words(ids[end + 1:-1]))
        role = next(role for role, pair in _MARKS.items() if pair[0] == mark)
        return role, unescape(self._words(ids[1:-1]))

    def _words(self, ids: list[int]) -> str:
        return self.encoding.decode_bytes(ids).decode()


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary of byte-pair ranks; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def format_turns(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """One row per turn: ``conv_id, turn, tokens, loss_mask``.

    A conversation's ids are its turns' ids in the order of ``turn``. Null roles and texts
    count as empty. Turns are encoded where they are read; nothing is shuffled.
    """

    @F.pandas_udf("tokens array<int>, loss_mask array<int>")
    def encoded(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        chat = ChatFormat(ranks)
        return pd.DataFrame([chat.encode(r, t) for r, t in zip(roles, texts)], columns=["tokens", "loss_mask"])

    return conversations.select("conv_id", "turn", encoded("role", "text").alias("turn_ids")).select(
        "conv_id", "turn", "turn_ids.*")


def read_back(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Digest of each conversation, decoded from the output of ``format_turns``.

    ``turns_sha256`` covers role, newline, text, newline per turn, and ``loss_sha256`` the
    text under the loss mask. Turns stream through in order, so a conversation of any
    length needs the memory of one turn. Equal turn numbers are ordered by their ids, and
    null ones come first.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(ranks)
        current, n, turns_hash, loss_chars, loss_hash, chars, begun = None, 0, None, 0, None, 0, False
        for batch in batches:
            done = []
            for conv_id, tokens, mask in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if not begun or conv_id != current:
                    if begun:
                        done.append((current, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
                    current, n, loss_chars, chars, begun = conv_id, 0, 0, 0, True
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                role, text = chat.decode(tokens)
                learned = unescape(chat._words([t for t, m in zip(tokens, mask) if m]))
                turns_hash.update(f"{role}\n{text}\n".encode())
                loss_hash.update(learned.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(chat.text(tokens))
            if done:
                yield _batch(done, names, batch.schema.field(0).type)
        if begun:
            last = (current, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars)
            yield _batch([last], names, batch.schema.field(0).type)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tokens")
        .select("conv_id", "tokens", "loss_mask")
        .mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                            "loss_sha256 string, formatted_chars long")
    )


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
