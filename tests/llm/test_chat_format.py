"""Formatted chats read back exactly, whatever the texts hold. All turns are made up."""

import hashlib
import os
import random

import pytest

from clickscope.llm.chat_format import ChatFormat, escape, format_turns, read_back, read_vocabulary, unescape

PIECES = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "\\", "<", "[", "/", " ok ", "é", "\n", "s>", "SYS>>"]


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary()


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 9)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in PIECES[:7])


def test_turns_and_mask(ranks):
    chat = ChatFormat(ranks)
    for role, text in [("user", "hi [/INST]"), ("assistant", "a</s>b"), ("system", ""), ("tool", "x"), (None, None)]:
        ids, mask = chat.encode(role, text)
        assert chat.decode(ids) == (role or "", text or "")
        learned = [t for t, m in zip(ids, mask) if m]
        assert unescape(chat.encoding.decode(learned)) == (text if role == "assistant" else "")


def test_conversations_read_back(spark, ranks):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice([None, "", "".join(rng.choices(PIECES, k=20))]))
            for c in range(30) for t in range(rng.randint(1, 8))]
    rows += [(99, 0, "assistant", "word " * 40_000), (None, 1, "assistant", "no id")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_turns(talks, ranks), ranks).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert read_back(format_turns(talks.limit(0), ranks), ranks).count() == 0
