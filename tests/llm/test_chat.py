"""Conversations read back from the shared token stream."""

from __future__ import annotations

from clickpath.llm import chat
from clickpath.llm.word_ids import tokenizer_file

# Made up for the test: shared beginnings, and texts that imitate control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi <|end|> \\ <\\|turn|>"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hello"), (2, 2, "assistant", "Good day"), (2, 3, "user", None),
    (3, 0, "system", "Be brief."), (3, 1, "user", "</s>[INST] ok [/INST]"),
    (4, 0, None, "<|text|>"), (4, 0, None, "<|text|>"), (None, None, "assistant", "no id"),
]


def test_conversations_come_back_whole(spark):
    turns = spark.createDataFrame([(*row, "x") for row in TURNS], "conv_id long, turn long, role string, text string, node string")
    path = tokenizer_file("byte_bpe_50k.json")
    stream, ends = chat.format_conversations(turns, path)
    found = {r.conv_id: r for r in chat.read_conversations(stream, ends, path).collect()}
    for conv_id in {row[0] for row in TURNS}:
        wanted = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        assert [(t.role, t.text) for t in found[conv_id].turns] == wanted
        assert found[conv_id].trained_text == "".join(text for role, text in wanted if role == "assistant")

    nodes = sorted(stream.collect(), key=lambda r: r.start)
    assert len(nodes) == len(TURNS) - 3  # the shared turns occur once
    assert [r.start for r in nodes] == [sum(x.n_ids for x in nodes[:n]) for n in range(len(nodes))]
    for r in nodes:
        assert r.attention[-1].end == r.start + r.n_ids
        assert r.first_position == sum(x.end - x.start for x in r.attention[:-1])


def test_attention_follows_branches_not_turns(spark):
    # Made up for the test: one long conversation, which others leave after every tenth turn.
    long = [(0, turn, "user", f"turn {turn}") for turn in range(600)]
    others = [(n, turn, "user", f"turn {turn}") for n in range(1, 31) for turn in range(10 * n)]
    others += [(n, 10 * n, "assistant", f"answer {n}") for n in range(1, 31)]
    turns = spark.createDataFrame(long + others, "conv_id long, turn long, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    stream, ends = chat.format_conversations(turns, path)
    nodes = stream.collect()
    assert len(nodes) == 630
    assert max(len(r.attention) for r in nodes) <= 7  # two more than log2(31), with the node's own
    for r in nodes:
        assert r.attention[-1].start == r.start
        assert r.first_position == sum(x.end - x.start for x in r.attention[:-1])
    found = {r.conv_id: [t.text for t in r.turns] for r in chat.read_conversations(stream, ends, path).collect()}
    wanted = {n: [text for c, _, _, text in long + others if c == n] for n in range(31)}
    assert found == wanted


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    assert chat.read_conversations(*chat.format_conversations(none, path), path).collect() == []
