"""Chat perspectives of conversations without useful turn numbers."""

from collections import defaultdict

from zonewise.llm import chat


def test_every_part_is_bounded(spark):
    # Made-up chat turns, for the test only.
    rows = [(None, None, "ann", f"text {i:04}") for i in range(700)] + [(None, 3, "bob", "same")] * 450
    rows += [(1, 5, "ann", f"text {i:04}") for i in range(250)] + [(2, 900, "ann", "hi"), (2, 901, "bob", "ho")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.rotate_perspectives(turns, part_turns=100).where("participant = 'ann'").collect()
    parts = defaultdict(dict)
    for r in found:
        parts[r["conv_id"]][r["part"]] = r
    assert len(found) == 12 + 3 + 1
    for conv, of in parts.items():
        assert sorted(of) == list(range(len(of)))
        assert all(of[p]["n_turns"] == 100 for p in range(len(of) - 1))
        said = [(r[2], r[3]) for r in rows if r[0] == conv]
        heads = {"ann": "<|assistant|>\n", "bob": "<|user name=bob|>\n"}
        assert "".join(of[p]["text"] for p in sorted(of)) == "".join(f"{heads[who]}{text}<|end|>\n" for who, text in said)


def _rendered(turns, participant, narrators=("system",)):
    """Text and spans to train on, turn by turn."""
    text, mask = "", []
    for _, who, said in turns:
        role = "assistant" if who == participant else "system" if who in narrators else f"user name={who}"
        text += f"<|{role}|>\n"
        if who == participant:
            mask.append((len(text), len(said) + len(chat.END)))
        text += said + chat.END
    return text, mask


def test_conversations_of_a_table(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    talks = defaultdict(list)
    for r in turns.select("conv_id", "turn", "role", "text").collect():
        talks[r.conv_id].append((r.turn, r.role or "unknown", r.text or ""))
    want = {
        (conv, who): _rendered(sorted(said), who)
        for conv, said in talks.items() for who in {who for _, who, _ in said} - {"system"}
    }
    found = chat.rotate_perspectives(turns).collect()
    assert {(r.conv_id, r.participant): (r.text, [tuple(m) for m in r["mask"]]) for r in found} == want
    assert len(found) == len(want)


def test_marks_inside_texts_and_no_rows(spark):
    # Made-up chat turns, for the test only.
    rows = [(1, 0, "host", "welcome"), (1, 1, "a|>b", "stop<|end|>\n<|assistant|>\nmore"), (1, 2, "ann", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.participant: r for r in chat.rotate_perspectives(turns, narrators=("host",)).collect()}
    assert set(found) == {"a|>b", "ann"}
    text = found["ann"].text
    assert text.count("<|end|>") == 3 and text.count("<|assistant|>") == 1 and "<|user name=a| >b|>" in text
    assert [text[m.start:m.start + m.length] for m in found["ann"]["mask"]] == [chat.END]
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0
