"""All dialogues here are made up for the tests."""

from collections import defaultdict

from telemflow.llm.chat import rotate_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string, speaker int"


def test_every_participant_is_the_assistant_once(spark):
    turns = [(1, 1, "bob", "Hi <|end|>", 0), (1, 0, "system", "Be kind.", 0), (1, 2, "ann", "Hello\nBob", 0), (1, 3, "bob", None, 0), (2, 0, "system", "Alone.", 0)]
    rows = {x.speaker: x for x in rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert set(rows) == {"ann", "bob"}
    assert rows["bob"].text == (
        "<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi < |end|><|end|>\n<|start|>user name=ann\nHello\nBob<|end|>\n<|start|>assistant\n<|end|>\n"
    )
    learned = {k: [x.text[m.start : m.end] for m in x.mask] for k, x in rows.items()}
    assert learned == {"bob": ["Hi < |end|><|end|>\n", "<|end|>\n"], "ann": ["Hello\nBob<|end|>\n"]}


def test_odd_rows_and_parts(spark):
    turns = [(7, i, f"r{i % 3}", f"t{i}", 0) for i in range(25)] + [(7, 3, "r0", "t3", 0)] * 9
    turns += [(None, 1, "a", "x", 0), (None, 1, "b", "y", 0), (None, 1, "b", "y", 0), (8, None, None, "z", 0), (8, 1, "a", "", 0)]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA), turns_per_row=4).collect()
    assert all(x.n_turns <= 4 for x in rows)
    assert sum(len(x.mask) for x in rows) == len(turns)  # everyone's turns are learned from once
    said = defaultdict(str)
    for x in sorted((x for x in rows if x.conv_id == 7), key=lambda x: x.part):
        said[x.speaker] += "".join(x.text[m.start : m.end] for m in x.mask)
    assert said["r1"] == "".join(f"t{i}<|end|>\n" for i in range(1, 25, 3))
    assert {x.speaker for x in rows if x.conv_id == 8} == {"unknown", "a"}


def test_silent_participants_see_every_part(spark):
    turns = [(1, 0, "system", "Be kind.", 0), (1, 1, "ann", "Hi", 0), *((1, i, "bob", f"t{i}", 0) for i in range(2, 11))]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA), turns_per_row=4).collect()
    assert sorted((x.speaker, x.part, x.n_turns) for x in rows) == [(who, part, n) for who in ("ann", "bob") for part, n in enumerate((4, 4, 3))]
    seen = {who: "".join(x.text for x in sorted(rows, key=lambda x: x.part) if x.speaker == who) for who in ("ann", "bob")}
    assert seen["ann"] == "<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi<|end|>\n" + "".join(f"<|start|>user name=bob\nt{i}<|end|>\n" for i in range(2, 11))
    assert seen["bob"].count("<|start|>assistant") == 9


def test_short_dialogues_stay_whole_whatever_their_turn_numbers(spark):
    turns = [(1, turn, who, "x", 0) for turn, who in ((None, "ann"), (-5000, "bob"), (255, "ann"), (256, "bob"), (10**12, "eve"))]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted((x.speaker, x.n_turns) for x in rows) == [("ann", 5), ("bob", 5), ("eve", 5)]
    eve = next(x for x in rows if x.speaker == "eve")
    assert [part.split("\n")[0] for part in eve.text.split("<|start|>")[1:]] == ["user name=ann", "user name=bob", "user name=ann", "user name=bob", "assistant"]


def test_no_turns(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
