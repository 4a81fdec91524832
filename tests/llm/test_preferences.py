"""Prompts and completions of small made-up conversations."""

from __future__ import annotations

from partymerge.llm.preferences import preference_pairs

TURNS = "conv_id long, turn long, role string, text string, part int, prompt string, side string"


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 0, "x", "y") for r in rows], TURNS)


def _text(segments):
    return "".join(s.text for s in segments), [s.text for s in segments if s.learn]


def test_shared_turns_are_the_prompt(spark):
    # Made-up turns: conversation 1 differs in its answer, 2 is equal, 3 has no partner, 4 has odd rows.
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (2, 0, "user", "Same"), (2, 1, "assistant", "Yes")]
    chosen = [*shared, (1, 2, "assistant", "Hello!"), (1, 3, "user", "Thanks"), (3, 0, "assistant", "Alone"),
              (4, 0, None, None), (4, 0, None, None), (4, None, "assistant", "last")]
    rejected = [*shared, (1, 2, "assistant", "What?"), (4, 0, None, None)]
    got = {(r.conv_id, r.part): r for r in preference_pairs(_frame(spark, chosen), _frame(spark, rejected)).collect()}
    one = got[1, 0]
    assert one.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert _text(one.chosen) == ("<|im_start|>assistant\nHello!<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n",
                                 ["Hello!<|im_end|>\n"])
    assert _text(one.rejected) == ("<|im_start|>assistant\nWhat?<|im_end|>\n", ["What?<|im_end|>\n"])
    assert "Yes" in got[2, 0].prompt and got[2, 0].chosen == got[2, 0].rejected == []
    assert got[3, 0].prompt == "" and _text(got[3, 0].chosen)[1] == ["Alone<|im_end|>\n"] and got[3, 0].rejected == []
    assert got[4, 0].prompt == "<|im_start|>unknown\n<|im_end|>\n"
    assert _text(got[4, -1].chosen)[1] == ["last<|im_end|>\n"]
    assert len(got) == 5


def test_long_conversations_continue_in_further_rows(spark):
    turns = [(7, i, ["user", "assistant"][i % 2], f"t{i}") for i in range(50)]
    other = [(c, i, r, t if i < 21 else t + "!") for c, i, r, t in turns]
    parts = sorted(preference_pairs(_frame(spark, turns), _frame(spark, other), turns=8).collect(), key=lambda r: r.part)
    assert [r.part for r in parts] == list(range(7))
    whole = preference_pairs(_frame(spark, turns), _frame(spark, other)).first()
    assert "".join(r.prompt for r in parts) == whole.prompt and whole.prompt.endswith("t20<|im_end|>\n")
    assert [s for r in parts for s in r.rejected] == whole.rejected


def test_empty_tables(spark):
    assert preference_pairs(_frame(spark, []), _frame(spark, [])).count() == 0
