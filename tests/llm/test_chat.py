from hypothesis import given, settings
from hypothesis import strategies as st

from crease.llm.chat import escape, format_conversations, locate_turns, plain_template, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Made-up turns, some of which imitate the template's marks.
PIECES = st.lists(st.sampled_from(["#", "###", "\\", "</turn>", "</", ": ", "\n", "ok", "### user: ", "é"])).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=5))
def test_any_turns_can_be_read_back(turns):
    formatted, spans, rewritten = locate_turns(turns, plain_template)
    assert read_turns(formatted) == turns and rewritten is None
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]
    assert all("</turn>" not in escape(text) and "###" not in escape(text) for _, text in turns)


def test_templates_that_rewrite_history_are_found():
    def last_only(turns):
        return "".join(f"[{role}] {text if turn is turns[-1] else '...'}\n" for turn in turns for role, text in [turn])

    text, spans, rewritten = locate_turns([("user", "a question"), ("assistant", "an answer")], last_only)
    assert (text, spans, rewritten) == ("[user] ...\n[assistant] an answer\n", [], 1)


def test_template_that_leaves_a_turn_out():
    quiet = lambda turns: "".join(f"{role}={text};" for role, text in turns if role != "system")
    text, spans, rewritten = locate_turns([("system", "be kind"), ("user", "hi")], quiet)
    assert (text, spans, rewritten) == ("user=hi;", [(0, 0), (5, 7)], None)


def test_conversations(spark):
    rows = [(1, 1, "assistant", "fine"), (1, 0, "user", "how are you"), (2, 0, None, None), (2, 0, None, None),
            (None, 0, "assistant", "alone"), (3, None, "user", "first"), (3, 0, "assistant", "x" * 100_000)]
    done = format_conversations(spark.createDataFrame([(*r, "old") for r in rows], SCHEMA)).collect()
    turns = {r.conv_id: read_turns(r.formatted) for r in done}
    assert turns == {1: [("user", "how are you"), ("assistant", "fine")], 2: [("", ""), ("", "")],
                     None: [("assistant", "alone")], 3: [("user", "first"), ("assistant", "x" * 100_000)]}
    trained = {r.conv_id: [r.formatted[s.start:s.end] for s in r.spans if s.loss] for r in done}
    assert trained == {1: ["fine"], 2: [], None: ["alone"], 3: ["x" * 100_000]}


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
