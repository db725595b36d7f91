"""Folding of invented chat logs, and the template's exact round trip."""

from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import chat

PARTS = ["<|", "|>", "<|end|>", "<|turn|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "\n", "é", "s>", "INST]", "assistant"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(TEXT, st.sampled_from(["user", "assistant"])), TEXT), max_size=5))
def test_round_trip(turns):
    formatted, spans = chat.render(turns)
    assert chat.read_back(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_fold(spark):
    log = [
        (1, 10, 1, "start", "user", None), (1, 10, 2, "delta", None, "Hel"), (1, 10, 3, "delta", None, "lo"),
        (1, 11, 4, "start", "assistant", ""), (1, 11, 5, "delta", None, "bad"), (1, 11, 6, "regenerate", None, None),
        (1, 11, 7, "delta", None, "go"), (1, 11, 8, "delta", None, "od"), (1, 11, 8, "delta", None, "od"),
        (1, 10, 9, "edit", None, "Hi"), (2, 1, 1, "start", "user", None), (None, 1, 1, "delta", None, "</s>"),
    ]
    schema = "conv_id long, message_id long, seq long, kind string, role string, text string"
    events = spark.createDataFrame(log, schema).repartition(4)
    got = {r.conv_id: chat.read_back(r.formatted) for r in chat.format_log(events).collect()}
    assert got == {1: [("user", "Hi"), ("assistant", "good")], 2: [("user", "")], None: [("", "</s>")]}
    assert chat.format_log(events.limit(0)).count() == 0
