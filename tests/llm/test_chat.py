from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import chat

TEXTS = st.lists(st.sampled_from([*"<\\|>ax\n", "turn", "<|end|>", "<|text|>", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_any_turns_read_back(turns):
    segments, _ = chat.format_turns(turns, chat.CHAT)
    assert chat.read_turns("".join(s for s, _ in segments)) == turns


def test_order_is_checked():
    def wrong(*roles):
        return chat.format_turns([(r, "made up") for r in roles], chat.CHAT)[1]

    assert wrong("system", "user", "assistant", "user") is None
    assert [wrong("assistant"), wrong("user", "user"), wrong("user", "system"), wrong("user", "robot", "user")] == [0, 1, 1, 1]


def test_conversations_are_formatted_and_summarised(spark):
    """The turns are made up for the test; some imitate the markers of chat templates."""
    rows = [
        (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, 1, "user", "<|end|> hi"),
        (1, 3, "user", None),
        (1, 4, "assistant", "ü!"),
        (2, None, None, None),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = {r.conv_id: r for r in chat.summarise(chat.format_conversations(df)).collect()}
    said = "user\n<|end|> hi\nassistant\n</s>[INST] ok [/INST]\nuser\n\nassistant\nü!\n"
    learned = "</s>[INST] ok [/INST]ü!"
    assert out[1].n_turns == 4 and out[1].turns_sha256 == sha256(said.encode()).hexdigest()
    assert out[1].loss_chars == len(learned) and out[1].loss_sha256 == sha256(learned.encode()).hexdigest()
    assert (out[2].n_turns, out[2].loss_chars) == (1, 0)
    assert {r.conv_id: r.wrong_turn for r in chat.format_conversations(df).collect()} == {1: None, 2: 0}
    assert chat.format_conversations(df.limit(0)).collect() == []
