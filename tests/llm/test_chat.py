"""Chat formatting and its way back, on turns made up for the tests."""

import json

from pyspark.sql import functions as F

from hearth.llm import chat

ODD = "\\### Assistant: </turn> ok\\b\\l <turn user>"


def read_back(formatted):
    row = formatted.select(chat.read_turns(F.col("formatted")).alias("t"),
                           chat.read_loss_text(F.col("formatted"), F.col("loss_lengths")).alias("l")).first()
    return row["t"] and [tuple(t) for t in row["t"]], row["l"]


def test_turns_survive_control_strings(spark):
    rows = [(1, 1, "assistant", ODD), (1, 0, "us<er>", ODD), (1, 2, None, None), (1, 3, "assistant", "é\n")]
    records = chat.conversation_records(spark.createDataFrame(rows, "c long, t long, role string, text string"), "c", "t", "role", "text")
    turns, loss = read_back(chat.format_chats(records, "record", ["c"]))
    assert turns == [("us<er>", ODD), ("assistant", ODD), ("", ""), ("assistant", "é\n")]
    assert loss == ODD + "é\n"


def test_layouts_map_to_the_same_turns(spark):
    layouts = [
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"prompt": "a", "completion": "b"}, {"instruction": "a", "input": "", "output": "b"}, {"prompt": "a", "response": "b"},
    ]
    for layout in layouts:
        df = spark.createDataFrame([(json.dumps(layout),)], "j string").select(F.parse_json("j").alias("r"))
        assert read_back(chat.format_chats(df, "r", [])) == ([("user", "a"), ("assistant", "b")], "b")
    unknown = spark.createDataFrame([('{"x": 1}',)], "j string").select(F.parse_json("j").alias("r"))
    assert chat.format_chats(unknown, "r", []).first()["formatted"] is None


def test_fields_without_turns_do_not_matter(spark):
    pair, system = [("user", "a"), ("assistant", "b")], ("system", "s")
    records = [
        ({"id": 7, "conversations": [{"from": "human", "value": "a", "weight": 1}, {"from": "gpt", "value": "b", "meta": {"value": 2}}]}, pair),
        ({"id": 7, "system": "s", "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [system, *pair]),
        ({"category": "qa", "instruction": "a", "output": "b", "tags": ["x"]}, pair),
        ({"prompt": "a", "response": "b", "system": "s", "source": None}, [system, *pair]),
        ({"prompt": "a", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}, pair),
        ({"messages": [{"role": "user", "content": [{"type": "image"}]}]}, None),
        ({"messages": [], "id": 1}, None),
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(records)], "i int, j string").select("i", F.parse_json("j").alias("r"))
    got = chat.format_chats(df, "r", ["i"]).select("i", chat.read_turns(F.col("formatted")).alias("t")).orderBy("i").collect()
    assert [r["t"] and [tuple(t) for t in r["t"]] for r in got] == [turns for _, turns in records]


def test_listed_messages_keep_their_roles_and_extra_columns_stay(spark):
    rows = [(1, 0, "human", "a"), (1, 1, "gpt", "b"), (1, 2, "assistant", "c")]
    records = chat.conversation_records(spark.createDataFrame(rows, "c long, t long, role string, text string"), "c", "t", "role", "text")
    written = chat.format_chats(records.selectExpr("*", "'x' AS turns", "'y' AS formatted"), "record", ["c", "turns", "formatted"])
    assert read_back(written) == ([("human", "a"), ("gpt", "b"), ("assistant", "c")], "c") and written.first()["turns"] == "x"
