from ledgerlens.llm.chat_format import best_branches, format_replies, linear_messages, read_loss_text, read_turns
from pyspark.sql import functions as F

SCHEMA = "tree long, message long, parent long, role string, text string, score double"


def back(df):
    return df.withColumns({"turns": read_turns(F.col("formatted")), "learned": read_loss_text(F.col("formatted"), F.col("loss_spans"))})


def test_branches_of_a_reply_tree(spark):
    """Made-up chat turns."""
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "good", 5.0), (1, 3, 1, "assistant", "bad", 1.0),
            (1, 4, 2, "user", "more", 3.0), (1, 5, 4, "assistant", "end", None), (2, 1, 99, "user", "lost parent", 0.0),
            (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (3, 3, 2, "user", "hangs from it", 0.0)]
    got = {(r.tree, r.branch): ([t.text for t in r.turns], r.learned) for r in back(format_replies(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {(1, 1): (["hi", "good", "more", "end"], "goodend"), (1, 2): (["hi", "bad"], "bad"), (2, 1): (["lost parent"], "")}
    assert format_replies(spark.createDataFrame(rows, SCHEMA), branches=1).count() == 2


def test_texts_read_back_unchanged(spark):
    """Made-up texts with the template's own control strings, escapes and odd characters."""
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<|", "|>", "\\", "a\nb\n", "", None, "é🙂<|n|>", "$1 \\1"]
    rows = [(7, i, "assistant" if i % 2 else "user\n<|n|>", t) for i, t in enumerate(texts)] + [(8, None, None, None)]
    got = {r.tree: r for r in back(format_replies(linear_messages(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))).collect()}
    assert [t.text for t in got[7].turns] == [t or "" for t in texts]
    assert [t.role for t in got[7].turns] == [r[2] for r in rows[:-1]]
    assert got[7].learned == "".join(t or "" for t in texts[1::2])
    assert [(t.role, t.text) for t in got[8].turns] == [("", "")]


def test_long_thread_and_empty_table(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    (r,) = back(format_replies(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [t.text for t in r.turns] == [str(i) for i in range(70)]
    assert format_replies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_branches(spark):
    """Made-up trees: ties, unrated replies, a missing parent, a circle and a repeated row."""
    made = [(1, None, "user", "Hi\nthere", 0), (2, 1, "assistant", "low", 1), (3, 1, "assistant", None, 5), (4, 1, "assistant", "tie", 5),
            (5, 3, "user", " last ", None), (6, 3, "user", "rated", -9), (9, None, "user", "alone", None), (9, None, "user", "alone", None),
            (20, 99, "user", "lost", 1), (21, 20, "user", "lost too", 1), (30, 31, "user", "round", 1), (31, 30, "user", "and round", 1)]
    made += [(100 + i, 99 + i if i else None, "user", str(i), 0) for i in range(130)]
    table = spark.createDataFrame(made, "message_id long, parent_id long, role string, text string, score long")
    got = {r.root_id: tuple(r)[1:] for r in best_branches(table.repartition(5)).collect()}
    assert got == {1: (6, 3, "user: Hi\nthere\nassistant: \nuser: rated\n"), 9: (9, 1, "user: alone\n"),
                   100: (229, 130, "".join(f"user: {i}\n" for i in range(130)))}
    assert best_branches(table.where("false")).count() == 0
