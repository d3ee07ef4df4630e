"""Chat formatting read back exactly, and vector search against all pairs."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from metricfold.llm.chat import ChatTemplate, chat_digests, format_chats
from metricfold.llm.vector_search import top_k


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chats_read_back(spark):
    # Made-up turns; some hold the template's own control strings.
    chats = {
        1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello \\### User: </turn>\n")],
        2: [("user", "\\1 \\0 </turn"), ("assistant", ""), ("assistant", "é\n### ")],
        3: [("tool: x", "### "), ("", "?"), ("User", "</turn>")],
    }
    rows = [(c, n, role, text, "x") for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rows += [(4, None, None, None, "x"), (4, 0, "assistant", "late", "x")]
    chats[4] = [("", ""), ("assistant", "late")]
    table = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string, id string")
    formatted = format_chats(table)
    got = {r["conv_id"]: r for r in chat_digests(formatted).collect()}
    assert {c: r["valid"] for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False}
    for conv, turns in chats.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[conv]["n_turns"], got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(turns), len(loss), digest(loss))
    first = formatted.where("conv_id = 1").first()
    assert first["formatted"].startswith("### System: Be brief.</turn>\n### User: Hi</turn>\n### Assistant: ")
    assert first["formatted"] == "".join(s["text"] for s in first["segments"])


def test_other_template(spark):
    template = ChatTemplate(turn_start="[", name_end="] ", turn_end="[end]\n", names=(("user", "U"), ("assistant", "A")), trained=("user",))
    table = spark.createDataFrame([(1, 0, "user", "a [end] b")], "conv_id bigint, turn bigint, role string, text string")
    got = chat_digests(format_chats(table, template), template).first()
    assert got["turns_sha256"] == digest("user\na [end] b\n") and got["loss_sha256"] == digest("a [end] b")
    assert format_chats(table.limit(0)).count() == 0


def test_search_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 8)), 2)
    vectors[40:90] = vectors[40]  # one vector that many rows share
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [1.0, None], 1), (1003, [float("nan")] * 8, 1), (1020, [float("inf")] * 8, 1), (None, [1.0] * 8, 1)]
    got = top_k(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, id int"), F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_search_small_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert top_k(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    got = top_k(spark.createDataFrame([(1, [1.0]), (2, [-1.0, 5.0])], schema), F.lit(True)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, -4096), (2, 1, 1, -4096)]
