"""Shared lines against a loop over all lines."""

import random

from llm.plain import LOWER, ODD_TEXTS, documents

from agrilens.llm.line_dedup import BLANKS, LineRuns, drop_shared_lines


def plainly(texts, min_chars, min_documents):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    found = {}
    for i, text in enumerate(texts):
        for k in map(key, (text or "").split("\n")):
            if len(k) >= min_chars:
                found.setdefault(k, set()).add(i)
    keeper = {k: max(ids) for k, ids in found.items() if len(ids) >= min_documents}
    out = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_match_a_plain_loop(spark):
    rng = random.Random(4)
    lines = ["shared line number %d É" % i for i in range(12)] + ["", " ", "short", "  SHARED line number 3 É\t"]
    texts = ODD_TEXTS + ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(200)]
    got = drop_shared_lines(documents(spark, texts), min_chars=10, min_documents=5, batches=3)
    assert sorted(map(tuple, got.collect())) == plainly(texts, 10, 5)


def test_empty_table_and_null_id(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0
    rows = [(None, "the same long line")] + [(i, "the same long line") for i in range(3)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=5, min_documents=3)
    assert {(r.doc_id, r.text) for r in got.collect()} == {
        (None, "the same long line"), (0, ""), (1, ""), (2, "the same long line")
    }


def test_runs_merge_on_levels(spark):
    runs = LineRuns(min_chars=1, fanout=2)
    for first in range(0, 10, 2):
        runs.add(documents(spark, ["a", "a\nb"], first))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.repeated(6).select("keeper").collect()[0][0] == 9
    assert runs.repeated(5).count() == 2


def test_settled_keys_stay_out_of_later_runs(spark):
    runs = LineRuns(min_chars=1, fanout=3, settled_at=2)
    runs.add(documents(spark, ["a\nb", "a", "c"], 10))
    runs.add(documents(spark, ["a\nb\nd", "a"], 5))
    first, second = runs.levels[0]
    assert (first.count(), second.count()) == (3, 2)
    assert {r.keeper for r in runs.repeated(2).collect()} == {11, 10}
    # Counting up a stored run takes its buckets as they lie.
    plan = first.groupBy("hash_a", "hash_b").sum("n_documents")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_no_python_in_the_plan(spark):
    plan = drop_shared_lines(documents(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
