"""Line de-duplication against a plain loop over the rows."""

import re
from collections import defaultdict

from dqsieve.llm.line_dedup import drop_repeated_lines

SPACE = "[\\x20\\x09-\\x0D]"


def key(line):
    line = re.sub(f"^{SPACE}+|{SPACE}+$", "", line)
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line)


def by_hand(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or min(holders[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def sort(rows):
    return sorted(rows, key=str)


# Made-up rows: repeats within and across documents, odd white space, null ids and texts, equal ids.
ROWS = [
    (3, "a shared line here\nonly three\nA SHARED line here  \nend"), (1, "\ta shared line here\r\nonly one"), (2, None),
    (4, ""), (5, "a shared line here"), (6, "short\nshort"), (7, "short"), (None, "a shared line here\nfree"),
    (None, None), (8, "ÀÉ wide letters\n\n"), (9, "àÉ wide letters"), (10, "ÀÉ wide LETTERS\nx"), (11, "tail line kept\n"),
    (11, "another version\ntail line kept"), (12, "tail line kept\n" * 300), (13, "only three"), (5, "a shared line here"),
]


def test_matches_a_plain_loop(spark):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in ROWS], "doc_id long, text string, key string, n_lines int")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sort((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == sort(by_hand(ROWS))


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
