"""Filter metrics against applying every order to every document."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from starmart.llm import queries


def failed(text, first, doc_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        letter
        for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text), "E": doc_id > first,
        }.items()
        if fails
    }


def plain_audit(docs, labels):
    firsts, parts, want = {}, defaultdict(list), {}
    for doc_id, text, *_ in docs:
        firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    for doc_id, text, source, *_ in docs:
        parts[source or ""].append((failed(text or "", firsts[text or ""], doc_id), *labels.get(doc_id, (0, 0))))
    for part, rows in parts.items():
        shapley, steps = Counter(), {}
        for order in permutations("ABCDE"):
            before = set()
            for step, letter in enumerate(order, 1):
                gone = [r for r in rows if letter in r[0] and not r[0] & before]
                shapley[letter] += len(gone)
                steps["".join(order), step] = (
                    sum(not r[0] & {*before, letter} for r in rows), len(gone), sum(letter in r[0] and bool(r[0] & before) for r in rows),
                    sum(r[0] == {letter} for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                )
                before.add(letter)
        want |= {(part, order, step): (*v, shapley[order[step - 1]]) for (order, step), v in steps.items()}
    return want


def test_every_order_equals_applying_it(spark, scratch):
    r = random.Random(2)
    texts = [None, "", " \n", "é x #", "A" * 100_000, " ".join(f"w{i}" for i in range(30_000))]
    for _ in range(60):
        words = [r.choice(["Word", "word", "#1", "é"]) + str(r.randint(0, r.choice([40, 4000]))) for _ in range(r.choice([150, 250]))]
        texts.append(" ".join(words))
    docs = [(i, t, r.choice(["web", "", None]), "x", 5) for i, t in enumerate(texts + texts[::2])]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(docs), 2)}
    schema = "doc_id long, text string, source string, mask string, n int"
    spark.createDataFrame([*docs, docs[1]], schema).write.parquet(f"{scratch}/documents.parquet")
    marked = [(i, *v) for i, v in labels.items()]
    spark.createDataFrame(marked, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = queries.audit_filters(spark, scratch).collect()
    assert len(got) == 2 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit([*docs, docs[1]], labels)


def test_no_documents_give_no_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert queries.audit_filters(spark, scratch).count() == 0
