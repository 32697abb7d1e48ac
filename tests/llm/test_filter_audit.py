"""Filter audits against filters applied one after the other, in every order."""

import re
from itertools import permutations

from broadsheet.llm import filter_audit

SIGNS = "#$%&*|"


def failed_rules(rows):
    """The letters of the rules that each (id, text, ...) row fails."""
    out = []
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        rules = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 any(s in text for s in SIGNS), key is not None and any(k is not None and k < key and (t or "") == text for k, t, *_ in rows))
        out.append("".join(x for x, failed in zip("ABCDE", rules) if failed))
    return out


def plain_audit(rows, names):
    """Counts of (part, failed letters, good, toxic) rows."""
    out, total = {}, {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = sum(name in r[1] for r in mine)
                earlier = failing - len(removed)
                out[part, "".join(order), step] = (len(left), len(removed), earlier, sum(r[1] == name for r in mine),
                                                   sum(r[2] for r in removed), sum(r[3] for r in removed))
                total[part, name] = total.get((part, name), 0) + len(removed)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


LONG = " ".join(f"w{i}" for i in range(250))
ROWS = [(1, None, "a"), (2, "", "a"), (3, LONG, "a"), (4, LONG, None), (5, LONG + " #", ""), (6, "same " * 300, "b"), (7, "AB " * 300, "b"),
        (7, "AB " * 300, "b"), (None, LONG, "b"), (None, "x", None), (8, "a b\tc\x0bd", "a"), (9, "Ä" * 100_000, "b"), (10, LONG.upper(), "a")]


def test_rules_match_a_plain_check(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, source string, fails int")
    got = sorted((r.key is not None, r.key or 0, r.part, "".join(r.fails)) for r in filter_audit.check_texts(docs).collect())
    assert got == sorted((k is not None, k or 0, s or "", f) for (k, _, s), f in zip(ROWS, failed_rules(ROWS)))


def test_audit_equals_filters_in_every_order(spark, tmp_path):
    labels = [(3, 1, 0), (6, 0, 1), (7, 1, 1), (7, 1, 1), (8, None, None), (77, 1, 1), (None, 1, 1)]
    spark.createDataFrame(ROWS, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    good, toxic = ({k for k, *v in labels if k and v[i] == 1} for i in (0, 1))
    want = plain_audit([(s or "", f, k in good, k in toxic) for (k, _, s), f in zip(ROWS, failed_rules(ROWS))], "ABCDE")
    rows = filter_audit.document_filter_audit(spark, str(tmp_path)).collect()
    assert len(rows) == len(want) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want


def test_audit_of_other_filters(spark):
    rows = spark.createDataFrame([(i, "p", i % 2 == 0, i % 5 == 0) for i in range(30)], "id long, part string, good boolean, toxic boolean")
    failing = {"x": rows.filter("id < 10").select("id"), "y": rows.filter("id between 5 and 12").select("id"), "z": rows.filter("id < 0").select("id")}
    letters = ["x" * (i < 10) + "y" * (5 <= i <= 12) for i in range(30)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(rows, failing).collect()}
    assert got == plain_audit([("p", f, i % 2 == 0, i % 5 == 0) for i, f in enumerate(letters)], "xyz")
    assert filter_audit.audit(rows.limit(0), failing).collect() == []
