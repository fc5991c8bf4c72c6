"""Line de-duplication against a plain Python version."""

from collections import defaultdict

from filmpulse.llm.line_dedup import dedup_lines

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts):
    holders = defaultdict(set)
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(UPPER) for line in (t or "").split("\n")] for i, t in texts.items()}
    for i, own in keys.items():
        for key in own:
            if len(key) >= 10:
                holders[key].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i]) if len(holders[key]) < 2 or min(holders[key]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_plain_python(documents, texts):
    rows = dedup_lines(documents).select("doc.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert len(rows) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected(texts)
    assert sum(r["n_dropped"] for r in rows) > 3


def test_odd_rows(odd_documents, no_documents):
    rows = dedup_lines(odd_documents).select("doc.doc_id", "doc.key", "n_dropped", "kept_text").collect()
    assert len(rows) == odd_documents.count()
    repeated = [tuple(r) for r in rows if r["doc_id"] == 20]
    assert len(repeated) == 2 and repeated[0] == repeated[1]
    # A row without an id comes last, so its copy of a line is the one to go.
    assert [r["kept_text"] for r in rows if r["doc_id"] is None].count("") == 1
    assert {r["key"] for r in rows} == {"clash"}
    assert dedup_lines(no_documents).count() == 0
