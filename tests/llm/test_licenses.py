"""License notices in made-up documents."""

from filmpulse.llm.alignment import align
from filmpulse.llm.licenses import find_licenses, templates
from llm_text import prose


def test_finds_complete_changed_and_repeated_notices(spark, rng):
    mit = templates()["MIT"]
    changed = " ".join(w for i, w in enumerate(mit.split()) if i % 12 != 5)
    notice = "Released under the MIT License."
    rows = [
        (1, f"{prose(rng, 50)}\n{mit}\n{prose(rng, 50)}"),
        (2, f"/* {changed} */"),
        (3, f"{notice} {prose(rng, 5)} {notice}"),
        (4, "Released under the Fancy License. the the the license license"),
        (5, " ".join(mit.split()[:80])),
        (6, None),
        (7, ""),
        (None, notice),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["license"]) for r in found) == [(0, "MIT-notice"), (1, "MIT"), (2, "MIT"), (3, "MIT-notice"), (3, "MIT-notice")]
    whole = next(r for r in found if r["doc_id"] == 1)
    assert whole["coverage"] == 1 and whole["start_word"] == 50


def test_similar_licenses_are_told_apart(spark, rng):
    known = templates()
    rows = [(i, f"{prose(rng, 30)}\n{text}\n{prose(rng, 30)}") for i, text in enumerate(known.values())]
    rows.append((len(rows), "Licensed under CC BY-ND 4.0."))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["coverage"]) for r in found) == [(i, name, 1.0) for i, name in enumerate(known)]


def test_alignment_is_ordered_and_equal(rng):
    a = [b"%d" % rng.randint(0, 20) for _ in range(60)]
    b = [w for w in a if rng.random() > 0.2]
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(set(pairs))
    assert all(p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_odd_rows(odd_documents, no_documents):
    assert find_licenses(odd_documents).count() == 0
    assert find_licenses(no_documents).count() == 0
