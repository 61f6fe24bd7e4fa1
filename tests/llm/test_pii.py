"""Personal data found by form against the plain patterns, discovery by context, and masking."""

import random
import re

from ribbon.llm.pii import base_spans, find, masked, personal_data
from tests.llm.corpus import ODD

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
PATTERNS = [EMAIL, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in value.split("."))
    if kind == 2:
        doubled = [d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]


def test_forms_equal_the_plain_patterns():
    """Made-up strings of the characters that matter to the patterns."""
    rng = random.Random(2)
    parts = ["@", ".", "a", "b-c", "+", " ", "-", "(", ")", "1", "23", "255", "256", "007", "x@y.z", "4111 1111 1111 1111", "+1 202 555 0143", "é", "\n", "10.0.0.1", "٣"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert base_spans(text) == plain(text), text


def documents(spark):
    """Made-up members: most are named by an address, some by a number that only context gives away."""
    texts = [f"Notes of the day. Please reach member u{i}@example.com today about the order." for i in range(60)]
    texts += [f"Notes of the day. Please reach member QX-{i}7744 today about the order." for i in range(5)]
    texts += [f"The room has number B{i}0000 on its door." for i in range(40)]
    table = [(i, t, "k", -1) for i, t in enumerate([*ODD, *texts])]
    return spark.createDataFrame(table + table[-1:], "doc_id long, text string, kind string, n_chars int")


def test_context_discovers_identifiers(spark):
    table = documents(spark)
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    found = find(table).collect()
    assert len(found) == len(texts) + 1
    more = {texts[r.doc_id][s.start : s.end] for r in found for s in r.spans if s.kind == 4}
    assert more == {f"QX-{i}7744" for i in range(5)}


def test_counts_by_form(spark, tmp_path):
    """Made-up addresses and numbers, of each form a different number."""
    ip, card, phone = "10.0.0.1", "4111 1111 1111 1111", "+1 202 555 0143"
    texts = [None, "", "nothing", "x@y.zz", f"x@y.zz, {ip}, {ip}", f"{card}; {card}; {card}; {phone}", f"{phone}, {phone}, a@b.cc, {ip}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, str(tmp_path)).collect()}
    assert got == {i: tuple(sum(kind == k for kind, _, _ in plain(text or "")) for k in range(4)) for i, text in enumerate(texts)}
    assert got[4] == (1, 2, 0, 0) and got[5] == (0, 0, 3, 1)


def test_masking_keeps_everything_else(spark):
    table = documents(spark)
    clean = masked(table)
    assert clean.columns == table.columns
    before, after = ({(r.doc_id): r for r in t.collect()} for t in (table, clean))
    assert clean.count() == table.count()
    for i, row in after.items():
        expected = before[i].text and re.sub(r"QX-\d7744", "<id>", re.sub(EMAIL, "<email>", before[i].text))
        assert (row.text, row.kind, row.n_chars) == (expected, "k", len(expected or ""))


def test_empty_table(spark):
    assert masked(documents(spark).limit(0)).count() == 0
