"""Personal data against the plain patterns. All names, numbers and keys here are made up."""

import hashlib
import re
import time

from factorframe.sources.tables import read_table
from llm.personal_data import (added_spans, base_spans, find_personal_data, luhn, mod97,
                               personal_data_in_documents, redact)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                     "card": 14 <= len(digits) <= 19 and luhn(digits or "1"),
                     "phone": 10 <= len(digits) <= 15}[kind]
            if right:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


ODD = ["", "a@b", "x@a.b@c.d", "@a.b@c.d", "a@b.c.", "é.a@b-c.d", "1.2.3.4.5.6.7.8", "1.2.3.256",
       "0001.002.3.4 and 999.1.1.1.1.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111-1",
       "+1 (555) 010-9999, +49 30 1234567 x", "+1", "++12345678901 ", "a..b@c..d", "%+-@x.y",
       "٣.٤.٥.٦", "12 34 5678 9012 3452 0000 0000 0", "m@x.y,n@x.y", "-" * 50 + "@a.b"]


def test_fixed_kinds_follow_their_patterns(spark, sf0001):
    texts = [r[0] or "" for r in read_table(spark, sf0001, "documents").select("text").collect()]
    for text in ODD + texts:
        assert [tuple(s) for s in base_spans(text)] == plain_spans(text), text[:80]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82 WEST 1234 5698 7654 32") and not mod97("GB83 WEST 1234 5698 7654 32")


def test_context_decides_for_further_kinds():
    kinds = lambda text: [s.kind for s in added_spans(text)]
    assert kinds("my account: GB82 WEST 1234 5698 7654 32") == ["iban"]
    assert kinds("SSN 123-45-6789") == ["ssn"] and kinds("part 123-45-6789") == []
    assert kinds('token = "3f76bb46f51625a07193ae74d1cc485f188b9b5d"') == ["password"]
    assert kinds("commit 3f76bb46f51625a07193ae74d1cc485f188b9b5d") == []


def test_account_numbers_end_before_the_next_word():
    for number in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201",
                   "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"):
        for after in ("", " BIC CAIXESBB", " EUR", " CODE 12", " GB82 WEST 1234 5698 7654 32"):
            text = f"IBAN {number}{after}"
            found = [text[s.start:s.end] for s in added_spans(text) if s.kind == "iban"]
            assert found == [number, *([after[1:]] if "WEST" in after else [])]


def test_redaction_covers_overlaps():
    text = "mail a@b.cd or +1 555 010 9999."
    assert redact(text, base_spans(text)) == "mail [EMAIL] or [PHONE]."


def test_long_runs_take_linear_time():
    began = time.process_time()
    for text in ("a" * 400_000, "1" * 400_000, "a" * 400_000 + "@", "+1" * 200_000, "a@" * 200_000):
        base_spans(text), added_spans(text)
    assert time.process_time() - began < 20


def test_rows_and_report(spark):
    rows = [(1, None, 7), (2, "", 7), (None, "a@b.cd", 7), (1, "a@b.cd", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, redacted int")
    assert [r.redacted for r in find_personal_data(df).collect()] == [None, "", "[EMAIL]", "[EMAIL]"]
    assert find_personal_data(df.limit(0)).count() == 0


def test_report_digests(spark, sf0001):
    texts = dict(read_table(spark, sf0001, "documents").select("doc_id", "text").collect())
    for row in personal_data_in_documents(spark, sf0001).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        digest = hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()
        assert row.base_sha256 == digest
        assert row.n_card == sum(k == "card" for k, _, _ in spans)
