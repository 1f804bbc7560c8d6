"""Personal data in texts: patterns propose spans, checks and context confirm them.

Four kinds follow fixed rules and are always reported: ``email``, ``ip``, ``card``
and ``phone``. Further kinds need enough evidence: each proposal starts with a score,
gains from a passed checksum and from words nearby that speak of such data, loses
from words that speak against it, and counts from THRESHOLD on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorframe.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
THRESHOLD = 0.6
#: Characters on either side of a proposal in which context words count.
CONTEXT_CHARS = 60

# The local part of an address is found backwards from its "@", so that a long run of
# letters without one is never scanned again from each of its characters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has right check digits."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for found in _DOMAIN.finditer(text):
        # Reversed slices of growing length keep the work near the address's own length.
        at, width = found.start(), 64
        while True:
            begin = max(done, at - width)
            length = _LOCAL.match(text[begin:at][::-1]).end()
            if length < at - begin or begin == done:
                break
            width *= 4
        if length:
            done = found.end()
            yield Span("email", at - length, done)


def base_spans(text: str) -> list[Span]:
    """Spans of the four fixed kinds, by start and then by kind in their fixed order."""
    spans = list(_emails(text)) if "@" in text else []
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(Span("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = _NO_DIGIT.sub("", found[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span("card", *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", found[0])) <= 15:
                spans.append(Span("phone", *found.span()))
    return sorted(spans, key=lambda s: (s.start, BASE_KINDS.index(s.kind)))


_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {country: int(length) for length, countries in (line.split(":") for line in """15:NO
    16:BE
    18:DK FI FK FO GL NL SD
    19:MK SI
    20:AT BA EE KZ LT LU MN XK
    21:CH HR LI LV
    22:BG BH CR DE GB GE IE ME RS VA
    23:AE GI IL IQ OM SO TL
    24:AD CZ ES MD PK RO SA SE SK TN VG
    25:LY PT ST
    26:IS TR
    27:BI DJ FR GR IT MC MR SM
    28:AL AZ BY CY DO GT HN HU LB NI PL SV
    29:BR EG PS QA UA
    30:JO KW MU YE
    31:MT SC
    32:LC
    33:RU""".split("\n")) for country in countries.split()}


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank account numbers with right check digits, without the words after them."""
    at = 0
    while found := _ACCOUNT.search(text, at):
        start, end = found.span()
        places = [i for i in range(start, end) if text[i] != " "]
        end = places[min(ACCOUNT_LENGTHS.get(found[0][:2], len(places)), len(places)) - 1] + 1
        if mod97(text[start:end]) and not text[end:end + 1].isalnum():
            yield start, end
            at = end
        else:
            at = start + 4


class Detector(NamedTuple):
    """A further kind of personal data and the evidence it needs."""

    kind: str
    pattern: re.Pattern
    score: float
    check: Callable[[str], bool] | None
    context: re.Pattern


DETECTORS = (
    Detector("iban", _ACCOUNT, 0.3, mod97,
             re.compile(r"\b(iban|bank|account|konto|cuenta|compte|bic|swift)\b", re.I)),
    Detector("ssn", re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
             0.4, None, re.compile(r"\b(ssn|social security|taxpayer|tax id)\b", re.I)),
    Detector("local_phone", re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
             0.4, None, re.compile(r"\b(phone|tel|telephone|mobile|cell|fax|call|telefon|t[ée]l[ée]fono?)\b", re.I)),
    Detector("access_key", re.compile(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"),
             0.7, None, re.compile(r"\b(aws|key|secret|credentials?)\b", re.I)),
    Detector("password", re.compile(r"(?<=[=:\"' ])[A-Za-z0-9+/_-]{16,128}(?![A-Za-z0-9+/_-])"),
             0.1, lambda value: len(set(value)) > 7 and any(map(str.isdigit, value))
             and any(map(str.isalpha, value)),
             re.compile(r"\b(password|passwd|pwd|token|secret|api[_-]?key)\b[\"']?\s*[:=]\s*[\"']?$", re.I)),
)
_AGAINST = re.compile(r"\b(example|sample|dummy|isbn|version|order no|invoice no)\b", re.I)


def added_spans(text: str) -> list[Span]:
    """Spans of the further kinds whose evidence suffices."""
    spans = []
    for kind, pattern, score, check, context in DETECTORS:
        for start, end in _accounts(text) if kind == "iban" else map(re.Match.span, pattern.finditer(text)):
            if check and not check(text[start:end]):
                continue
            before = text[max(0, start - CONTEXT_CHARS):start]
            after = text[end:end + CONTEXT_CHARS]
            evidence = score + (0.3 if check else 0)
            evidence += 0.3 * bool(context.search(before) or context.search(after))
            evidence -= 0.2 * bool(_AGAINST.search(before))
            if evidence >= THRESHOLD:
                spans.append(Span(kind, start, end))
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; of overlapping ones, the first names all."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``base_spans``, ``all_spans`` and ``redacted`` to a table with a ``text`` column.

    Spans are (kind, start, end) in code points, end exclusive, by start. A null text
    has no spans and stays null; columns of these three names are replaced. Rows are
    independent: none is dropped, moved or repeated.
    """
    kept = documents.drop("base_spans", "all_spans", "redacted")
    at = kept.columns.index("text")
    added = StructType.fromDDL(
        "base_spans array<struct<kind:string,start:bigint,end:bigint>>, "
        "all_spans array<struct<kind:string,start:bigint,end:bigint>>, redacted string")
    schema = StructType(kept.schema.fields + added.fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans, redacted = [], [], []
            for text in batch.column(at).to_pylist():
                fixed = base_spans(text or "")
                found = fixed + added_spans(text or "")
                found.sort(key=lambda s: s.start)
                base.append([s._asdict() for s in fixed])
                spans.append([s._asdict() for s in found])
                redacted.append(redact(text, found) if found else text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base, _SPANS), pa.array(spans, _SPANS),
                 pa.array(redacted, pa.string())], schema.names)

    return kept.mapInArrow(scan, schema)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many spans of each fixed kind it has, a digest of them, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = {name: F.array_join(F.transform(name, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
        for name in ("base_spans", "all_spans")}
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{kind}')) as long)")
          .alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed["base_spans"], 256).alias("base_sha256"),
        listed["all_spans"].alias("spans"))
