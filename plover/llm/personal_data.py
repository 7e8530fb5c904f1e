"""Find personal data: patterns propose spans, checksums and context confirm them."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.common import read_source

#: Kinds found by pattern and checksum alone, in the order in which they are listed.
CERTAIN = ("email", "ip", "card", "phone")
#: Kinds that also need a high enough score.
LIKELY = ("iban", "secret")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an account number by country, spaces apart.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
_IBAN_RESTS = {length: re.compile(r"(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (length - 4))
               for length in set(_IBAN_LENGTHS.values())}
#: For countries without a known length: all that may belong to the number.
_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9])(?=[a-f0-9]*[0-9])(?=[a-f0-9]*[a-f])[a-f0-9]{32,64}(?![A-Za-z0-9])")
_CONTEXT = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|master|karte|carte|tarjeta|credit", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobil", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "secret": re.compile(r"token|key|secret|password|auth", re.I),
}
#: Score before context words, which add 0.3.
_FIRST_SCORE = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "secret": 0.4}

_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("score", pa.float64())]))


def luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """The check digits of international account numbers."""
    moved = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str):
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = free + len(text[free : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            free = domain.end()
            yield "email", start, free


def _ibans(text: str):
    at = 0
    while start := _IBAN_START.search(text, at):
        at = start.end()
        rest = _IBAN_RESTS.get(_IBAN_LENGTHS.get(start[0][:2]), _IBAN_REST).match(text, at)
        if rest and mod_97(start[0] + rest[0]):
            at = rest.end()
            yield "iban", start.start(), at


def _proposed(text: str):
    if "@" in text:
        yield from _emails(text)
    if not re.search("[0-9]", text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 11 and 12 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from _ibans(text)
    for m in _SECRET.finditer(text):
        yield "secret", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All personal data of a text as kind, start, end (exclusive) and score, in order."""
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = _FIRST_SCORE[kind] + (0.3 if _CONTEXT[kind].search(near) else 0)
        if kind in CERTAIN or score >= MIN_SCORE:
            found.append((kind, start, end, round(score, 2)))
    order = CERTAIN + LIKELY
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


@F.arrow_udf(_SPANS)
def spans_of(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py() or "")] for t in texts],
                    _ARROW_SPANS)


def _blanked(text: str) -> str:
    parts, at = [], 0
    for kind, start, end, _ in find_spans(text):
        if end > at:
            if start >= at:
                parts += [text[at:start], f"[{kind.upper()}]"]
            at = end
    return "".join(parts) + text[at:]


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Texts with each span replaced by its kind in brackets; null stays null."""
    return pa.array([None if (text := t.as_py()) is None else _blanked(text) for t in texts],
                    pa.string())


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Redact ``text`` and bring ``n_chars``, where there is one, up to date."""
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (of the certain kinds' spans) and ``spans`` (of all kinds, as ``kind:start:end``).
    Null and empty texts have none; an empty table gives an empty result.
    """
    found = read_source(spark, folder, "documents").select("doc_id", spans_of("text").alias("spans"))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    certain = F.filter(spans, lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(spans).alias("spans"))
