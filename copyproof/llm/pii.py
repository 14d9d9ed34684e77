"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the base spans, which always stay.  Wider patterns propose more
spans, e.g. ``name (at) host.org``.  Three labelers vote for or against a span or abstain:
patterns judge its form, gazetteers its domain, issuer or length, and context the words
before it.  Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is.  It takes base spans as true and spans after words such as
"order" as false, so that it has examples of both.  A logistic model trained on the outcome
then decides on the wider spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SPELT_OUT = ("(at)", "[at]", "(AT)", "[AT]")

_WIDE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[\w-]+"
                        r"(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[\w-]+)+"),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<![\w.-])[0-9]{4}(?:[.\x20-][0-9]{4}){3}(?![\w.-])"),
    "phone": re.compile(r"(?<![\w.+-])\(?0?[0-9]{2,4}\)?[.\x20-][0-9]{3,4}[.\x20-][0-9]{3,4}(?![\w.-])"),
}

#: Common top-level domains, first digits of card issuers, and telephone country codes.
DOMAINS = ("com org net edu gov int info biz io ai app dev co eu uk us ca au nz de fr es it nl be ch at pl pt se no "
           "dk fi ie gr cz hu ro ru ua tr in cn jp kr br mx ar za").split()
ISSUERS = "34 36 37 38 4 51 52 53 54 55 60 62 65 2".split()
COUNTRIES = ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 60 61 62 63 64 65 66 81 82 "
             "84 86 90 91 92 98 351 352 353 358 380 420 971 972").split()
#: Words before a span that speak for its kind, and words that speak against any.
CUES = {"email": "mail email e-mail contact write to reach", "ip": "ip host server address client login from",
        "card": "card visa mastercard amex credit debit payment", "phone": "phone tel call fax mobile cell whatsapp"}
AGAINST = set("isbn issn order invoice version item part figure table page doi sku".split())

#: Votes: 0 abstains, 1 for, 2 against.
LABELERS = 3


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As a search for local part, @ and domain would find them, but in linear time."""
    start, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        local = _LOCAL.match(text[start:at][::-1]) if domain else None
        start = domain.end() if local else at + 1
        if local:
            yield at - local.end(), start
        at = text.find("@", start)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the strict matches, by start and then kind."""
    out = [(s, e, 0) for s, e in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return [(s, e, KINDS[k]) for s, e, k in out]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            out.append((*m.span(), 2))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            out.append((*m.span(), 3))
    return [(s, e, KINDS[k]) for s, e, k in sorted(out, key=lambda x: (x[0], x[2]))]


def wider_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Further proposals that overlap neither a strict match nor each other."""
    out: list[tuple[int, int, str]] = []
    covered = bytearray(len(text))
    for s, e, _ in taken:
        covered[s:e] = b"\x01" * (e - s)
    found = {"email": any(x in text for x in _SPELT_OUT), "ip": text.count(":") >= 7}
    digit = bool(_DIGIT.search(text))
    for kind in (k for k in KINDS if found.get(k, digit)):
        for m in _WIDE[kind].finditer(text):
            if covered.find(1, *m.span()) < 0:
                covered[m.start():m.end()] = b"\x01" * (m.end() - m.start())
                out.append((*m.span(), kind))
    return out


def votes(text: str, start: int, end: int, kind: str, strict: bool) -> str:
    """The labelers' votes on one span, one digit each: form, gazetteer, context."""
    span, digits = text[start:end], _digits(text[start:end])
    if kind == "email":
        form, known = True, re.split(r"\W+", span.rstrip(")]"))[-1].lower() in DOMAINS
    elif kind == "ip":
        form, known = True, not span.startswith("0") and span != "255.255.255.255"
    elif kind == "card":
        form, known = _luhn(digits), digits.startswith(tuple(ISSUERS))
    else:
        form, known = "(" in span, digits.startswith(tuple(COUNTRIES)) if span[0] == "+" else 10 <= len(digits) <= 11
    before = set(re.findall(r"[a-z-]+", text[max(0, start - 40):start].lower()))
    context = 2 if before & AGAINST else 1 if before & set(CUES[kind].split()) else 0
    return f"{1 if strict or form else 2 if kind == 'card' else 0}{1 if known else 2}{context}"


def _signs(patterns: list[str]) -> np.ndarray:
    """Votes as 1 for, -1 against and 0."""
    return np.array([[(0, 1, -1)[int(c)] for c in p] for p in patterns], float).reshape(-1, LABELERS)


def reliabilities(patterns: list[str], counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks real personal data, by expectation-maximisation.

    ``known`` is 1 or 0 where that is taken as settled, NaN elsewhere.  Labelers start as right
    four times out of five, worth 50 spans, and always count as better than guessing.  Half of
    the open spans are expected to be real, whatever the votes say: without that, all votes
    could be explained by calling everything real.
    """
    signs, chance = _signs(patterns), np.where(np.isnan(known), 0.5, known)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for votes_of in signs.T:
            rates = []
            for part, prior in ((chance, 0.8), (1 - chance, 0.2)):
                weight = counts * part * (votes_of != 0)
                rates.append((weight @ (votes_of > 0) + 50 * prior) / (weight.sum() + 50))
            real, other = np.clip(rates[0], 0.7, 0.95), np.clip(rates[1], 0.05, 0.3)
            odds += np.where(votes_of > 0, np.log(real / other), np.where(votes_of < 0, np.log((1 - real) / (1 - other)), 0))
        chance = np.where(np.isnan(known), 1 / (1 + np.exp(-odds)), known)
    return chance


def span_classifier(counted: dict[tuple[str, str, bool], int], steps: int = 30) -> dict[tuple[str, str], float]:
    """Score of every counted (kind, votes) of a wider span: a logistic model per kind, trained on the estimated truth.

    ``counted`` has the spans by kind, votes, and whether they are base spans.
    """
    out = {}
    for kind in KINDS:
        keys = sorted((p, strict) for k, p, strict in counted if k == kind)
        patterns, base = [p for p, _ in keys], np.array([strict for _, strict in keys], bool)
        if base.all():
            continue
        counts = np.array([counted[kind, *key] for key in keys], float)
        refused = np.array([p[2] == "2" for p in patterns])
        truth = reliabilities(patterns, counts, np.where(base, 1.0, np.where(refused, 0.0, np.nan)))[~base]
        rows = np.column_stack([_signs(patterns) > 0, _signs(patterns) < 0, np.ones(len(patterns))])[~base].astype(float)
        weight, model = np.sqrt(counts[~base]), np.zeros(rows.shape[1])
        for _ in range(steps):  # Newton's method, with a small penalty on large coefficients.
            score = 1 / (1 + np.exp(-np.clip(rows @ model, -30, 30)))
            bend = (rows * (weight * score * (1 - score))[:, None]).T @ rows + 1e-3 * np.eye(len(model))
            model += np.linalg.solve(bend, rows.T @ (weight * (truth - score)) - 1e-3 * model)
        out |= {(kind, p): float(s) for p, s in zip([p for p, strict in keys if not strict], score)}
    return out


def personal_data(docs: DataFrame, threshold: float = 0.9, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: id, ``base`` and ``spans`` (arrays of kind, start, end).

    Positions are code points, the end exclusive.  ``spans`` holds the base spans and
    the wider ones that score at least ``threshold``.  A missing or empty text has none;
    repeated rows give repeated results; other columns are ignored.  What is collected
    between the two passes is a count per vote pattern: at most a few hundred rows.
    """
    own = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str, bool], int] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    base = base_spans(text)
                    for strict, spans in ((True, base), (False, wider_spans(text, base))):
                        for s, e, kind in spans:
                            key = kind, votes(text, s, e, kind, strict), strict
                            counted[key] = counted.get(key, 0) + 1
        rows = [{"kind": k, "votes": v, "strict": s, "n": n} for (k, v, s), n in counted.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("votes", pa.string()),
                                                          ("strict", pa.bool_()), ("n", pa.int64())]))

    counts = (own.select("_text").mapInArrow(vote, "kind string, votes string, strict boolean, n long")
              .groupBy("kind", "votes", "strict").agg(F.sum("n").alias("n")).collect())
    scores = span_classifier({(r["kind"], r["votes"], r["strict"]): r["n"] for r in counts})
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    kind_of = "array<struct<kind:string,start:int,end:int>>"
    schema = own.select(id_column, F.lit(None).cast(kind_of).alias("base"), F.lit(None).cast(kind_of).alias("spans")).schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, every = [], []
            for text in batch.column(1).to_pylist():
                base = base_spans(text) if text else []
                more = [x for x in (wider_spans(text, base) if text else ())
                        if scores.get((x[2], votes(text, *x, False)), 0) >= threshold]
                strict.append([{"kind": k, "start": s, "end": e} for s, e, k in base])
                every.append([{"kind": k, "start": s, "end": e}
                              for s, e, k in sorted(base + more, key=lambda x: (x[0], KINDS.index(x[2])))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, span), pa.array(every, span)],
                                             names=schema.names)

    return own.mapInArrow(find, schema)
