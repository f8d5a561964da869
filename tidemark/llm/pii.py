"""Find personal data by labelers that vote, weighted by what the whole corpus says of them.

Strict patterns give the base spans, which always stay. Looser patterns propose more: addresses
with a spelt-out at sign, national phone numbers, card numbers with a wrong digit. On every span
several labelers vote for, against or not at all: the checksum or format, a gazetteer (top-level
domains, card issuers, dialling codes, reserved networks), the words before it, the characters
around it and its neighbours. Nobody says which labelers are right. Expectation-maximisation over
the counts of all vote patterns estimates, for each kind of data, how reliable each is. A classifier
trained on those estimates also sees the shape of the span, and decides which proposed spans join
the base ones.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.stored import stored
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# A proposed span is added from this probability on.
ACCEPT_FROM = 0.9

_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = r" ?[(\[]at[)\]] ?", r"(?: ?[(\[]dot[)\]] ?|\.)"
_PROPOSED = {
    "email": re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+"),
    "phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "card": re.compile(r"(?<![0-9+.-])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9.-])"),
}
# Words shortly before a span that speak for its kind, in English, German, French and Spanish.
_CUES = {
    "email": re.compile(r"\b(e-?mail|mail|contact|kontakt|courriel|correo|write to)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|address|adresse|dirección)\b", re.I),
    "card": re.compile(r"\b(card|visa|credit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
}
# Words shortly before a span that speak for a harmless number.
_HARMLESS = re.compile(r"\b(isbn|issn|order|invoice|version|serial|article|figure|table|page|rechnung|commande)\b", re.I)
_NEAR, _NEIGHBOUR = 40, 300

# Generic top-level domains in common use; two letters are a country's. Then names reserved for examples.
_DOMAINS = frozenset(
    "com org net edu gov mil int info biz name pro io ai app dev xyz online site shop store tech cloud blog club email live "
    "news agency digital email global group media network solutions systems team today world cat coop jobs mobi museum tel travel asia eu".split()
)
_NO_DOMAINS = frozenset("example test invalid localhost local internal lan png jpg gif svg css js py txt pdf html".split())
# Card issuers: first digits from, to, and the lengths of their numbers.
_ISSUERS = (
    ("34", "34", (15,)), ("37", "37", (15,)), ("300", "305", (14,)), ("36", "36", (14,)), ("38", "39", (14, 16)),
    ("3528", "3589", (16,)), ("4", "4", (13, 16, 19)), ("51", "55", (16,)), ("2221", "2720", (16,)),
    ("6011", "6011", (16, 19)), ("62", "62", (16, 17, 18, 19)), ("644", "649", (16, 19)), ("65", "65", (16, 19)),
    ("50", "50", tuple(range(13, 20))), ("56", "58", tuple(range(13, 20))), ("67", "67", tuple(range(13, 20))),
)
# Country calling codes of one and two digits; those of three begin with 21-26, 29, 35, 37, 38, 42, 50, 59, 67-69, 80, 85, 87, 88, 96-99.
_CALLING = re.compile(
    r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])[0-9]"
)


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d * 2 - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a name, an at sign and a host: looked for from each at sign, so in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        host = _MAIL_HOST.match(text, at)
        start = at
        while start > done and text[start - 1] in _MAIL_NAME:
            start -= 1
        if host and start < at:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of every strict match, by kind, then start; ends are exclusive."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Matches of the looser patterns that touch no base span."""
    loose = [(KINDS.index(k), *m.span()) for k, p in _PROPOSED.items() for m in p.finditer(text)]
    starts, ends = [], []  # the base spans, overlapping ones joined
    for _, start, end in sorted(base, key=lambda s: s[1:]) if loose else ():
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def free(start: int, end: int) -> bool:
        after = bisect_right(ends, start)
        return after == len(ends) or starts[after] >= end

    return [s for s in loose if free(*s[1:])]


def known_format(kind: str, value: str) -> int:
    """What the gazetteers say of a value: 1 if they know its kind of address or number, 0 if it is none, else 2."""
    digits = _digits(value)
    if kind == "email":
        domain = re.search(r"([A-Za-z0-9-]+)[)\]]?$", value)
        last = domain[1].lower() if domain else ""
        return 0 if last in _NO_DOMAINS else 1 if last in _DOMAINS or re.fullmatch("[a-z]{2}", last) else 2
    if kind == "ip":
        address = ipaddress.IPv4Address(".".join(str(int(part)) for part in value.split(".")))
        return int(address.is_global and not address.is_multicast)
    if kind == "card":
        return int(any(low <= digits[: len(low)] <= high and len(digits) in sizes for low, high, sizes in _ISSUERS))
    if value.startswith("+") and not digits.startswith("1"):
        return int(_CALLING.match(digits) is not None)
    # North American numbers: area and exchange begin with 2-9 and are no service codes; 555-01xx is kept for fiction.
    area, exchange, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    good = all(part[:1] >= "2" and part[1:] != "11" for part in (area, exchange))
    return int(good and not (exchange == "555" and line[:2] == "01"))


def votes(text: str, span: tuple[int, int, int], starts: dict[int, list[int]]) -> tuple[int, ...]:
    """What each labeler says of a span: 1 for personal data, 0 against it, 2 nothing."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - _NEAR) : start]
    digits = _digits(value)
    checked = [
        lambda: re.search(r"[A-Za-z]{2}[)\]]?$", value) is not None, lambda: digits[0] != "0",
        lambda: _luhn(digits), lambda: len(set(digits)) > 3,
    ][kind]()
    cue = 1 if _CUES[KINDS[kind]].search(before) else 0 if _HARMLESS.search(before) else 2
    joined = (start and text[start - 1] in "#$€£/=_") or text[end : end + 1] in ("%", "/", "_", "=")
    near = any(bisect_left(s, start - _NEIGHBOUR) < bisect_left(s, start + _NEIGHBOUR) for k, s in starts.items() if k != kind)
    return int(checked), known_format(KINDS[kind], value), cue, 0 if joined else 1, 1 if near else 2


VOTERS = 5


def shape(value: str) -> tuple[int, ...]:
    """Features of a span itself, each 0, 1 or 2: how varied, how long and how divided it is."""
    marks = sum(not c.isalnum() for c in value)
    return min(len(set(value)) // 5, 2), min(len(value) // 12, 2), min(marks // 2, 2)


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("votes", pa.string())])


def _candidates(texts: pa.Array) -> pa.Array:
    out = []
    for scalar in texts:
        text = scalar.as_py() or ""
        base = base_spans(text)
        more = proposed_spans(text, base)
        starts: dict[int, list[int]] = {}
        for kind, start, _ in base:
            starts.setdefault(kind, []).append(start)
        out.append([
            {"kind": s[0], "start": s[1], "end": s[2], "base": is_base, "votes": "".join(map(str, votes(text, s, starts) + shape(text[s[1] : s[2]])))}
            for spans, is_base in ((base, True), (more, False)) for s in spans
        ])
    return pa.array(out, pa.list_(_SPAN))


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks personal data, by expectation-maximisation.

    ``patterns`` has a row for each distinct pattern and a column for each labeler. A labeler's
    reliability is how often it says 0, 1 or nothing of true and of false spans.
    """
    said = np.stack([patterns == v for v in range(3)], 2).astype(float)
    belief = np.clip((said[:, :, 1].sum(1) + 1) / (said[:, :, 1].sum(1) + said[:, :, 0].sum(1) + 2), 0.05, 0.95)
    for _ in range(rounds):
        likelihood = []
        for share in (belief, 1 - belief):
            weight = share * counts
            rates = (np.einsum("p,plv->lv", weight, said) + 1) / (weight.sum() + 3)
            likelihood.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", said, np.log(rates)))
        belief = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -30, 30)))
    return belief


def train_classifier(features: np.ndarray, belief: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Probabilities of a logistic classifier fitted to the beliefs, each weighted by its count."""
    x = np.column_stack([features, np.ones(len(features))])
    weight, w = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += 2 * (x.T @ (weight * (belief - p)) - 1e-3 * w)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def find_personal_data(docs: DataFrame, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """``doc_id`` of every row and its ``spans``: ``kind, start, end, base, votes``, by kind and start.

    ``votes`` has a digit for each labeler, then the span's shape.

    Positions are code points, ends exclusive; ``kind`` counts in :data:`KINDS`. A null or empty
    text has no spans; repeated rows stay repeated; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    kind = "array<struct<kind:int,start:int,end:int,base:boolean,votes:string>>"
    found = stored(docs.select("doc_id", F.arrow_udf(_candidates, kind)("text").alias("spans")), "personal-data")
    each = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count()
    patterns = each.collect()  # at most one row for each kind, vote pattern and shape: 4 * 3^8
    accepted = []
    if patterns:
        said = np.array([[int(v) for v in p.votes] for p in patterns])
        counts = np.array([p["count"] for p in patterns], float)
        kinds, belief = np.array([p.kind for p in patterns]), np.zeros(len(patterns))
        for k in np.unique(kinds):
            belief[kinds == k] = reliabilities(said[kinds == k, :VOTERS], counts[kinds == k])
        features = np.column_stack([said == 1, said == 0, kinds[:, None] == np.arange(len(KINDS))])
        sure = train_classifier(features.astype(float), belief, counts)
        accepted = [f"{p.kind}{p.votes}" for p, s in zip(patterns, sure) if s >= accept_from]
    key = lambda s: F.concat(s["kind"].cast("string"), s["votes"])
    kept = F.filter("spans", lambda s: s["base"] | key(s).isin(accepted))
    return found.select("doc_id", F.array_sort(kept).alias("spans"))


def personal_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data, with counts of the strict matches by kind."""
    found = find_personal_data(read_table(spark, base, "documents"))
    of_base = F.filter("spans", lambda s: s["base"])
    names = F.array(*map(F.lit, KINDS))
    label = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    # A function of its own for each kind: a second argument of a filter would be the place in the array.
    count = lambda kind: F.size(F.filter(of_base, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)],
        F.sha2(F.array_join(F.transform(of_base, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"),
    )
