"""Find credentials in documents through a trigram index, with DataFrame functions only.

From each rule's regular expression follows which trigrams a text must hold to match it. An
inverted index posts the documents under those trigrams; intersecting the postings gives each
rule's candidates, and only they are searched with its expression. A rule that needs no trigram,
such as a long run of hexadecimal digits, searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import free_name, stored
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_either_case, ["password", "passwd", "secret", "token"])) + "|" + "_?".join(
    map(_either_case, ["api", "key"])
)
BASE_RULES = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# A key file from its BEGIN line to its END line. Where the next dashes are no END line, the key goes on
# for as long as base64 lines follow. The last may be short, so one more word is taken unless padding or an
# empty line came before it. Between lines may stand what quoting a key in code, mail or JSON adds.
_QUOTING = r"""(?:\\[nrt]|[\x09\x0b-\x0d\x20"'`\\,;:#>*|()])*+"""
_BETWEEN = rf"(?:{_QUOTING}\n)*+{_QUOTING}"
_BASE64 = "[A-Za-z0-9+/=]"
_KEY_FILE = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info):\x20?[!-~]++)*+(?:{_BETWEEN}{_BASE64}{{16,}}+)++"
    rf"(?:(?<!=){_QUOTING}\n?+{_QUOTING}{_BASE64}++)?+)?+"
)
# Formats of further credentials: key files, signed web tokens, access tokens with fixed prefixes.
MORE_RULES = (
    Rule("private_key", _KEY_FILE),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
SPAN = "array<struct<start:int,rank:int,end:int>>"

Query = list[list[frozenset[str]]]  # all of: any of: all these trigrams


def _strings(node: tuple) -> set[str] | None:
    """Every string that a part of an expression can match, lower-cased, if they are few."""
    name, value = str(node[0]), node[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(c).lower() for _, c in value}
    if name == "SUBPATTERN":
        return _sequence(value[3])
    if name == "BRANCH":
        parts = [_sequence(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[1] == 1 and (inner := _sequence(value[2])) is not None:
        return inner | {""} if value[0] == 0 else inner
    return None


def _sequence(nodes: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        ends = _strings(node)
        if ends is None or len(found) * len(ends) > 100:
            return None
        found = {a + b for a in found for b in ends}
    return found


def _mandatory(nodes: Sequence[tuple]) -> Query:
    clauses: Query = []
    run = {""}

    def close() -> None:
        any_of = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in any_of:
            clauses.append([a for a in sorted(any_of, key=sorted) if not any(b < a for b in any_of)])

    for node in nodes:
        ends = _strings(node)
        if ends is not None and len(run) * len(ends) <= 100:
            run = {a + b for a in run for b in ends}
            continue
        close()
        run = {""}
        if str(node[0]) == "SUBPATTERN":
            clauses += _mandatory(node[1][3])
        elif str(node[0]) == "MAX_REPEAT" and node[1][0] > 0:
            clauses += _mandatory(node[1][2])
    close()
    return clauses


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that every match of ``pattern`` holds; empty if there are none."""
    return _mandatory(list(re._parser.parse(pattern)))


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram, doc_id`` for each of ``trigrams`` that a document's lower-cased text holds."""
    # Lower-cased in a step of its own: inside the list it would be done once for each trigram.
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    # An inner explode would first filter by the size of the list, and so search every text twice.
    each = lower.select("doc_id", held.alias("held")).select(F.explode_outer("held").alias("trigram"), "doc_id")
    return each.where("trigram is not null")


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rules whose trigrams it all holds."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # one set of query trigrams at most

    def matches(query: Query) -> Column:
        every = lambda all_of: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(all_of)])
        return reduce(Column.__and__, [reduce(Column.__or__, map(every, any_of)) for any_of in query])

    kinds = [F.when(matches(trigram_query(r.pattern)), F.lit(r.kind)) for r in rules]
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where("size(kinds) > 0")


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``rule``, in code points, without those that are too short."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    found = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))

    def step(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + m["whole"]).alias("end"))
        spans = F.when(m["value"] >= rule.least, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((start + m["whole"]).alias("at"), spans.alias("spans"))

    none = F.array().cast(SPAN)
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.rlike(text, pattern), spans).otherwise(none)


def with_secrets(docs: DataFrame, into: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All columns of ``docs``, and ``into``: spans ``start, rank, end`` sorted by start and rule.

    ``rank`` is the rule's place in ``rules``; ``end`` is exclusive. Spans of different rules may
    overlap. A null or empty text has none. Rows that share a ``doc_id``, null included, share
    candidates, and each is then searched by itself, so each gets its own spans.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = [r for r in rules if queries[r.kind]]
    trigrams = sorted({t for q in queries.values() for any_of in q for all_of in any_of for t in all_of})
    joined, kinds = docs, free_name(docs, "_kinds")
    if indexed:
        # Written out first, so that Spark broadcasts the candidates only if they are really few.
        found = stored(candidates(trigram_postings(docs, trigrams), indexed), "secret-candidates")
        found = found.withColumnsRenamed({"doc_id": "_candidate", "kinds": kinds})
        joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_candidate"]), "left").drop(found["_candidate"])
    spans = []
    for rank, rule in enumerate(rules):
        text = F.coalesce(docs["text"], F.lit(""))
        if queries[rule.kind]:
            text = F.when(F.array_contains(kinds, rule.kind), text).otherwise("")
        spans.append(rule_spans(text, rule, rank))
    return joined.withColumn(into, F.array_sort(F.concat(*spans))).select(*[docs[c] for c in docs.columns], into)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def step(so_far: Column, s: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        added = F.when(s["start"] >= so_far["at"], F.concat(so_far["out"], gap, F.lit(mark))).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), added.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    redacted = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; other texts and columns are unchanged."""
    spans = free_name(docs, "_spans")
    return with_secrets(docs, spans).withColumn("text", redact(F.col("text"), F.col(spans))).drop(spans)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds credentials, with counts of the three commonest kinds."""
    found = with_secrets(read_table(spark, base, "documents").select("doc_id", "text"), "found")
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    label = lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))
    of_base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    # A function of its own for each rank: a second argument of a filter would be the place in the array.
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *[count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)],
        F.sha2(F.array_join(F.transform(of_base, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", label), ",").alias("spans"),
    )
