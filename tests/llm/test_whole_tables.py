"""Jobs on whole tables, column by column against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from tests.conftest import data_root
from tidemark.llm import bpe, decontaminate, neardup, neighbours, pii, repeats, secrets

BLANK = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request) -> str:
    """A folder with clean tables, and one with nulls, repeated rows and repeated ids."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def clean() -> str:
    return os.path.join(data_root(), "sf0.001")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def documents(spark, base: str) -> list[tuple[int, str]]:
    rows = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def words(text: str) -> list[str]:
    return [w for w in BLANK.split(text) if w]


def assert_same_rows(result, columns: list[str], expected: list[tuple]) -> None:
    got = Counter(tuple(r) for r in result.select(*columns).collect())
    assert sum(got.values()) == len(expected)
    assert not (left := got - Counter(expected)), list(left)[:3]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10))
    return total % 10 == 0


def test_secrets(spark, base):
    names = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?i:({names}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    expected = []
    for doc_id, text in documents(spark, base):
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, good)) in enumerate(rules.items()) for m in re.finditer(pattern, text) if good(m)
        ]
        counts = Counter(rank for _, rank, _ in spans)
        expected.append((doc_id, counts[0], counts[1], counts[2], sha(",".join(s[2] for s in sorted(spans)))))
    assert len({row[1:4] for row in expected}) > 3
    assert_same_rows(secrets.secret_spans(spark, base), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_personal_data(spark, base):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
    }
    expected = []
    for doc_id, text in documents(spark, base):
        spans = [
            (rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, good)) in enumerate(rules.items()) for m in re.finditer(pattern, text) if good(m)
        ]
        counts = Counter(rank for rank, _ in spans)
        expected.append((doc_id, *(counts[k] for k in range(4)), sha(",".join(s for _, s in spans))))
    assert len({row[1:5] for row in expected}) > 3
    assert_same_rows(
        pii.personal_spans(spark, base), ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], expected
    )


def test_tokens(spark, base):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    expected = []
    for doc_id, text in documents(spark, base):
        ids = encoding.encode_ordinary(text)
        expected.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha(text)))
    assert_same_rows(bpe.token_digests(spark, base), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_benchmark_passages(spark, base):
    fold = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    windows: dict[tuple, set[str]] = defaultdict(set)
    for r in spark.read.parquet(f"{base}/benchmark.parquet").collect():
        w = fold(r.text or "")
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])] |= {str(r.item_id)} if r.item_id is not None else set()
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in documents(spark, base):
        w, hit, items = fold(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    items |= found
        expected.append((doc_id, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert any(row[-1] for row in expected)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert_same_rows(decontaminate.contaminated_documents(spark, base), columns, expected)


def test_repeated_passages(spark, clean):
    texts = {doc_id: words(text) for doc_id, text in documents(spark, clean)}
    first: dict[tuple, int] = {}
    for doc_id in sorted(texts):
        for i in range(len(texts[doc_id]) - 12):
            first.setdefault(tuple(texts[doc_id][i : i + 13]), doc_id)
    expected = []
    for doc_id, w in texts.items():
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc_id for k in range(13)}
        kept = " ".join(word for i, word in enumerate(w) if i not in gone)
        expected.append((doc_id, len(w), len(gone), sha(kept)))
    assert any(row[2] for row in expected)
    result = repeats.documents_without_repeats(spark, clean)
    assert_same_rows(result, ["doc_id", "n_words", "n_removed", "kept_sha256"], expected)


def test_near_duplicates(spark, clean):
    sets = {}
    for doc_id, text in documents(spark, clean):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b]) if a < b else 0
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    expected = [(d, len(s), group[d], group[d] == d) for d, s in sets.items()]
    assert any(not row[3] for row in expected)
    columns = ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(neardup.near_duplicate_documents(spark, clean), columns, expected)


def test_neighbours(spark, clean):
    rows = spark.read.parquet(f"{clean}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    result = neighbours.embedding_neighbours(spark, clean)
    found = defaultdict(list)
    for r in result.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append(r.vec_id)
    right = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[q]).sum(1)
        best = [int(ids[i]) for i in np.lexsort((ids, -scores)) if i != q][:20]
        right += len(set(best) & set(found[ids[q]]))
        assert len(found[ids[q]]) == len(best)
    assert right >= 0.9 * sum(map(len, found.values()))
