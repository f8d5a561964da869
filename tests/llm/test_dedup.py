"""Repeat removal and near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.texts import EMPTY, frame, odd_rows, words
from tidemark.llm import neardup, repeats
from tidemark.llm.stored import stored
from tidemark.llm.words import mix, windows


def corpus() -> list[tuple]:
    """Texts that share passages just under, at and over 13 words, near copies and exact copies."""
    shared, base = words(40, 7), words(200, 8)
    rows = [(100 + n, " ".join(words(30, n) + shared[:n] + words(30, 50 + n))) for n in (12, 13, 14, 40)]
    for n, step in enumerate((200, 90, 60, 45, 20)):
        rows.append((200 + n, " ".join("new" + w if i % step == step - 1 else w for i, w in enumerate(base))))
    rows += [(300, " ".join(["again"] * 60)), (301, " ".join(["again"] * 20)), (90, " ".join(base)), (310, " ".join(base).upper())]
    return rows + odd_rows()


def without_repeats(rows: list[tuple]) -> Counter:
    least: dict[tuple, int] = {}
    split = [(r[0], (r[1] or "").split()) for r in rows]
    for doc, w in split:
        for i in range(len(w) - 12) if doc is not None else ():
            least[tuple(w[i : i + 13])] = min(doc, least.get(tuple(w[i : i + 13]), doc))
    out = Counter()
    for doc, w in split:
        gone = {i + j for i in range(len(w) - 12) if doc is not None and least[tuple(w[i : i + 13])] < doc for j in range(13)}
        out[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    return out


def test_repeats_match_brute_force(spark, monkeypatch):
    rows = corpus()
    for text_of_a_bucket in (repeats.BUCKET_TEXT, 500):  # the latter makes hundreds of buckets, many without windows
        monkeypatch.setattr(repeats, "BUCKET_TEXT", text_of_a_bucket)
        got = Counter(tuple(r) for r in repeats.remove_repeats(frame(spark, rows)).collect())
        assert got == without_repeats(rows)
    assert repeats.remove_repeats(frame(spark, EMPTY)).count() == 0


def test_equal_windows_are_filed_alike():
    numbers = mix(np.random.default_rng(3).integers(0, 20, 3000).astype(np.uint64) + np.uint64(9))
    text = np.concatenate([numbers, numbers[500:900], np.repeat(numbers[:1], 50), numbers[100:2000]])
    symbol_of: dict[int, int] = {}
    for window, symbol in zip(windows(text, 13).tolist(), repeats.filing_symbols(text).tolist()):
        assert symbol_of.setdefault(window, symbol) == symbol


def test_a_short_text_is_filed_as_part_of_a_longer_one():
    numbers = mix(np.random.default_rng(4).integers(0, 500, 2000).astype(np.uint64))
    alone = [repeats.filing_symbols(numbers[i : i + 13])[0] for i in range(len(numbers) - 12)]
    assert alone == repeats.filing_symbols(numbers).tolist()


def test_windows_are_told_apart_by_all_bits_of_their_hash(monkeypatch):
    # Hashes that differ in their lower half only, as some do among very many windows.
    monkeypatch.setattr(repeats, "windows", lambda *a, **b: windows(*a, **b) & np.uint64(0xFFFFFFFF))
    first = mix(np.arange(1, 41, dtype=np.uint64))
    second = first.copy()
    second[::12] = mix(np.arange(101, 105, dtype=np.uint64))  # no 13 words in a row are the same
    filed = [repeats._filed([(doc, 0, text)], 1) for doc, text in ((1, first), (2, second), (3, first[5:30]))]
    assert set(repeats._compare(pa.Table.from_batches(filed))["doc_id"].to_pylist()) == {3}


def test_windows_of_a_common_symbol_spread_over_buckets(spark):
    texts = [" ".join(words(400, seed, 4)) for seed in range(30)]
    told = frame(spark, list(enumerate(texts))).selectExpr("doc_id", "0 AS tag", "text")
    common = repeats._common_symbols(told, sum(map(len, texts)), 50)
    assert 0 < len(common) <= 50
    numbers = repeats._numbers().of(texts[0].encode().split())
    symbols, uses = np.unique(repeats.filing_symbols(numbers), return_counts=True)
    hot = symbols[np.argmax(uses * np.isin(symbols, common))]
    used = lambda *common: [
        row["bucket"] for row in repeats._filed([(1, 0, numbers)], 50, *common).to_pylist()
        if int(hot.astype(np.uint32).view(np.int32)) in row["symbol"]
    ]
    assert len(used()) == 1 and len(used(common)) > 5


def groups(rows: list[tuple], percent: int) -> dict[int, int]:
    sets: dict[int, list[set]] = {}
    for doc, text, *_ in rows:
        w = (text or "").encode().lower().split()
        if doc is not None:
            sets.setdefault(doc, []).append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = {d: d for d in sets}
    for _ in sets:  # as many rounds as the longest chain could need
        for a in sets:
            for b in sets:
                near = any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])
                if near:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 300)  # so that small groups are compared in blocks
    rows = [r for r in corpus() if r[0] != 6]
    for percent in (80, 85):
        got = neardup.near_duplicates(frame(spark, rows), percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == groups(rows, percent)
        assert all(r.component_id is None for r in got if r.doc_id is None)
    assert neardup.near_duplicates(frame(spark, EMPTY)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    kept = neardup.keep_one_of_each(frame(spark, rows), 85)
    ids = [r.doc_id for r in kept.collect()]
    root = groups([r for r in rows if r[0] != 6], 85)
    assert Counter(i for i in ids if i is not None) == Counter({6, *root.values()})
    assert ids.count(None) == 1 and kept.columns == frame(spark, EMPTY).columns


def test_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(11)
    sets = []
    for size in (1, 3, 6, 20, 60):
        base = rng.integers(0, 5000, size).astype(np.uint64)
        for _ in range(25):  # from equal sets to ones that share a half
            other = np.where(rng.random(size) < rng.choice([0, 0.05, 0.1, 0.3]), rng.integers(0, 5000, size).astype(np.uint64), base)
            sets.append(np.unique(other))
    for percent in (80, 85, 100):
        root, found = list(range(len(sets))), list(range(len(sets)))

        def join(groups: list[int], x: int, y: int) -> None:
            low, high = sorted((groups[x], groups[y]))
            groups[:] = [low if g == high else g for g in groups]

        similar = set()
        for x in range(len(sets)):
            for y in range(x):
                shared = len(np.intersect1d(sets[x], sets[y]))
                if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                    similar.add(frozenset((x, y)))
                    join(root, x, y)
        links = neardup.link_sets(np.arange(len(sets)), sets, percent)
        assert {frozenset(link) for link in links} <= similar
        for link in links:
            join(found, *link)
        assert found == root


def test_texts_of_one_template_take_few_comparisons(monkeypatch):
    compared = []
    intersect = np.intersect1d
    monkeypatch.setattr(neardup.np, "intersect1d", lambda *a, **b: compared.append(1) or intersect(*a, **b))
    in_common = neardup._in_common
    monkeypatch.setattr(neardup, "_in_common", lambda x, others, *a: compared.extend(others) or in_common(x, others, *a))
    sets = [neardup.shingles(f"thank you for your order {n} it will leave our house today") for n in range(2000)]
    assert neardup.link_sets(np.arange(2000), sets, 80) == [] and not compared
    near = [np.unique(np.append(np.arange(100, dtype=np.uint64), np.uint64(1000 + n))) for n in range(2000)]
    assert len(neardup.link_sets(np.arange(2000), near, 80)) == 1999 and len(compared) < 4000


def test_a_set_is_compared_once_with_all_others_together(monkeypatch):
    calls = []
    in_common = neardup._in_common
    monkeypatch.setattr(neardup, "_in_common", lambda x, others, *a: calls.append((x, len(others))) or in_common(x, others, *a))
    rng = np.random.default_rng(2)
    sets = [np.unique(np.append(np.arange(60), rng.choice(np.arange(100, 500), 25))).astype(np.uint64) for _ in range(300)]
    assert neardup.link_sets(np.arange(300), sets, 85) == []
    assert sum(n for _, n in calls) > 10_000 and len({x for x, _ in calls}) == len(calls)
