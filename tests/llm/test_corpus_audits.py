"""The filter audit, the source audit and decontamination against brute force."""

import re
from collections import Counter
from itertools import permutations

import pytest

from hazardlens.llm import decontamination, filter_audit, source_divergence

from .odd_texts import TEXTS, documents


def _lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def _audit(rows, labels):
    """Every filter order applied to the rows one step after the other."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    failed, counts = [], {}
    for i, text, _ in rows:
        t = text or ""
        words = re.findall(r"[^ \t-\r]+", t)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)), "E": i > first[t]}
        failed.append({f for f, bad in checks.items() if bad})
    for part in {s or "" for _, _, s in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, f in enumerate(order, 1):
                removed = [k for k in left if f in failed[k]]
                left = [k for k in left if f not in failed[k]]
                counts[part, "".join(order), step] = [
                    len(left), len(removed), sum(f in failed[k] for k in gone), sum(failed[k] == {f} for k in own),
                    sum(labels.get(rows[k][0], (0, 0))[0] == 1 for k in removed),
                    sum(labels.get(rows[k][0], (0, 0))[1] == 1 for k in removed)]
                gone = gone + removed
                shapley[f] += len(removed)
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                counts[part, "".join(order), step].append(shapley[f])
    return counts


def test_filter_audit(spark):
    texts = TEXTS + TEXTS[20:30] + TEXTS[-8:] + ["Ab " * 250, "w%d " * 3 + " ".join(f"w{i}" for i in range(220))] * 2
    docs = documents(spark, texts).withColumnsRenamed({"size": "mask", "fingerprint": "digest"})
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, len(texts), 2)}
    flags = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2 + [(None, 1, 1), (1, None, None)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.interaction_audit(filter_audit.failure_masks(docs, flags)).collect()
    want = _audit([(r.doc_id, r.text, r.source) for r in docs.collect()], labels)
    assert len(got) == len(want) == 600 * 4
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == want
    assert filter_audit.interaction_audit(filter_audit.failure_masks(docs.where("false"), flags)).collect() == []


def test_rows_with_repeated_and_missing_ids(spark):
    """A row is a copy only of rows with a smaller id."""
    rows = [(5, "t", "a"), (5, "t", "a"), (5, "t", "b"), (7, "t", "a"), (None, "t", "b"), (None, "only", "b"), (None, "only", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masks = filter_audit.failure_masks(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    copies = Counter()
    for r in masks.collect():
        copies[r.part, bool(r["mask"] & 16)] += r.n
    assert copies == {("a", False): 2, ("a", True): 1, ("b", False): 3, ("b", True): 1}


def test_wide_counters_do_not_run_over():
    wide = filter_audit.wide_counters()
    most = (1 << 63) // 32
    removed = filter_audit.unpacked(sum(most * w for w in wide))
    assert (removed[:, 0] == most * 16).all() and (removed[:, 4] == most).all()


def _divergence(rows, min_docs):
    held, counts = {}, {}
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text or ""))
        held.setdefault(lang or "", Counter()).update(set(words))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
    found = []
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= min_docs]

        def shares(n):
            total = sum(n[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (n[w] + 5) // total for w in kept}

        own = {s: n for (name, s), n in counts.items() if name == lang}
        q, p = shares(sum(own.values(), Counter())), {s: shares(n) for s, n in own.items()}
        for s in own:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in own if o != s]
            terms = [(q[w] - p[s][w], w.encode()) for w in kept if own[s][w] and p[s][w] > q[w]]
            for part, values, most in (("pair", pairs, None), ("term", terms, 50)):
                found += [(lang, s, part, w.decode(), -v, i) for i, (v, w) in enumerate(sorted(values)[:most], 1)]
    return found


@pytest.mark.parametrize("block", [4096, 3])
def test_source_divergence(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2 if block == 3 else 128)
    monkeypatch.setattr(source_divergence, "VOCABULARY_TERMS", 8_000_000 if block > 3 else 50)
    docs = documents(spark, TEXTS * 2 + ["Übung macht, Renth the Éa %d" % i for i in range(30)]).withColumnRenamed("kept", "terms")
    got = source_divergence.source_divergence(docs, min_docs=4).collect()
    want = _divergence([(r.text, r.lang, r.source) for r in docs.collect()], 4)
    assert sorted(map(tuple, got)) == sorted(want)


def test_texts_are_split_once_however_many_terms(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "VOCABULARY_TERMS", 5)
    plan = source_divergence.term_counts(documents(spark), min_docs=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_sources_without_a_kept_term(spark):
    docs = documents(spark)
    got = source_divergence.source_divergence(docs, min_docs=10**6).collect()
    assert got and all(r.part == "pair" and r.value == 0 for r in got)
    assert source_divergence.source_divergence(docs.where("false")).collect() == []


ITEMS = [(1, " ".join(f"Item{i}" for i in range(14))), (20, "short, ONE here"), (3, "here"), (4, None), (5, "..."), (None, "two words"),
         (20, "short, ONE here"), (7, "the of and to in the of and to in the of and to in")]


def _leaks(text, items):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    hit, found = set(), set()
    for name, item in items:
        own = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(item or ""))
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add("" if name is None else str(name))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("table_windows", [1000, 3])
def test_benchmark_hits(spark, monkeypatch, table_windows):
    monkeypatch.setattr(decontamination, "TABLE_WINDOWS", table_windows)
    whole = ITEMS[0][1]
    texts = TEXTS + [f"before {whole} after", whole[6:] + ". " + whole, whole[:60], "It is HERE; short one-here", "the of and to in " * 5,
                     "two  words", f"{TEXTS[-2]} {whole}"]
    docs = documents(spark, texts).withColumnRenamed("kept", "spans")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for r in decontamination.benchmark_hits(docs, items).collect():
        n, hit, found = _leaks(texts[r.doc_id], ITEMS)
        assert (r.n_words, {w for s in r.spans for w in range(s.start, s.end)}, r["items"]) == (n, hit, found)
    cleaned = decontamination.decontaminated(docs, items)
    assert cleaned.columns == docs.columns
    own = {r.doc_id: r for r in cleaned.collect()}
    assert own.keys() == set(range(len(texts)))
    for i, t in enumerate(texts):
        words = re.findall("[0-9A-Za-z\x80-\U0010FFFF]+", t or "")
        hit = _leaks(t, ITEMS)[1]
        assert re.findall("[0-9A-Za-z\x80-\U0010FFFF]+", own[i].text or "") == [w for k, w in enumerate(words) if k not in hit]
        assert hit or own[i].text == t
    clean = {i for i, t in enumerate(texts) if not _leaks(t, ITEMS)[1]}
    assert {r.doc_id for r in decontamination.decontaminated(docs, items, whole=True).collect()} == clean


def test_no_benchmark_and_no_documents(spark):
    docs, items = documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.benchmark_hits(docs, items.where("false")).where("size(spans) > 0 or size(items) > 0").count() == 0
    assert decontamination.benchmark_hits(docs.where("false"), items).collect() == []
