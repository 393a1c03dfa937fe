"""Text operators against plain restatements of their rules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazardlens.llm import lattice_lm, licenses, pieces, pii, quality, queries, token_files
from hazardlens.llm.texts import new_path, tokenizer_file
from hazardlens.tables import read_table

from .odd_texts import TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows) == len(TEXTS)
    return found


def test_quality_counts(docs):
    for i, r in by_id(quality.quality_rules(docs)).items():
        text = TEXTS[i] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        n = Counter(windows)
        repeats = len({k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(8)})
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_every_language_has_its_own_reference(spark):
    """Invented words: a minority script is judged by its own texts, and by its own common words."""
    r = np.random.default_rng(4)
    prose = lambda words: " ".join(r.choice(words, 120, p=[0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.05, 0.05]))
    latin, han = "il di che la per con non una".split(), "的书 一本 是人 在家 不好 了吗 有水 大山".split()
    texts = [(i, prose(latin), "it") for i in range(60)] + [(60 + i, prose(han), "zh") for i in range(6)]
    texts += [(66, " ".join(f"corade{i}" for i in range(120)), "it"), (67, prose(latin), None)]
    rows = quality.quality_rules(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()
    found = {x.doc_id: x for x in rows}
    assert [i for i, x in found.items() if not x.kept] == [66]
    assert found[66].word_distance > quality.MAX_WORD_DISTANCE and found[67].word_distance == 0


def test_distance_bounds():
    a, b = np.array([1.0, 0, 3]), np.array([0, 2.0, 0])
    assert quality.js_distance(a, b) == pytest.approx(1) and quality.js_distance(a, 5 * a) == pytest.approx(0)
    assert quality.js_distance(a, 0 * b) == 0


def test_token_files_round_trip(spark, docs):
    import zlib
    path, out = tokenizer_file("word_bpe_49k.json"), new_path(spark, "token-files")
    token_files.write_token_files(docs, path, out, end_id=1)
    found, t, start = by_id(token_files.read_token_files(spark, out)), Tokenizer.from_file(path), 0
    for i in range(len(TEXTS)):
        ids = np.array([*t.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes())), TEXTS[i]
        start += len(ids)


@pytest.mark.parametrize("top", [1, 2, 1000, 1 << 20, 1 << 59, (1 << 64) - 1])
def test_word_aligned_coding(top):
    r = np.random.default_rng(top % 1000)
    for n in (0, 1, 59, 60, 61, 5000):
        ids = r.integers(0, top, n, np.uint64, endpoint=True) >> r.integers(0, 64, n, np.uint64)
        assert np.array_equal(token_files.decode(token_files.encode(ids)), ids)


def test_pieces_decode_to_the_text(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    coded = pieces.encode_pieces(docs, path)
    for i, r in by_id(pieces.decode_pieces(coded, path)).items():
        assert r.text == (TEXTS[i] or "")
    for r in by_id(coded).values():
        assert r.n_pieces == len(r.piece_ids) >= r.n_byte_pieces


def test_documents_come_back_from_their_pieces(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    rows = queries.document_pieces(spark, sf0001).collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    assert all(len(r.piece_ids) == r.n_pieces for r in rows)


def test_blanks_have_pieces_of_their_own(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    texts = [" 2019", "        return the  12", "x = 1   ", "in 7 世 界", " " * 40 + "end"]
    coded = pieces.encode_pieces(documents(spark, texts), path)
    names = SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in coded.collect()}
    assert [r.n_byte_pieces for r in found.values()] == [0] * len(texts)
    assert "▁" * 8 in names.id_to_piece(found[1].piece_ids)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(coded, path).collect()} == dict(enumerate(texts))


def test_parts_give_the_best_segmentation_of_the_whole_text():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = pieces.PieceModel(f.read())
    for text in (b"  the   ren 12  ", b"a", b" ", b"if x:    return  7"):
        whole = model.best(pieces.as_rows([text]))[0]
        parts = [model.best(pieces.as_rows([w]))[0] for w in pieces.spaced_words(text)]
        assert sum(model.log_p[whole]) == pytest.approx(sum(model.log_p[np.concatenate(parts)]))


def _all_ways(model, word):
    """Every segmentation of a short word: (log probability, pieces)."""
    if not word:
        return [(0.0, [])]
    ways = [(int(model.byte_ids[word[0]]), 1)]
    ways += [(i, len(p)) for i, p in enumerate(model.texts)
             if p and i not in model.byte_ids and word.startswith(p)]
    return [(model.log_p[i] + rest, [i, *more]) for i, n in ways for rest, more in _all_ways(model, word[n:])]


def test_best_and_total_of_all_segmentations():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = pieces.PieceModel(f.read())
    for word in (b"the", b"ren,", "é!".encode()):
        ways, rows = _all_ways(model, b" " + word), pieces.as_rows([word])
        assert max(ways)[0] == pytest.approx(sum(model.log_p[i] for i in model.best(rows)[0]))
        total = np.logaddexp.reduce([w for w, _ in ways])
        assert lattice_lm.log_likelihoods(model, rows, model.log_p)[0] == pytest.approx(total)
        uses = sum(np.exp(w - total) * len(p) for w, p in ways)
        assert lattice_lm.expected_counts(model, rows, np.ones(1)).sum() == pytest.approx(uses)
    assert SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")).vocab_size() == model.n_pieces


def test_language_model(docs, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_SHARE", 0.01)  # most words take the path of rare ones
    found = by_id(lattice_lm.lm_scores(docs, F.col("doc_id") % 3 != 0, tokenizer_file("piece_bpe_32k.model")))
    lower = [WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for t in TEXTS]
    c = Counter(w for i, words in enumerate(lower) if i % 3 for w in [*words, None])
    n, v = c.total(), len(c)
    for i, r in found.items():
        words = [*lower[i], None]
        base = sum(np.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 0, len(words), sum(c[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_license_scan(docs):
    phrases = {k: v for k, v in licenses.BASE_NOTICES.items()}
    for i, r in by_id(licenses.license_scan(docs)).items():
        text = (TEXTS[i] or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(k, label) for p, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("expression, names, permissive", [
    ("MIT", {"mit"}, True),
    ("MIT OR GPL-3.0-or-later AND GPL-2.0", {"mit", "gpl"}, True),
    ("(MIT OR GPL-3.0) AND GPL-2.0+ */", {"mit", "gpl"}, False),
    ("Apache-2.0 WITH LLVM-exception", {"apache"}, True),
    ("MIT AND", {"mit"}, True), ("AND", set(), False), (") (", set(), False), ("", set(), False),
])
def test_license_expressions(expression, names, permissive):
    assert licenses.evaluate(expression) == (names, permissive)


def _spans(text):
    out = [(m.start(), 0, f"email:{m.start()}:{m.end()}") for m in
           re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, f"ip:{m.start()}:{m.end()}") for m in
            re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(d) <= 19 and sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(d)) % 10 == 0:
            out.append((m.start(), 2, f"card:{m.start()}:{m.end()}"))
    out += [(m.start(), 3, f"phone:{m.start()}:{m.end()}") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [s for _, _, s in sorted(out)]


def test_personal_data(docs):
    for i, r in by_id(pii.find_pii(docs)).items():
        want = _spans(TEXTS[i] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), TEXTS[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in pii.KINDS[:4]]
        assert set(want) <= set(r.spans.split(","))


def test_strict_patterns_on_random_digits():
    r = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(r.choice(list("0123456789.. --+()@ab"), 40))
        assert ",".join(f"{k}:{a}:{b}" for a, b, k in pii.strict_spans(text)) == ",".join(_spans(text)), text


def test_classifier_finds_planted_secrets(spark):
    """Made-up secrets among clean prose with numbers."""
    r = np.random.default_rng(2)
    code = lambda: "".join(r.choice(list("0123456789abcdef"), 24))
    texts = [f"renth the corade password={code()} vintel" if i % 2 else f"renth model-{i} in 2019-20{i % 90 + 10} ondre 12,500 shenti"
             for i in range(200)]
    clean = pii.redacted_texts(documents(spark, texts)).collect()
    for row in clean:
        assert ("[secret]" in row.text) == (row.doc_id % 2 == 1), row.text
        assert row.doc_id % 2 or row.text == texts[row.doc_id]


#: Made-up sentences with made-up phone numbers.
PHONES = [
    ("Please call {} today", "(555) 123-4567"), ("Our phone {} is open", "555-123-4567"), ("fax: {}.", "1-555-123-4567"),
    ("Pour un devis appelez {} avant midi", "06 12 34 56 78"), ("téléphone {} le matin", "01.23.45.67.89"),
    ("Bitte telefon {} nutzen", "030 1234567"), ("anrufen unter {} bis 12 Uhr", "0151 23456789"),
    ("Telefon: {}", "(089) 123 45 67"), ("Telefon {}", "030/1234567"),
    ("llame al {} por la tarde", "612 345 678"), ("teléfono {} de la oficina", "91 123 45 67"),
    ("the desk at {} is open", "(555) 987-6543"), ("le bureau au {} est ouvert", "07 98 76 54 32"),
]
NO_PHONES = ["from 2019-2020 on", "on 2024-01-15 and 03/04/2019", "about 1.250.000 or 12 500 000 people", "row 10045872 of it",
             "values 0.5 0.25 0.125 1.75", "in 1990 1991 1992 1993", "item 12345-678901"]


def test_digits_before_a_code_leave_it_whole():
    """A made-up key."""
    text = "key 2024 12345678-9a8b-abcd-ef01"
    assert [(text[a:b], kind) for a, b, kind, _ in pii.proposals(text, [])] == [("12345678-9a8b-abcd-ef01", "secret")]


def test_phone_numbers_of_four_languages(spark):
    texts = [t.format(n) for t, n in PHONES * 10] + NO_PHONES * 10
    want = [t.format("[phone]") for t, _ in PHONES * 10] + NO_PHONES * 10
    found = {r.doc_id: r.text for r in pii.redacted_texts(documents(spark, texts)).collect()}
    assert found == dict(enumerate(want))
