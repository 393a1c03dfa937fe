"""Texts of several megabytes take time in proportion to their length."""

import time

import numpy as np
import pytest

from hazardlens.llm import lattice_lm, licenses, pieces, pii
from hazardlens.llm.texts import tokenizer_file


def _seconds(work, text):
    start = time.process_time()
    found = work(text)
    return time.process_time() - start, found


def test_many_license_notices():
    notice = b"under the MIT License, CC BY and the Apache License; plain words follow here\n"
    short, few = _seconds(licenses.scan, notice * 5_000)
    long, many = _seconds(licenses.scan, notice * 40_000)
    assert many[:4] == (40_000 * 14, 40_000 * 3, 2, 40_000 * 14 - 6) and few[1] == 15_000
    assert long < 30 * short + 1


def test_a_log_full_of_addresses():
    """The log is made up; its numbers belong to nobody."""
    line = "10.0.0.1 - mail a@b.org call 0151 23456789 or (555) 123-4567 at 4111 1111 1111 1111\n"
    work = lambda text: pii.proposals(text, pii.strict_spans(text))
    short, few = _seconds(work, line * 1_000)
    long, many = _seconds(work, line * 8_000)
    assert len(many) == 8 * len(few) > 0
    assert long < 30 * short + 1


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return pieces.PieceModel(f.read())


def test_one_word_gets_what_many_get(model, monkeypatch):
    """Words are segmented one after another or side by side, with equal results."""
    words = [b"https://a.org/x?q=%d" % i for i in range(10, 20)] + ["größte-世界-%d".encode() % i for i in range(10, 20)]
    for part in pieces.parts_by_length(words):
        rows, times = pieces.as_rows(part), np.arange(1.0, len(part) + 1)
        results = []
        for few, stretch in ((0, 1), (99, 1 << 16), (99, 5)):
            for module in (pieces, lattice_lm):
                monkeypatch.setattr(module, "FEW_WORDS", few)
                monkeypatch.setattr(module, "STRETCH", stretch)
            results.append((model.best(rows), lattice_lm.log_likelihoods(model, rows, model.log_p),
                            lattice_lm.expected_counts(model, rows, times)))
        for best, total, uses in results[1:]:
            assert all(map(np.array_equal, best, results[0][0]))
            assert total == pytest.approx(results[0][1]) and uses == pytest.approx(results[0][2])


def test_a_run_without_blanks(model):
    run = np.random.default_rng(5).choice(list(b"etaoinshrdlu/.%"), 1 << 20).astype(np.uint8).tobytes()
    for work in (lambda t: b"".join(model.texts[i] for i in model.best(pieces.as_rows([t]))[0]) == b" " + t,
                 lambda t: lattice_lm.log_likelihoods(model, pieces.as_rows([t]), model.log_p)[0] < 0,
                 lambda t: lattice_lm.expected_counts(model, pieces.as_rows([t]), np.ones(1)).sum() > len(t) / 20):
        short, right = _seconds(work, run[:1 << 17])
        long, all_right = _seconds(work, run)
        assert right and all_right and long < 16 * short + 1
