"""Personal data by weak supervision.

Strict patterns find emails, IP addresses, card and phone numbers. Wider
patterns propose further spans: phone numbers without a country code, and
secrets such as keys and passwords. Labelers look at each proposal - its form,
a gazetteer of words nearby, what stands right before it, its mix of
characters - and vote. Expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is, and a logistic classifier
fitted to the resulting labels decides.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.texts import each_text, from_texts

KINDS = ("email", "ip", "card", "phone", "secret")
#: Words that announce a phone number or a secret.
GAZETTEER = {
    "phone": "phone tel telephone call mobile cell fax whatsapp contact telefon teléfono téléphone tél móvil handy appelez anrufen llame".split(),
    "secret": "password passwd pwd token secret key apikey api_key access_key auth bearer credential contraseña passwort".split(),
}
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = re.compile(r"[+0-9][0-9.() -]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Whole numbers with the separators of phone numbers.
_DIGIT_RUN = re.compile(r"\(?(?<![A-Za-z0-9_])[0-9]++(?![A-Za-z_])(?:[ ./()-]{1,3}[0-9]++(?![A-Za-z_]))*+")
#: National ways to write a phone number.
_PHONE_FORM = re.compile(r"""(?<![0-9])(?:
    (?:1[ .-])?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}  # (555) 123-4567
    |0[1-9]([ .-]?)[0-9]{2}(?:\1[0-9]{2}){3}                            # 06 12 34 56 78
    |\(?0[1-9][0-9]{1,3}\)?[ /-]{1,3}[0-9]{2,8}(?:[ -][0-9]{2,5}){0,3}  # 030 1234567
    |01[5-7][0-9]{8,9}                                                  # 015123456789
    |[6-9][0-9]{2}([ -])(?:[0-9]{3}\2[0-9]{3}|[0-9]{2}\2[0-9]{2}\2[0-9]{2})  # 612 345 678
    |9[1-8]([ -])[0-9]{3}\3[0-9]{2}\3[0-9]{2}                           # 91 123 45 67
    )(?![0-9])""", re.VERBOSE)
_CODE = re.compile(r"[A-Za-z0-9_/+-]{12,}")
_SECRET_FORM = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9]{20,}|(?:[0-9a-f]{2}){8,}")
_BEFORE = re.compile(r"\w+")


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the strict patterns, leftmost and non-overlapping within a kind."""
    out, done = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append((start, m.end(), "email"))
            done = m.end()
    for run in _NUMBERS.finditer(text):
        zone, at = run[0], run.start()
        for m in _IP.finditer(zone):
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
                out.append((at + m.start(), at + m.end(), "ip"))
        for m in _CARD.finditer(zone):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((at + m.start(), at + m.end(), "card"))
        for m in _PHONE.finditer(zone) if zone[0] == "+" else ():
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append((at + m.start(), at + m.end(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def phone_like(text: str) -> list[tuple[int, int]]:
    """Runs of 7 to 15 digits, or the parts of a run that are written as phone numbers."""
    out = []
    for run in _DIGIT_RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        spans = [m.span() for m in _PHONE_FORM.finditer(text, *run.span())] or [run.span()]
        out += [(a, b) for a, b in spans if 7 <= sum(map(str.isdigit, text[a:b])) <= 15]
    return out


def proposals(text: str, strict: list) -> list[tuple[int, int, str, tuple]]:
    """Further spans beside or around the strict ones, each with its votes: 1 for, -1 against, 0 none."""
    found = [(start, end, "phone") for start, end in phone_like(text)]
    found += [(m.start(), m.end(), "secret") for m in _CODE.finditer(text)
              if not m[0].isalpha() and any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0]))]
    out, near_by, seen = [], [], 0
    for start, end, kind in sorted(found):
        # Both lists are sorted by start, so only the strict spans around a proposal are looked at.
        while seen < len(strict) and strict[seen][0] < end:
            near_by.append(strict[seen])
            seen += 1
        near_by = [s for s in near_by if s[1] > start]
        # Four of the groups of a phone number with dots can look like an IP address.
        if any(a < end and not (kind == "phone" and k == "ip" and start <= a and b <= end and b - a < end - start)
               for a, b, k in near_by):
            continue
        if out and out[-1][1] > start:
            if kind == "phone" or out[-1][2] == "secret" or out[-1][3][0] > 0:
                continue
            out.pop()  # digits in no phone's form that run into a code
        span, before = text[start:end], text[max(0, start - 32):start]
        form = (_PHONE_FORM if kind == "phone" else _SECRET_FORM).fullmatch(span)
        near = {w.lower() for w in _BEFORE.findall(before)[-3:]}
        near |= {w.lower() for w in _BEFORE.findall(span.partition("=")[0])} if "=" in span else set()
        last = before.rstrip("\"' ")[-1:]
        share = sum(map(str.isdigit, span)) / len(span)
        mixed = len(set(span)) >= min(10, len(span) // 2) and 0.1 <= share <= 0.95 if kind == "secret" else share >= 0.7
        out.append((start, end, kind, (1 if form else -1, 1 if near & set(GAZETTEER[kind]) else 0,
                                       1 if last and last in "=:" else 0, 0 if mixed else -1)))
    return out


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights by kind: the bias, then one for each labeler's vote."""

    weights: dict

    def accepts(self, kind: str, votes: tuple) -> bool:
        w = self.weights.get(kind)
        return w is not None and w[0] + sum(a * b for a, b in zip(w[1:], votes)) > 0


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth, and an abstention (0)
    as no evidence. Each starts as right four times in five; that belief keeps
    a tenth of the weight of the data, so a corpus where all proposals are
    personal data is not torn into two classes.
    """
    likely, prior = np.clip((votes.sum(1) / votes.shape[1] + 1) / 2, 0.05, 0.95), 1 + counts.sum() / 10
    for _ in range(rounds):
        logs = []
        for belief, right in ((likely, 0.8), (1 - likely, 0.2)):
            w = belief * counts
            log = np.full(len(votes), np.log((w.sum() + prior / 2) / (counts.sum() + prior)))
            for labeler in votes.T:
                ayes = (w[labeler > 0].sum() + prior * right) / (w[labeler != 0].sum() + prior)
                log += np.where(labeler > 0, np.log(ayes), np.where(labeler < 0, np.log(1 - ayes), 0))
            logs.append(log)
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return likely


def logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights (bias first) of a logistic regression on soft labels, by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x]).astype(float)
    w, scale = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (scale * (y - p)) - 1e-3 * w
        w += np.linalg.solve((x * (scale * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def fit_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Learn from the proposals in all texts. Only counts of vote patterns are collected: 32 at most."""
    def tally(texts):
        found = Counter()
        for t in texts:
            t = (t or b"").decode()
            found.update((kind, *votes) for _, _, kind, votes in proposals(t, strict_spans(t)))
        return [list(c) for c in zip(*[(*k, n) for k, n in found.items()])] or [[]] * 6

    columns = ["kind", "form", "words", "before", "mix"]
    rows = from_texts(docs, tally, "kind string, form int, words int, before int, mix int, n long", text=text) \
        .groupBy(*columns).agg(F.sum("n")).orderBy(*columns).collect()
    weights = {}
    for kind in {r["kind"] for r in rows}:
        votes = np.array([r[1:5] for r in rows if r["kind"] == kind])
        counts = np.array([r[5] for r in rows if r["kind"] == kind], float)
        weights[kind] = tuple(logistic(votes, label_model(votes, counts), counts).tolist())
    return SpanClassifier(weights)


def all_spans(text: str, classifier: SpanClassifier) -> tuple[list, list]:
    """Strict spans, and all spans with those that the classifier accepts."""
    strict = strict_spans(text)
    more = [(a, b, kind) for a, b, kind, votes in proposals(text, strict) if classifier.accepts(kind, votes)]
    return strict, sorted(strict + more, key=lambda s: (s[0], KINDS.index(s[2])))


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None, *, text: str = "text",
             keep: tuple = ("doc_id",)) -> DataFrame:
    """Spans of personal data in every text, as kind:start:end in characters, end exclusive.

    The counts and the hash cover the strict patterns. Null and empty texts have no spans.
    """
    model = classifier or fit_classifier(docs, text)

    def columns_of(texts):
        rows = []
        for t in texts:
            strict, every = all_spans((t or b"").decode(), model)
            base, spans = (",".join(f"{k}:{a}:{b}" for a, b, k in s) for s in (strict, every))
            rows.append((*(sum(s[2] == k for s in strict) for k in KINDS[:4]), hashlib.sha256(base.encode()).hexdigest(), spans))
        return list(zip(*rows)) or [[]] * 6

    return each_text(docs, columns_of, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                       "spans string", keep=keep, text=text)


def redact(text: str, spans: list) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redacted_texts(docs: DataFrame, classifier: SpanClassifier | None = None, *, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in its texts; null texts stay null."""
    model = classifier or fit_classifier(docs, text)

    def columns_of(texts):
        return [[t if t is None else redact(u := t.decode(), all_spans(u, model)[1]) for t in texts]]

    # Columns go by number on the way, so that none can clash with the new text.
    own = docs.columns.index(text)
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    others = tuple(c for i, c in enumerate(numbered.columns) if i != own)
    return each_text(numbered, columns_of, "clean string", keep=others, text=f"c{own}") \
        .select(*["clean" if i == own else c for i, c in enumerate(numbered.columns)]).toDF(*docs.columns)
