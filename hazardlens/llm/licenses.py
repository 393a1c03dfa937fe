"""License scans: notices, identifier tags and the expressions behind the tags.

One Aho-Corasick automaton runs over the words of a text and finds notice
phrases and ``SPDX-License-Identifier`` tags. The expression after a tag is
turned into postfix order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import DataFrame

from hazardlens.llm.texts import each_text

#: Notices that every scan counts by place.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices; they add labels.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
PERMISSIVE = ("apache", "bsd", "cc-by", "cc0", "isc", "mit", "public-domain", "unlicense", "zlib")

_WORD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TAGGED = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """Shunting-yard: ``with`` binds before ``and``, ``and`` before ``or``.

    Reading stops at the first symbol that cannot continue the expression,
    such as the end of a comment; what was complete before it counts.
    """
    out, waiting, operand = [], [], True
    for symbol in _SYMBOL.findall(expression):
        name = symbol.lower()
        if operand and (name in _STRENGTH or name == ")") or not operand and not (name in _STRENGTH or name == ")"):
            break
        if name == "(":
            waiting.append(name)
        elif name == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif name in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[name]:
                out.append(waiting.pop())
            waiting.append(name)
            operand = True
        else:
            out.append(name)
            operand = False
    if operand and waiting and waiting[-1] in _STRENGTH:  # nothing followed the last operator
        waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def family(identifier: str) -> str:
    """License family of an identifier: ``GPL-2.0-only`` gives gpl, ``CC-BY-SA-4.0`` gives cc-by-sa."""
    return re.sub(r"(-v?\d[\w.]*.*|\+)$", "", identifier.lower()) or identifier.lower()


def evaluate(expression: str) -> tuple[frozenset, bool]:
    """Families named in an expression, and whether a user may choose permissive terms throughout.

    ``or`` leaves the choice, ``and`` needs both sides, and an exception after
    ``with`` leaves its license's terms as they are.
    """
    stack: list = []
    for symbol in postfix(expression):
        if symbol in _STRENGTH and len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if symbol == "with":
                stack.append(left)
            else:
                stack.append((left[0] | right[0], left[1] or right[1] if symbol == "or" else left[1] and right[1]))
        elif symbol not in _STRENGTH:
            name = family(symbol)
            stack.append((frozenset([name]), name in PERMISSIVE))
    return stack[-1] if stack else (frozenset(), False)


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_NOTICES, *MORE_NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes | None) -> tuple:
    """Values of ``license_scan``'s columns for one text."""
    words = (text or b"").translate(_WORD).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    base, more, places, tagged = set(), set(), [], False
    at = word = 0  # the last notice's start, and the words before it
    for end, phrase in _automaton().iter(line):
        if phrase in BASE_NOTICES:
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(word)
            base.add(BASE_NOTICES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            more.add(MORE_NOTICES[phrase])
    terms = [evaluate(m[1].decode("utf-8", "replace")) for m in _TAGGED.finditer(text)] if tagged else []
    named = [t for t in terms if t[0]]
    labels = base | more | {x for t in named for x in t[0]}
    permissive = all(t[1] for t in named) and all(x in PERMISSIVE for x in base | more) if labels else None
    # A tag is a declaration; each further notice halves the doubt.
    score = 1.0 if named else 1 - 0.5 ** (len(places) + len(more))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), permissive, score)


def license_scan(docs: DataFrame, *, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """License labels of every text.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of the
    base notices; ``labels`` adds other notices and tagged identifiers;
    ``permissive`` says whether all terms allow reuse without conditions on
    derived works. Null and empty texts have no words, no labels and score 0.
    """
    return each_text(docs, lambda texts: list(zip(*map(scan, texts))) or [[]] * 8,
                     "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, permissive boolean, score double", keep=keep, text=text)
