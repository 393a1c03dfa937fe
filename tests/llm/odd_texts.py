"""Rows made up for the tests: invented words, personal data and license lines, and unusual texts."""

import random

FILLER = "the of and to in ondre thable, renth Shenti. corade vintel pasor, mendu laritok eshu".split()


def _prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(FILLER) for _ in range(n))


SPECIAL = [
    None, "", " ", "\n\n \t", "a", "a b c", "  two  spaces\n\n new line \r\n end ", "tab\tand\x0bfeed\x0c", "x\n",
    "café café Å Å STRASSE straße İ", "wide blank   　gap line",
    "▁mark ▁▁ and \U0001f600\U0001f44d\U0001f3fd 世界", "it's we'll 'tis don't '' 12 345,678", "<|endoftext|>",
    "left<|endoftext|> right <|startoftext|>", "<|ENDOFTEXT|> Upper", "\x1c\x1d control \x00 \x7f",
    "mail a.b+c@host-1.example.org, or x@y and @z.com u@v.w@q.r", "ip 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 007.1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 or +44 20 7946 0958 12345 678",
    "Licensed under the MIT License, and Apache-License; GNU General Public License. CC BY-SA 4.0",
    "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 WITH LLVM-exception\ncode",
    "line one\nline one\nline two\n\n\nline one", " ".join("one two three four five six seven eight nine".split() * 5),
    "### $$$ %%% &&& *** ||| <<< >>> " * 30, "be " * 300,
]
TEXTS = SPECIAL + [_prose(i, 5 + 37 * i) for i in range(20)] + [_prose(3, 116)] * 3 + [_prose(99, 9000), "q" * 3000]


def documents(spark, texts=TEXTS, start=0):
    """Rows with columns whose names the operators also use."""
    rows = [(start + i, t, ("en", "de", None, "xx")[i % 4], ("b", "a", None, "hot", "hot")[i % 5], True, i, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept boolean, size long, "
                                       "fingerprint string").repartition(3)
