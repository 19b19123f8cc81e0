"""Collocations against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tallyvec.llm.phrases import collocations


def brute(rows: list, least: int, top: int) -> list:
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(df, **more) -> list:
    return sorted(map(tuple, collocations(df, **more).collect()))


def test_equals_plain_counts(spark):
    draw = random.Random(4)
    words = ["sa", "To", "é", "É", "new", "YORK", "x-1", "of", "日本", "a"]
    fixed = ["new york is a of", "New  York\tis", "sa sa sa sa sa sa sa", "of the of the of", "To be or not to be"]
    rows = []
    for _ in range(900):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(25))]
        rows.append(("".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!? "]) for p in parts), draw.choice(["en", "de", None, "und"])))
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, run int")
    for least, top in ((5, 2000), (12, 9)):
        got = found(df, least=least, top=top)
        assert got == brute(rows, least, top) and len(got) > 20


def test_odd_rows(spark):
    rows = [(None, "en"), ("", "en"), ("...", None), ("one", "en"), (" \t\n", "en"), ("a b " * 50_000, "en"), ("a b", "en"), ("a b", "en")]
    df = spark.createDataFrame(rows, "text string, lang string")
    assert found(df, least=2) == brute(rows, 2, 2000)
    assert found(df.where("length(text) < 4"), least=3) == []
    assert found(df.limit(0)) == []
