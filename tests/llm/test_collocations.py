"""Phrase counts and scores against a brute-force version."""

from __future__ import annotations

import re
from collections import Counter

from tidemart.llm.collocations import collocations, document_collocations


def _by_hand(rows, least, longest, best, covered):
    words, counts, found = Counter(), Counter(), {}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, tuple(w[i : i + k])) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {
        (lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
        if j - i < len(p) and 100 * a >= covered * counts[lang, p[i:j]]
    }
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * words[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for lang, ps in found.items() for i, (s, a, p, left, right) in enumerate(sorted(ps)[:best]))


def test_phrases_match_a_count_by_hand(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumnRenamed("source", "f")
    rows = [(r.text, r.lang) for r in docs.collect()]
    for covered in (100, 60):
        got = collocations(docs, least=15, best=300, covered=covered, block_words=20_000, bin_entries=5_000)
        assert sorted(map(tuple, got.collect())) == _by_hand(rows, 15, 5, 300, covered)


def test_odd_texts(spark):
    """Made-up texts: repeats, no words, only separators, and a very long one."""
    texts = [("A a a a a", None), ("", "en"), (None, "en"), (" .,;\n\t", "en"), ("É ß\xa0x É ß\xa0x", ""), ("new york " * 50_000, "en")]
    docs = spark.createDataFrame([*texts, texts[0]], "text string, lang string")
    got = collocations(docs, least=2, best=50).collect()
    assert sorted(map(tuple, got)) == _by_hand([*texts, texts[0]], 2, 5, 50, 100)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs, least=10**6).count() == 0


def test_job_ranks_phrases_per_language(spark, sf0001):
    assert document_collocations(spark, sf0001).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
