from __future__ import annotations

import re

from barsmith.llm import quality

GOOD = "the quick brown fox jumps over the lazy dog near a quiet river bank"


def slow_measures(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    lines = [x for x in text.split("\n") if word.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_measures_match_a_slow_version():
    texts = [None, "", " \n\t", "a", "é ü\u00a0x \x1cy", "a b c d e a b c d e a b", "x\nx\n\n \nx \n#*$%&|<>",
             "one two three four five six one two three four five", "w " * 50, GOOD + "\n" + GOOD]
    for text in texts:
        data = None if text is None else text.encode()
        assert quality.measure_text(data) == slow_measures(text), text


def test_bad_hosts_fall_and_small_hosts_are_spared(make_docs):
    rows = [(GOOD, f"h{i}.example") for i in range(20) for _ in range(20)]
    rows += [("too short", "junk.example")] * 200 + [(GOOD, "junk.example")]
    rows += [("too short", "small.example"), (GOOD, "small.example"), (None, None), ("", None), (GOOD, None)]
    got = {r.doc_id: r for r in quality.judge_documents(make_docs(rows)).collect()}
    assert len(got) == len(rows)
    for i, (text, source) in enumerate(rows):
        assert got[i].base_failed == (text != GOOD)
        assert got[i].kept == (text == GOOD and source != "junk.example")


def test_filter_keeps_columns_and_rows(spark, make_docs):
    docs = make_docs([(GOOD, "a"), (GOOD, "a"), (None, "a"), (GOOD, None)]).selectExpr(
        "*", "1 as stats", "2 as host", "3 as n_words")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert quality.keep_good(docs.limit(0)).count() == 0
    assert quality.judge_documents(docs.limit(0)).count() == 0
