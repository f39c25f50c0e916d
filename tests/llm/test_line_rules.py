"""Line rules on texts made up for the tests, and their counts against plain counting."""

import random
import re

from hearth.llm.line_rules import clean_lines, line_fault

PROSE = "\n".join(" ".join(f"{w}{i}" for w in "the mill by that river ground corn until winter came".split()) + "." for i in range(6))


def plain_counts(text):
    """Words, their characters, symbols, lines seen before, and words in repeated 3-word windows."""
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_counting(spark):
    pick = random.Random(5)
    word = lambda: pick.choice(("a", "b", "été", "x|", "#", "日本", "c d", " "))
    rows = [(None, None), (1, ""), (1, " \n\t\n"), (2, "one"), (2, "a b c"), (3, "a b c d")]
    rows += [(i, "".join(word() + pick.choice((" ", "\n", "\r\n", " \x0b")) for _ in range(pick.randrange(60)))) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in rows], "doc_id long, text string, kept_text string, kept boolean")
    got = clean_lines(docs, "text", ["doc_id", "kept_text", "kept"]).collect()
    counts = [(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got]
    assert sorted(counts, key=str) == sorted(((i, *plain_counts(t)) for i, t in rows), key=str)
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in got)
    assert {r["kept_text"] for r in got} == {"x"}
    assert clean_lines(docs.limit(0), "text", ["doc_id"]).count() == 0


def test_bad_lines_go_and_documents_of_little_else_too(spark):
    menu = "Home | News | Weather | Sport | Contact"
    rows = [(1, PROSE), (2, f"{menu}\n{PROSE}\nAll rights reserved.\nOld posts\n{PROSE.splitlines()[0]}"),
            (3, "\n".join(f"Menu{i} | News{i} | Weather | Sport{i} | Contact\nold{i}### words{i}%%% and{i}&&& signs{i}" for i in range(20)))]
    got = {r["doc_id"]: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string"), "text", ["doc_id"]).collect()}
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, True, False] and not got[3]["base_failed"]
    assert got[1]["cleaned_text"] == got[2]["cleaned_text"] == PROSE and got[3]["cleaned_text"] == ""
    assert got[1]["lost_share"] == 0 and got[3]["lost_share"] == 1


def test_each_rule():
    fault = lambda line: line_fault(line.encode(), len(line.split()))
    assert fault("Start > Shop > Shoes") == "navigation"
    assert fault("We use cookies to improve this site.") == "boilerplate"
    assert fault("WIN!! NOW!! AND!! HERE!!") == fault("Latest posts") == "punctuation"
    assert fault("“Is it true?” he asked, and then he said: “No!”") is None
    assert fault("If a > b and c > d, then the sum of both sides keeps the order of the terms too.") is None
