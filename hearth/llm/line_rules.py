"""Line-first cleaning: rules judge each line, failing lines go, and documents that lose too much are rejected.

A line fails as navigation (short parts between separators), as boilerplate (a stock
phrase of web pages, or a copy of an earlier line), or by its punctuation: many symbols,
many exclamation marks, or a short line that does not end a sentence.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import map_texts, without

#: All characters but those counted as symbols.
NO_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
#: Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
#: The end of a sentence, closing quotes and brackets included.
SENTENCE_END = re.compile(r"""(?:[.!?:;]|…|。|！|？)(?:["')\]]|”|’|»|“)*\s*$""".encode())
#: What stands between the entries of a menu or the steps of a path.
SEPARATOR = re.compile(r"\s(?:\||>|/|»|›|•|·|→)(?=\s)".encode())
#: Stock phrases of web pages, in lower case.
PHRASES = re.compile("|".join([
    "all rights reserved", "accept (?:all )?cookies", "uses? cookies", "cookie policy", "privacy policy", "terms of (?:use|service)",
    "terms and conditions", "subscribe to our", "sign up for", "log in to", "click here", "skip to (?:main )?content", "back to top",
    "enable javascript", "powered by", "follow us on", "share this", "read more", "lorem ipsum",
    "alle rechte vorbehalten", "datenschutzerklärung", "verwendet cookies", "tous droits réservés", "mentions légales",
    "politique de confidentialité", "todos los derechos reservados", "aviso legal", "política de privacidad",
]).encode())
#: Words of a line that a stock phrase condemns, and of one that must end a sentence, at most.
PHRASE_LINE, SHORT_LINE = 30, 10
#: Words that the parts of a menu have on average, at most.
MENU_ENTRY = 4
#: Symbols, and exclamation marks, that a line may have per word.
SYMBOLS_PER_WORD, EXCLAMATIONS_PER_WORD = 0.1, 0.2


def line_fault(line: bytes, n_words: int) -> str | None:
    """The rule that a line of ``n_words`` words breaks: navigation, boilerplate or punctuation; None if it is good."""
    separators = len(SEPARATOR.findall(line))
    if separators >= 2 and n_words <= (MENU_ENTRY + 1) * (separators + 1):
        return "navigation"
    if n_words <= PHRASE_LINE and PHRASES.search(line.lower()):
        return "boilerplate"
    if (len(line.translate(None, NO_SYMBOLS)) > SYMBOLS_PER_WORD * n_words or line.count(b"!") > max(1, EXCLAMATIONS_PER_WORD * n_words)
            or (n_words < SHORT_LINE and not SENTENCE_END.search(line))):
        return "punctuation"
    return None


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in windows of ``window`` words that occur at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids
    for k in range(1, window):  # number the windows of k + 1 words by those of k words and the word after
        windows = pd.factorize(windows[:-1] * len(words) + ids[k:])[0]
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:len(again) + k] |= again
    return int(covered.sum())


def judged_text(text: bytes) -> tuple[int, int, int, int, int, int, bytes]:
    """Words, their characters, symbols, repeated lines, repeated words, characters lost with bad lines, and the lines left."""
    words, seen, lost, n_repeated, left = text.split(), set(), 0, 0, []
    for line in text.split(b"\n"):
        own = line.split()
        again = bool(own) and line in seen
        if own:
            seen.add(line)
            n_repeated += again
        if own and (again or line_fault(line, len(own))):
            lost += sum(len(w.translate(None, CONTINUATION)) for w in own)
        else:
            left.append(line)
    size = len(b"".join(words).translate(None, CONTINUATION))
    return len(words), size, len(text.translate(None, NO_SYMBOLS)), n_repeated, repeated_words(words), lost, b"\n".join(left)


def clean_lines(docs: DataFrame, text_col: str, keep: list[str], min_words: int = 50, max_repeated: float = 0.5,
                max_lost: float = 0.5) -> DataFrame:
    """The ``keep`` columns with measures of each text, ``cleaned_text`` and whether the document is ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one) and ``n_repeat_words`` (words in 3-word windows that occur
    again) describe the whole text; ``lost_share`` is the share of its word characters on lines that
    fail a rule. ``base_failed`` marks texts of under ``min_words`` words, or with over
    ``max_repeated`` of them repeated; others are kept if they lose at most ``max_lost``.
    Null and blank texts have no words and are not kept. Repeated rows are judged alike.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars"]

    def compute(texts):
        judged = [judged_text(t or b"") for t in texts]
        columns = list(zip(*judged)) if judged else [()] * (len(counts) + 1)
        return [*columns[:-1], [t.decode("utf-8", "replace") for t in columns[-1]]]

    added = ["lost_share", "base_failed", "kept"]
    measured = map_texts(docs, text_col, {**dict.fromkeys(counts, "long"), "cleaned_text": "string"}, compute, without(keep, added))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeated)
    share = F.when(F.col("word_chars") > 0, F.col("lost_chars") / F.col("word_chars")).otherwise(0.0)
    return measured.withColumns({"lost_share": share, "base_failed": failed}).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)).drop("lost_chars")
