"""Finding credentials in text by patterns and by sliding-window entropy.

Three patterns find assignments, access keys and long hexadecimal strings.  A
window then slides over every long unbroken string: symbol counts are updated
as it moves, and where the Shannon entropy of the window is too high for the
string's character class, the string is reported.  Keys of one letter case reach
less entropy than others, as do slugs and paths; so such keys are looked for between
separators, where slugs and paths hold only short words.  An allow-list suppresses
strings that are random by design, such as UUIDs, and plain sequences.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
_KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Entropy in bits per symbol from which a window counts as random, per character class.
THRESHOLDS = {"hexadecimal": 3.0, "one case": 3.5, "mixed": 3.85}
_UNSEPARATED = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)
_NUMBERED_WORDS = re.compile(r"[A-Za-z]+[0-9]+")
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r".*(?:0123456789|abcdefghij|ABCDEFGHIJ).*",
)
# Words inside paths, slugs and names in mixed case.  Random strings hold few such runs.
_WORD = re.compile(r"[A-Za-z][a-z]{2,}")
_WORDING = 0.6
_TERM = [0.0, 0.0] + [n * math.log2(n) for n in range(2, WINDOW + 1)]


def character_class(candidate: str) -> str | None:
    """The class that sets the threshold; None if a string is plainly wording.

    A string of one letter case without digits, or of digits alone, is no secret.
    """
    digits = any(c.isdigit() for c in candidate)
    if digits and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", candidate):
        return None if candidate.isdigit() else "hexadecimal"
    cases = (candidate.lower() != candidate) + (candidate[1:].upper() != candidate[1:])
    if digits + cases < 2 or not digits and candidate[1:].islower():
        return None
    if cases == 1 and candidate.isalnum() and not _NUMBERED_WORDS.fullmatch(candidate):
        return "one case"
    return "mixed"


def highest_entropy(candidate: str) -> float:
    """Largest Shannon entropy of any window, from counts updated as it slides."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, symbol in enumerate(candidate):
        n = counts.get(symbol, 0)
        counts[symbol] = n + 1
        total += _TERM[min(n + 1, WINDOW)] - _TERM[n]
        if i >= WINDOW - 1:
            best = max(best, math.log2(WINDOW) - total / WINDOW)
            gone = candidate[i - WINDOW + 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    return best


def is_wording(candidate: str) -> bool:
    """Whether most letters and digits of a string belong to words, as in a path or a name in mixed case."""
    return sum(map(len, _WORD.findall(candidate))) >= _WORDING * sum(map(str.isalnum, candidate))


def looks_random(candidate: str) -> bool:
    """Whether the string, or a key of one letter case between its separators, has too much entropy."""
    kind = character_class(candidate)
    if kind and highest_entropy(candidate) >= THRESHOLDS[kind] and not (kind == "mixed" and is_wording(candidate)):
        return True
    return any(part != candidate and character_class(part) == "one case"
               and highest_entropy(part) >= THRESHOLDS["one case"] for part in _UNSEPARATED.findall(candidate))


def secret_spans(text: str | None, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding in code points, kinds numbered as in KINDS."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if not allowed.fullmatch(m[0]) and looks_random(m[0]):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(documents: DataFrame, allow_list: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Per document: ``doc_id`` and its findings, an array of ``kind, start, end``.

    Positions are code points, ends exclusive, ordered by start and then by
    kind.  A null or empty text has no findings.  ``allow_list`` holds patterns
    of whole strings that the entropy search leaves alone; findings of the
    three patterns are never suppressed.
    """
    allowed = re.compile("|".join(f"(?:{one})" for one in allow_list) or r"(?!)")

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[kind], "start": start, "end": end}
                           for start, kind, end in secret_spans(text, allowed)] for text in texts],
                         dtype=object)

    return documents.select("doc_id", spans("text").alias("spans"))
