"""Find credentials in texts.

A keyword automaton runs over each text once. Patterns are tried only where a
keyword stands, anchored at it. Token formats that embed a checksum are kept
only if it is right.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tradebook.llm.texts import map_texts

# Kinds of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

# Patterns by keyword, with the kind, the group that must be long enough and its least length.
ASSIGNED = (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                       re.IGNORECASE | re.ASCII), "assign", 2, 12)
ACCESS_KEY = (re.compile(r"AKIA[A-Z0-9]+"), "access", 0, 18)
CHECKED_TOKEN = r"([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"
GITHUB_TOKEN = (re.compile("gh[pousr]_" + CHECKED_TOKEN), "github", 0, 40)
NPM_TOKEN = (re.compile("npm_" + CHECKED_TOKEN), "npm", 0, 40)
KEYWORDS = {
    "password": ASSIGNED, "passwd": ASSIGNED, "secret": ASSIGNED, "token": ASSIGNED, "apikey": ASSIGNED,
    "api_key": ASSIGNED, "akia": ACCESS_KEY, "ghp_": GITHUB_TOKEN, "gho_": GITHUB_TOKEN, "ghu_": GITHUB_TOKEN,
    "ghs_": GITHUB_TOKEN, "ghr_": GITHUB_TOKEN, "npm_": NPM_TOKEN,
}
HEX_DIGITS = b"0123456789abcdef"
LEAST_HEX = 16
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def checksum_holds(body: str, digits: str) -> bool:
    """Whether ``digits`` is the CRC-32 of ``body`` in base 62."""
    value = 0
    for d in digits:
        value = value * 62 + BASE62.index(d)
    return value == zlib.crc32(body.encode())


class SecretScanner:
    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        for word, rule in KEYWORDS.items():
            self.automaton.add_word(word, (len(word), rule))
        self.automaton.make_automaton()
        self.digits = bytes(49 if b in HEX_DIGITS else 48 for b in range(256))

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of each secret, in code points, ordered by start and kind."""
        raw = text.encode()
        found, free = [], dict.fromkeys(KINDS, 0)
        # Lower case for ASCII letters alone keeps every position.
        for last, (length, (pattern, kind, group, least)) in self.automaton.iter(raw.lower().decode()):
            start = last + 1 - length
            if start >= free[kind] and (match := pattern.match(text, start)):
                free[kind] = match.end()
                if len(match[group]) >= least and (kind not in ("github", "npm") or checksum_holds(match[1], match[2])):
                    found.append((kind, start, match.end()))
        found += self.hex_runs(raw)
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    def hex_runs(self, raw: bytes) -> list[tuple[str, int, int]]:
        """Hex strings have no keyword: their anchor is a run of digits of the least length."""
        marks = raw.translate(self.digits)
        runs, start, passed, chars = [], marks.find(b"1" * LEAST_HEX), 0, 0
        while start >= 0:
            end = marks.find(b"0", start)
            end = len(raw) if end < 0 else end
            chars += len(raw[passed:start].decode())
            runs.append(("hex", chars, chars + end - start))
            chars, passed = chars + end - start, end
            start = marks.find(b"1" * LEAST_HEX, end)
        return runs

    def redact(self, text: str) -> str:
        """``text`` with every secret replaced by its kind in angle brackets; overlapping ones by the first kind."""
        parts, done = [], 0
        for kind, start, end in self.spans(text):
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row: kind, start and end (exclusive) of each secret in code points.

    Kinds are ``assign`` (a password, token or key given a value), ``access``
    (access key ids), ``hex`` (long hex strings), and ``github`` and ``npm``
    (tokens whose checksum is right). Spans of different kinds may overlap. Null
    and empty texts have no spans. Repeated rows and null ids are each returned.
    """
    def make():
        scanner = SecretScanner()
        return lambda texts: [[[{"kind": k, "start": a, "end": b} for k, a, b in scanner.spans(t)] for t in texts]]

    return map_texts(docs, make, [StructField("spans", SPANS)])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind, and ``n_chars`` brought up to date.

    All rows stay, in the same columns. A null text stays null.
    """
    kept = [c for c in docs.columns if c != "text"]
    marked = docs.withColumn("__no_text", F.col("text").isNull())

    def make():
        scanner = SecretScanner()
        return lambda texts: [[scanner.redact(t) for t in texts]]

    clean = map_texts(marked, make, [StructField("text", StringType())], keep=[*kept, "__no_text"])
    clean = clean.withColumn("text", F.when(~F.col("__no_text"), F.col("text")))
    if "n_chars" in kept:
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
