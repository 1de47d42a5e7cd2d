"""Secrets in text: known shapes, and random strings found by token efficiency.

A subword vocabulary spells ordinary words and identifiers in few tokens and
random strings in many.  A long run of key characters with few characters per
token is therefore reported as random, unless its shape is that of a content
digest or a UUID, which are public identifiers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_code_with_tasks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Long words and paths are candidates too; their token ratio tells them from random keys.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}  # MD5, SHA-1 and the SHA-2 family in hex
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A .tiktoken vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class SecretScanner:
    def __init__(self, ranks: dict[bytes, int], chars_per_token: float):
        self.encoding = tiktoken.Encoding("keys", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.chars_per_token = chars_per_token

    def is_random(self, run: str) -> bool:
        if UUID.fullmatch(run) or DIGEST.fullmatch(run) and len(run) in DIGEST_LENGTHS:
            return False
        if not re.search("[A-Za-z]", run):
            return False
        return len(run) < self.chars_per_token * len(self.encoding.encode_ordinary(run))

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) of every secret, in order."""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        known, i, covered = sorted(found), 0, 0
        for m in CANDIDATE.finditer(text):
            while i < len(known) and known[i][0] < m.end():
                covered = max(covered, known[i][2])
                i += 1
            if covered <= m.start() and self.is_random(m[0]):
                found.append((m.start(), 3, m.end()))
        return sorted(found)


def find_secrets(docs: DataFrame, vocabulary: str, chars_per_token: float = 2.2,
                 text_col: str = "text") -> Column:
    """An array column of (kind, start, end), in code points with the end exclusive, by start.

    Kinds: ``assign`` (a value of 6 or more characters given to a password,
    token or key), ``access`` (a cloud access key id), ``hex`` (24 or more hex
    digits) and ``random``, where no other kind lies.  The first three are found
    whatever their token ratio.  Null texts have none.
    """
    ship_code_with_tasks()
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))  # one vocabulary

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner(ranks.value, chars_per_token)
        for batch in batches:
            yield pd.Series([[{"kind": KINDS[kind], "start": start, "end": end}
                              for start, kind, end in scanner.scan(text or "")] for text in batch], dtype=object)

    return secrets(docs[text_col])
