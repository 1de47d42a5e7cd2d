"""Token counts by a finite-state transducer compiled from a subword vocabulary.

The encoding of a text's first characters is fixed by its last piece and the
encoding before that piece.  Adding a character can change only pieces that
reach back as far as some vocabulary piece could still grow.  So a finite state,
that stretch of text with the last piece and token count at each place in it,
decides the next state and by how much the count changes.  Transitions carry
that change; their sum is the number of tokens, and no tokens are built.

No piece continues past a space that follows another character, so the
transducer is back in its start state there.  Texts are cut into chunks at these
places.  Every chunk maps the start state to itself and adds its count, and the
maps of all chunks compose by a cumulative sum.

States are compiled when a text first needs them, and the tables are emptied
when they reach a size limit, which bounds memory and changes no count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_code_with_tasks

SPACE = "▁"  # stands for a space inside pieces
MAX_STATES = 400_000
MAX_CHUNKS = 400_000


def piece_scores(model_file: str) -> dict[str, float]:
    """The pieces of a byte-fallback BPE model that text can be merged into."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not any(kind(i) for kind in special)}


class TokenTransducer:
    """Counts the tokens of texts; a state is a dict from a character to (next state, change in count)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.growing = {piece[:n] for piece in scores for n in range(len(piece))}
        self.chunks: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.start = self.state("", (("", 0),))

    def state(self, tail: str, ends: tuple) -> dict:
        """tail: text that a piece may still continue; ends: last piece and count where one may have begun."""
        key = (tail, ends)
        if key not in self.states:
            self.states[key] = {"": key}
        return self.states[key]

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none are in the vocabulary."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stays(self, last: str, piece: str) -> bool:
        """Whether ``piece`` after ``last`` is how the two are encoded together."""
        key = (last, piece)
        if key not in self.stable:
            self.stable[key] = self.merged(last + piece) == [p for p in key if p]
        return self.stable[key]

    def compile(self, state: dict, char: str) -> tuple[dict, int]:
        tail, ends = state[""]
        if char not in self.scores:  # spelled out in bytes; nothing merges across it
            step = self.state("", (("", 0),)), len(char.encode("utf-8", "replace"))
        else:
            text = tail + char
            first = next(i for i in range(len(text))
                         if text[i:] in self.scores and self.stays(ends[i][0], text[i:]))
            change = ends[first][1] + 1
            keep = next(i for i in range(len(text) + 1) if text[i:] in self.growing)
            places = [*ends, (text[first:], change)]
            step = self.state(text[keep:], tuple(
                (places[i][0], places[i][1] - change) if text[i:] in self.growing else None
                for i in range(keep, len(places)))), change
        state[char] = step
        return step

    def run(self, chunk: str) -> int:
        state, total = self.start, 0
        for char in chunk:
            state, change = state.get(char) or self.compile(state, char)
            total += change
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.states) > MAX_STATES:
            self.reset()
        if len(self.chunks) > MAX_CHUNKS:
            self.chunks.clear()
        known, counts, ends = self.chunks, [], []
        for text in texts:
            if text:
                for chunk in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)):
                    n = known.get(chunk)
                    if n is None:
                        n = self.run(chunk)
                        if len(chunk) <= 64:
                            known[chunk] = n
                    counts.append(n)
            ends.append(len(counts))
        total = np.concatenate(([0], np.cumsum(np.array(counts, dtype=np.int64))))
        return np.diff(total[ends], prepend=0)


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", limit: int = 4096,
                 texts_at_once: int = 256) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``; the text column is left out.

    Counts are those of the model's own encoder without begin and end tokens.
    Special tokens written in a text are ordinary text.  Null counts as empty,
    with no tokens.  Columns that have the added names already are replaced.
    The model must leave texts as they are before it splits them (identity
    normalisation) and put a space in front.
    """
    ship_code_with_tasks()
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(model_file))  # one vocabulary

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = TokenTransducer(scores.value)
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [transducer.count(texts[i:i + texts_at_once]) for i in range(0, len(texts), texts_at_once)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="int64")

    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens", "over_limit")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(*others, F.octet_length(text).cast("bigint").alias("n_bytes"),
                          tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
