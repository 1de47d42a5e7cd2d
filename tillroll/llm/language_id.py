"""Language identification by compression.

For every language, a Zstandard dictionary of raw sample text is built.  A text
is compressed with each; the language whose dictionary leaves the fewest bytes
is chosen.  Where the two smallest sizes are about equal the answer is marked
as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_code_with_tasks

UNKNOWN = "und"
# Letters and the bytes of non-ASCII characters stay, white space becomes a space, the rest goes.
_SPACES = bytes(32 if b in b"\t\n\v\f\r-|_/" else b for b in range(256))
_DROPPED = bytes(b for b in range(128) if not chr(b).isalpha() and b not in b" \t\n\v\f\r-|_/")


def plain(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(_SPACES, _DROPPED)


@dataclass
class LanguageModel:
    """Sample text of each language, the most frequent language first."""

    samples: dict[str, bytes]
    level: int = 9
    block_bytes: int = 4096
    byte_scale: float = 2.0  # bytes of advantage that make a language e times likelier

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for sample in self.samples.values():
            data = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=self.level)
            found.append(zstandard.ZstdCompressor(dict_data=data, write_dict_id=False))
        return found

    def predict(self, text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[str, float, float]:
        """Language, score, and how much larger the next one's size is, as a share of the smallest."""
        if not text or not compressors or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0, 0.0
        # Blocks keep a long text from serving as its own dictionary.
        data, step = plain(text), self.block_bytes
        blocks = [data[i:i + step] for i in range(0, len(data), step)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        score = 1 / np.exp((sizes[best] - sizes) / self.byte_scale).sum()
        margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
        return list(self.samples)[best], float(score), margin


def learn_languages(docs: DataFrame, samples: int = 512, sample_chars: int = 160) -> LanguageModel:
    """Build the dictionaries from up to ``samples`` passages of each language in column ``lang``.

    The rows are dealt into that many groups by a hash of doc_id; each gives one
    passage of ``sample_chars`` from inside its text.  The sample is bounded
    by languages x samples, whatever the size of the table.  Rows without a
    language, id or text teach nothing.
    """
    group = F.pmod(F.xxhash64("doc_id"), F.lit(samples))
    chosen = (docs.where("lang is not null and doc_id is not null and text is not null")
              .groupBy("lang", group.alias("_group"))
              .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("_rows")))
    start = F.greatest(F.lit(1), F.floor(F.length("text") / 3).cast("int"))
    passages = docs.join(F.broadcast(chosen), ["lang", "doc_id"]).select(
        "lang", "_group", "_rows", F.substring("text", start, F.lit(sample_chars)).alias("passage"))
    rows = passages.dropDuplicates(["lang", "_group"]).toPandas().sort_values(["lang", "_group"])
    order = rows.groupby("lang")["_rows"].sum().sort_values(ascending=False, kind="stable").index
    return LanguageModel({lang: b" ".join(map(plain, rows.passage[rows.lang == lang])) for lang in order})


def identify_languages(docs: DataFrame, model: LanguageModel, min_margin: float = 0.05,
                       text_col: str = "text") -> Column:
    """A struct column: ``lang``, ``score`` (0 to 1), and ``reliable``, false where the margin is narrow.

    ``min_margin`` is a share of the compressed size.  Texts in a language that the
    model does not know compress about equally badly with all dictionaries, and
    mostly stay below it.  Null texts and those without a letter are
    ``und`` with score 0, as is everything when the model knows no language.
    Equal sizes go to the language with more training rows.
    """
    ship_code_with_tasks()

    @F.pandas_udf("lang string, score double, reliable boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for batch in batches:
            rows = [model.predict(text, compressors) for text in batch]
            yield pd.DataFrame([(lang, score, lang != UNKNOWN and margin >= min_margin)
                                for lang, score, margin in rows], columns=["lang", "score", "reliable"])

    return predicted(docs[text_col])
