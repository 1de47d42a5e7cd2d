"""Collocations: phrases whose words stand together more often than their parts do elsewhere.

Every n-gram gets a Rabin-Karp fingerprint from prefix polynomials over a whole
batch of texts.  The shuffle adds up fingerprints, each with a pointer to one text
that holds it; phrases are read from those texts only once they have proved
frequent.  A second fingerprint tells whether two phrases share the first; such
phrases are counted again by their words.

A phrase is as frequent as its rarest part at most.  So the words are counted
first, then the pairs of frequent words, then the longer phrases whose pairs are
all frequent.  The frequent parts reach the tasks as a bitmap of fixed size.  It
may let rare phrases through, which the counts then drop, but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import small_side, stored
from tillroll.llm.words import MIX, portions, word_hashes
from tillroll.session import ship_code_with_tasks

BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)  # odd, so they have inverses modulo 2**64
PIECE, TEXT = b"\xff", b"\xfe"  # ends of pieces and texts; neither byte is part of UTF-8
_BREAKS = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
ADDRESS_BITS = 27  # the bitmap of frequent parts takes 16 MB


class NGrams:
    """Fingerprints of all n-grams of some texts of one language.  None crosses a punctuation mark or a line."""

    def __init__(self, texts: list[bytes], lang: str, bits: int):
        marked = b" \xfe ".join(text.lower().translate(_BREAKS) for text in texts)
        self.words = marked.replace(PIECE, b" \xff ").split()
        self.bits = bits
        values = word_hashes([PIECE + lang.encode(), PIECE, TEXT, *self.words])
        self.lang, piece, text, self.values = values[0], values[1], values[2], values[3:]
        self.inside = (self.values != piece) & (self.values != text)
        self.text = np.cumsum(self.values == text)  # the number of each word's text
        self.polynomials = []
        for base in BASES:
            powers = np.ones((2, len(self.words) + 1), dtype=np.uint64)
            for row, factor in zip(powers, (base, pow(base, -1, 1 << 64))):
                row[1:] = factor
                np.multiply.accumulate(row, out=row)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values * powers[0, :-1], dtype=np.uint64)))
            self.polynomials.append((sums, powers[1]))

    def places(self, n: int) -> np.ndarray:
        """Where n words in a row stand in one piece of text.  The empty phrase stands before every word."""
        count = max(0, len(self.words) - max(n, 1) + 1)
        return np.flatnonzero(reduce(np.logical_and, (self.inside[i:i + count] for i in range(max(n, 1)))))

    def fingerprints(self, places: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of language, length and words, with ``bits`` bits."""
        return (self._mixed(places, n, 0) >> np.uint64(64 - self.bits)).astype(np.int64)

    def checks(self, places: np.ndarray, n: int) -> np.ndarray:
        """Second fingerprints, with 31 bits."""
        return (self._mixed(places, n, 1) >> np.uint64(33)).astype(np.int32)

    def _mixed(self, places: np.ndarray, n: int, which: int) -> np.ndarray:
        sums, inverse = self.polynomials[which]
        mixed = (sums[places + n] - sums[places]) * inverse[places] + self.lang + np.uint64(n)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return (mixed ^ (mixed >> np.uint64(29))) * MIX

    def phrase(self, place: int, n: int) -> str:
        return b" ".join(self.words[place:place + n]).decode()


def bitmap(found: DataFrame, bits: int) -> np.ndarray:
    """A set of fingerprints in a fixed size.  It may hold a few more than were put in."""
    address = min(bits, ADDRESS_BITS)
    place = F.shiftright("fingerprint", bits - address)
    cells = found.select(place.alias("place")).groupBy(F.shiftright("place", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("held")).toPandas()
    held = np.zeros(1 << max(0, address - 5), dtype=np.uint32)
    held[cells.cell.to_numpy(dtype=np.int64)] = cells.held.to_numpy(dtype=np.int64).astype(np.uint32)
    return held


def holds(held: np.ndarray, fingerprints: np.ndarray, bits: int) -> np.ndarray:
    place = fingerprints >> max(0, bits - ADDRESS_BITS)
    return held[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1) == 1


def by_lang(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Portions of texts of one language, with their keys."""
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            keys = rows.text_key.to_numpy()
            for portion in portions(rows.text):
                yield lang, keys[:len(portion)], portion
                keys = keys[len(portion):]


def frequent(docs: DataFrame, orders: list[int], parts: np.ndarray | None, part: int, least: int, bits: int) -> DataFrame:
    """Fingerprints of n-grams that occur ``least`` times or more, each with a text that holds it.

    N-grams are left out if one of their parts, ``part`` words long, is not in ``parts``.
    ``same`` is false where different phrases share a fingerprint.
    """
    known = docs.sparkSession.sparkContext.broadcast(parts)  # a bitmap of fixed size

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, keys, texts in by_lang(batches):
            grams = NGrams(texts, lang, bits)
            if known.value is not None:
                kept = np.zeros(len(grams.words) + 1, dtype=bool)
                places = grams.places(part)
                kept[places] = holds(known.value, grams.fingerprints(places, part), bits)
            for n in orders:
                places = grams.places(n)
                if known.value is not None:
                    places = places[reduce(np.logical_and, (kept[places + i] for i in range(n - part + 1)))]
                if not len(places):
                    continue
                found = grams.fingerprints(places, n)
                order = np.argsort(found)
                found, places = found[order], places[order]
                first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
                check = grams.checks(places, n)
                yield pd.DataFrame({
                    "fingerprint": found[first], "uses": np.diff(np.append(first, len(found))),
                    "low": np.minimum.reduceat(check, first), "high": np.maximum.reduceat(check, first),
                    "text_key": keys[grams.text[places[first]]]})

    rows = docs.mapInPandas(count, "fingerprint long, uses long, low int, high int, text_key long")
    total = rows.groupBy("fingerprint").agg(
        F.sum("uses").alias("uses"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("text_key").alias("text_key")).where(F.col("uses") >= least)
    return stored(total.select("fingerprint", "uses", "text_key", F.col("low").alias("check"), (F.col("low") == F.col("high")).alias("same")),
                  "frequent-fingerprints")


def spelled(docs: DataFrame, found: DataFrame, longest: int, bits: int) -> DataFrame:
    """(lang, n, phrase, uses) of fingerprints that stand for one phrase, read from the texts they point to."""
    wanted = stored(found.groupBy("text_key").agg(
        F.collect_list(F.struct("fingerprint", "check", "uses")).alias("wanted")), "pointers")
    texts = docs.join(small_side(stored(wanted.select("text_key"), "pointed-texts")), "text_key", "left_semi")
    texts = stored(texts, "phrase-texts").dropDuplicates(["text_key"]).join(wanted, "text_key")

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text, wanted in zip(batch.lang, batch.text, batch.wanted):
                uses = {item["fingerprint"]: (item["check"], item["uses"]) for item in wanted}
                grams = NGrams([text.encode()], lang, bits)
                for n in range(longest + 1):
                    places = grams.places(n)
                    prints = grams.fingerprints(places, n)
                    met = np.isin(prints, list(uses))
                    # A rare phrase of the text may share the fingerprint, but not the check as well.
                    found = {key: at for at, key, check in zip(
                        places[met].tolist(), prints[met].tolist(), grams.checks(places[met], n).tolist())
                        if check == uses[key][0]}
                    rows += [(lang, n, grams.phrase(at, n), uses[key][1]) for key, at in found.items()]
            yield pd.DataFrame(rows, columns=["lang", "n", "phrase", "uses"])

    return texts.select("lang", "text", "wanted").mapInPandas(spell, "lang string, n int, phrase string, uses long")


def recounted(docs: DataFrame, shared: DataFrame, longest: int, least: int, bits: int) -> DataFrame:
    """(lang, n, phrase, uses) of the frequent phrases among those that share a fingerprint, counted by their words."""
    known = docs.sparkSession.sparkContext.broadcast(bitmap(shared, bits))  # of fixed size

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, _, texts in by_lang(batches):
            grams = NGrams(texts, lang, bits)
            for n in range(longest + 1):
                places = grams.places(n)
                prints = grams.fingerprints(places, n)
                met = holds(known.value, prints, bits)
                phrases = pd.Series([grams.phrase(place, n) for place in places[met]], dtype=object)
                yield pd.DataFrame({"fingerprint": prints[met], "n": n, "phrase": phrases}).assign(
                    lang=pd.Series([lang] * len(phrases), dtype=object))

    rows = docs.mapInPandas(count, "fingerprint long, lang string, n int, phrase string")
    total = rows.groupBy("fingerprint", "lang", "n", "phrase").agg(F.count(F.lit(1)).alias("uses"))
    return total.where(F.col("uses") >= least).join(shared, "fingerprint", "left_semi").drop("fingerprint")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, bits: int = 63) -> DataFrame:
    """(lang, n, phrase, uses) of all phrases of up to ``longest`` words with ``least`` uses or more in a language.

    Texts are lower-cased (A-Z) and cut at punctuation marks and lines; words are
    split at spaces and tabs.  Overlapping uses count.  The empty phrase counts
    the words of the language.  Null languages count as ``und``, null texts as empty.
    """
    ship_code_with_tasks()
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("lang", "text"))
    found = frequent(docs, [0, 1], None, 1, least, bits)
    parts = found
    for part, orders in ((1, [2]), (2, list(range(3, longest + 1)))):
        parts = frequent(docs, orders, bitmap(parts, bits), part, least, bits)
        found = found.union(parts)
    # Phrases of different lengths can share a fingerprint as well.
    found = stored(found.groupBy("fingerprint").agg(
        F.min("text_key").alias("text_key"), F.sum("uses").alias("uses"), F.min("check").alias("check"),
        (F.min("same") & (F.count(F.lit(1)) == 1)).alias("same")), "all-fingerprints")
    phrases = spelled(docs, found.where("same"), longest, bits)
    shared = found.where("not same").select("fingerprint")
    if not shared.isEmpty():
        phrases = phrases.union(recounted(docs, stored(shared, "shared-fingerprints"), longest, least, bits))
    return stored(phrases, "frequent-phrases")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, cover: int = 80,
                 bits: int = 63) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how firmly they hold together.

    A phrase with ``a`` uses is cut in two where that gives the lowest score,
    2,000,000 a / (l + r) rounded down, with ``l`` and ``r`` uses of its first and
    second part; the first such cut counts.  Phrases are left out if a longer one
    that holds them has at least ``cover`` percent of their uses.  ``n`` is the
    number of words of the language.  Ties in score go to the phrase with more
    uses, then by the bytes of the phrase.  An empty table gives no rows.
    """
    phrases = frequent_phrases(docs, longest, least, bits)
    words = phrases.select("lang", "phrase", "n", "uses", F.split("phrase", " ", -1).alias("words"))

    def part(first: str, count: str) -> str:
        return f"array_join(slice(words, {first}, {count}), ' ')"

    cuts = words.where("n > 1").select("lang", "phrase", F.col("uses").alias("a"), "words", "n",
                                       F.explode(F.expr("sequence(1, n - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr(part("1", "cut")).alias("left"),
                       F.expr(part("cut + 1", "n - cut")).alias("right"))
    for side, uses in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("uses").alias(uses)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    inner = words.where("n > 2").select("lang", "uses", "words", "n", F.explode(F.expr("sequence(2, n - 1)")).alias("size"))
    inner = inner.select("lang", "uses", "words", "size", F.explode(F.expr("sequence(1, n - size + 1)")).alias("first"))
    held = inner.groupBy("lang", F.expr(part("first", "size")).alias("phrase")).agg(F.max("uses").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {cover} * cast(a as decimal(20, 0))")
    kept = scored.join(held, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    totals = phrases.where("n = 0").select("lang", F.col("uses").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
