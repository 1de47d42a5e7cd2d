"""Toxicity by nearest labelled examples.

Texts are TF-IDF vectors over terms that are markedly more frequent in toxic
examples: whole words and word beginnings, so that a stem's forms count alike.  The
examples lie in an inverted index cut into blocks; each block knows its largest
weight for every term.  That bounds the cosine any example in it can reach, so
blocks that cannot hold a nearer one are skipped and the neighbours are exact.
Their votes, weighted by cosine, give the score, and they are its evidence.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.session import ship_code_with_tasks

PREFIXES = (4, 5, 6)  # characters of a word beginning
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def word_terms(word: str) -> set[str]:
    """The word itself and its beginnings, which end in a star."""
    return {word} | {word[:n] + "*" for n in PREFIXES if len(word) >= n}


def count_words(text: str | None) -> Counter[bytes]:
    return Counter((text or "").encode("utf-8", "replace").translate(_LETTERS).split())


class ExampleIndex:
    """Labelled examples as (id, toxic, weight, term counts), searched by exact cosine."""

    def __init__(self, examples: list[tuple], neighbours: int = 15, block: int = 64):
        self.neighbours = neighbours
        filled = sorted((e for e in examples if e[3]), key=lambda e: sorted(e[3]))  # alike ones share blocks
        self.ids, self.toxic, self.weight = (np.array([e[i] for e in filled]) for i in range(3))
        found = Counter(t for e in filled for t in e[3])
        self.idf = {t: math.log(1 + len(examples) / n) for t, n in found.items()}
        empty = [e for e in examples if not e[3]]
        total = sum(e[2] for e in empty)
        self.without_terms = sum(e[1] * e[2] for e in empty) / total if total else 0.0
        self.blocks = -(-len(filled) // block)
        self.block = block
        lists = defaultdict(lambda: ([], []))
        for i, example in enumerate(filled):
            for term, value in self.vector(example[3]).items():
                ids, values = lists[term, i // block]
                ids.append(i % block)
                values.append(value)
        self.postings = {key: (np.array(ids), np.array(values)) for key, (ids, values) in lists.items()}
        self.largest = {t: np.zeros(self.blocks) for t in self.idf}
        for (term, b), (_, values) in self.postings.items():
            self.largest[term][b] = values.max()

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        values = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        length = math.sqrt(sum(v * v for v in values.values()))
        return {t: v / length for t, v in values.items()}

    def nearest(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, nearest first; ties go to the earlier one."""
        query = self.vector(counts)
        ids, cosines = np.zeros(0, dtype=int), np.zeros(0)
        if not query:
            return ids, cosines
        bounds = sum(value * self.largest[term] for term, value in query.items())
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(ids) == self.neighbours and bounds[b] < cosines[-1] - 1e-9:
                break
            scores = np.zeros(self.block)
            for term, value in query.items():
                if (term, b) in self.postings:
                    members, values = self.postings[term, b]
                    scores[members] += value * values
            some = np.flatnonzero(scores)
            ids = np.concatenate((ids, some + b * self.block))
            cosines = np.concatenate((cosines, scores[some]))
            order = np.lexsort((ids, -cosines))[:self.neighbours]
            ids, cosines = ids[order], cosines[order]
        return ids, cosines

    def score(self, counts: dict[str, int]) -> tuple[float, list[dict]]:
        ids, cosines = self.nearest(counts)
        if not len(ids):
            return self.without_terms, []
        votes = cosines * self.weight[ids]
        evidence = [{"example": int(self.ids[i]), "cosine": float(c), "toxic": int(self.toxic[i])}
                    for i, c in zip(ids[:3], cosines[:3])]
        return min(1.0, float((votes * self.toxic[ids]).sum() / votes.sum())), evidence


class TermCounter:
    """Counts a text's selected terms; remembers which words have any."""

    def __init__(self, terms: set[str], most_words: int = 500_000):
        self.terms, self.most_words, self.known = terms, most_words, {}

    def count(self, text: str | None) -> dict[str, int]:
        found: Counter[str] = Counter()
        for word, n in count_words(text).items():
            terms = self.known.get(word)
            if terms is None:
                if len(self.known) >= self.most_words:
                    self.known.clear()
                terms = self.known[word] = tuple(word_terms(word.decode("utf-8", "replace")) & self.terms)
            for term in terms:
                found[term] += n
        return found


def copy_sketch(texts: pd.Series) -> pd.Series:
    """The smallest hash of four neighbouring words, which copies mostly share."""
    found = []
    for text in texts:
        words = (text or "").lower().split()
        runs = (" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3)))
        found.append(min(map(xxhash.xxh64_intdigest, runs)) >> 1)
    return pd.Series(found, dtype="int64")


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2500, most_terms: int = 2000,
                   least_chi2: float = 25.0, least_lift: float = 8.0) -> tuple[set[str], list[tuple]]:
    """Choose the terms, and the examples for an ExampleIndex, from ``per_label`` texts with either label.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null).
    Near copies among them count once, or every word of a much-copied toxic text
    would look toxic.  A term must differ between the labels beyond chance
    (``least_chi2``) and be ``least_lift`` times as frequent in toxic texts.  Which rows are sampled depends only on their id.  Examples weigh as many
    rows as they stand for, so the sample's balance does not bias the scores.
    A document with several labels counts as toxic if one of them says so.
    """
    ship_code_with_tasks()
    known = stored(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
                   .agg(F.max("toxic").cast("int").alias("toxic")), "toxic-labels")
    totals = dict(known.groupBy("toxic").count().collect())
    sides = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
             for side in (0, 1)]
    chosen = F.broadcast(sides[0].union(sides[1]))  # at most twice per_label rows
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").withColumn(
        "sketch", F.pandas_udf(copy_sketch, "long")("text"))
    sample = stored(sample, "labelled-texts")
    first = sample.groupBy("toxic", "sketch").agg(F.min("doc_id").alias("doc_id"))
    sample = stored(sample.join(first, ["toxic", "sketch", "doc_id"], "left_semi"), "toxic-examples")

    def term_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.text, batch.toxic):
                found[toxic].update({t for word in count_words(text) for t in word_terms(word.decode("utf-8", "replace"))})
            yield pd.DataFrame([(t, found[0][t], found[1][t]) for t in found[0].keys() | found[1].keys()],
                               columns=["term", "clean", "toxic"])

    size = dict(sample.groupBy("toxic").count().collect())
    share = size.get(1, 0) / max(1, sum(size.values()))
    rows, expected = F.col("clean") + F.col("toxic"), (F.col("clean") + F.col("toxic")) * F.lit(share)
    lifted = F.col("toxic") * F.lit(size.get(0, 0)) >= F.col("clean") * F.lit(least_lift * size.get(1, 0))
    chi2 = F.pow(F.col("toxic") - expected, 2) / (expected * F.lit(1 - share))
    terms = set() if share in (0, 1) else {row.term for row in (
        sample.mapInPandas(term_rows, "term string, clean long, toxic long").groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((rows >= 3) & lifted & (chi2 >= least_chi2)).orderBy(chi2.desc(), "term").limit(most_terms).collect())}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter(terms)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "toxic": batch.toxic,
                                "counts": [list(counter.count(t).items()) for t in batch.text]})

    examples = [(row.doc_id, row.toxic, totals[row.toxic] / size[row.toxic], dict(row.counts)) for row in
                sample.mapInPandas(vectors, "doc_id long, toxic int, counts array<struct<term: string, n: long>>")
                .orderBy("doc_id").collect()]
    return terms, examples


def score_toxicity(docs: DataFrame, terms: set[str], examples: list[tuple], text_col: str = "text") -> Column:
    """A struct column: ``score`` (0 to 1) and ``evidence``, the three nearest examples.

    A text with none of the terms, empty and null ones included, has no
    neighbours; it gets the toxic share of the examples without any.
    """
    ship_code_with_tasks()
    model = docs.sparkSession.sparkContext.broadcast((terms, examples))  # bounded by the sample

    @F.pandas_udf("score double, evidence array<struct<example: long, cosine: double, toxic: int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms, examples = model.value
        counter, index = TermCounter(terms), ExampleIndex(examples)
        for batch in batches:
            yield pd.DataFrame([index.score(counter.count(text)) for text in batch], columns=["score", "evidence"])

    return scored(docs[text_col])
