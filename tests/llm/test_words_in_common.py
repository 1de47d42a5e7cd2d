"""Fingerprints, repeated runs and collocations against plain versions of themselves.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tillroll.llm import periodic_runs, phrases, queries, simhash_dedup
from tillroll.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, fingerprint string, n int, runs string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["alpha", "Beta", "gamma", "delta", "eps", "é", "x9", "of", "the"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(80)]
    texts += [text + " end" for text in texts[:20]] + texts[:10]
    texts += ["of the. of the, the of\nThe OF" * 20, "a b " * 2000, "one\ttwo  three", "Word", None, None, "", " \t\n", "?!."]
    table = [(i, text, rng.choice(["en", "de", None]), "old", None, None) for i, text in enumerate(texts)]
    return table + table[:4] + [(None, "no id here", "en", None, 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def plain_simhash(text, words):
    tokens = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id reachable from each over values that differ in two bits at most."""
    root = {i: i for i in prints}
    while True:
        step = {a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
        if step == root:
            return root
        root = step


def test_simhash_groups_match_all_pairs(docs, rows):
    prints = {row[0]: plain_simhash(row[1], 3) for row in rows if row[0] is not None}
    root = components(prints)
    got = simhash_dedup.simhash_duplicates(docs, words=3).select(
        "doc_id", simhash_dedup.hex_digits("fingerprint").alias("f"), "component_id").collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.f, r.component_id) for r in got if r.doc_id is not None} == {
        i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert simhash_dedup.simhash_duplicates(docs.limit(0)).count() == 0


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 64, size=500, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64) for _ in range(3)]
    values = np.unique(np.concatenate((values, values[:200] ^ flips[0], values[:200] ^ flips[0] ^ flips[1] ^ flips[2])))
    left, right = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    assert set(zip(*map(list, simhash_dedup.close_pairs(values)))) == set(zip(left, right))


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(4)
    # All share 40 bits, so that one key holds them all.
    values = [0x12345678AB000000 | rng.getrandbits(24) for _ in range(900)]
    values += [value ^ 1 << rng.randrange(24) ^ 1 << rng.randrange(24) for value in values[:300]]
    prints = {i: value for i, value in enumerate(sorted(set(values)))}
    table = spark.createDataFrame([(value,) for value in prints.values()], "fingerprint long")
    links = simhash_dedup.similar_fingerprints(table, crowd=50).collect()
    place = {value: i for i, value in prints.items()}
    root = {i: i for i in prints}
    for _ in range(50):
        for a, b in links:
            assert (a ^ b).bit_count() <= 2
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == components(prints)


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(least, 3 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, size):
    letters, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < size:
        unit = rng.choices(range(letters), k=rng.randrange(1, 14))
        words += (unit * 9)[:rng.randrange(1, 9 * len(unit))]
    return [b"w%d" % word for word in words]


def test_runs_match_a_scan_however_words_arrive():
    rng = random.Random(2)
    for turn in range(120):
        words, least = repetitive(rng, rng.randrange(300)), rng.choice([3, 9, 24, 30])
        hashes, catcher, at = word_hashes(words), periodic_runs.RunCatcher(least), 0
        while at < len(words):
            step = 1 if turn % 3 == 0 else rng.randrange(1, 200)
            catcher.append(hashes[at:at + step])
            at += step
            if turn % 20 == 0:
                assert sorted(map(tuple, catcher.runs().tolist())) == plain_runs(words[:at], least)
        assert sorted(map(tuple, catcher.runs().tolist())) == plain_runs(words, least)


def test_runs_of_documents(docs, rows, spark):
    rng = random.Random(12)
    made = [(1000 + i, b" ".join(repetitive(rng, 200)).decode(), None, None, None, None) for i in range(40)]
    table = docs.union(spark.createDataFrame(made, SCHEMA))
    got = {r.doc_id: r.f for r in table.select("doc_id", periodic_runs.find_runs(table).alias("f")).collect()}
    for doc_id, text, *_ in rows + made:
        words, dropped = split(text), set()
        runs = plain_runs(words, 24)
        for start, length, period in runs:
            dropped.update(range(start + period, start + length))
        assert sorted(map(tuple, got[doc_id].runs)) == runs
        assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    report = {r.doc_id: r for r in queries.repeated_word_runs(table).collect()}
    assert report[4].n_runs == len(got[4].runs)
    for doc_id in (row[0] for row in made):
        most = max(got[doc_id].runs, key=lambda r: (r.length / r.period, -r.start, -r.period), default=(None,) * 3)
        assert (report[doc_id].start, report[doc_id].length, report[doc_id].period) == tuple(most)
    assert queries.repeated_word_runs(docs.limit(0)).count() == 0


def plain_collocations(rows, least, cover, top):
    uses, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                uses[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, counts in uses.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        held = {p[i:i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= cover * candidates[p[i:i + n]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in held:
                score, cut = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("bits", [63, 13])  # with 13 bits, many phrases share a fingerprint
def test_collocations_match_plain_counts(docs, rows, bits):
    expected = plain_collocations(rows, 12, 80, 60)
    assert len(expected) > 100
    assert sorted(map(tuple, phrases.collocations(docs, top=60, least=12, bits=bits).collect())) == expected


def test_a_phrase_like_the_name_of_a_language(spark):
    texts = [(1, "en es en es", "en"), (2, "en es en es", "es")]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = {(r.lang, r.phrase): r.uses for r in phrases.frequent_phrases(table, longest=1, least=1).collect()}
    assert got == {(lang, word): 2 if word else 4 for lang in ("en", "es") for word in ("en", "es", "")}


def test_no_collocations_without_text(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("text is null")).count() == 0
