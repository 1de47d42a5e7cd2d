"""Each corpus operator against a plain version of itself, on small tables with odd rows.

All texts, keys and labels here are made up for the tests.
"""

import hashlib
import inspect
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import (
    components, decontamination, exact_dedup, importance, language_id, mixing, near_dedup, secret_scan, sharding,
    token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, row string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "eps", "zeta", "eta", "Theta", "iota", "kappa", "é", "x9"]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(60)]
    texts = base + base[:15] + base[:3] * 4
    for text in base[15:40]:  # near copies
        parts = text.split()
        parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(" ".join(parts))
    texts += [None, None, "", " ", "\t\n", "a  b\tc", "a b c", "!!! ???", "word " * 30_000]
    table = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None]), None, "old", None)
             for i, t in enumerate(texts)]
    return table + table[:5] + [(None, "no id", "en", "s1", 1, None, None)]  # repeated rows, and no id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_grouping_by_text(docs, rows, empty):
    same = {}
    for doc_id, text, *_ in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = {i: (min(ids), len(ids)) for ids in same.values() for i in ids if i is not None}
    found = exact_dedup.exact_duplicates(docs)
    got = found.collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got if r.doc_id is not None} == expected
    assert sum(r.kept for r in got) == len(same)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    again = exact_dedup.exact_duplicates(docs.withColumns({"kept": F.lit("old"), "keep_id": F.lit(1), "group_size": F.lit(2)}))
    assert again.count() == len(rows) and dict(again.dtypes)["kept"] == "boolean"


def test_shards_are_even_and_slots_gapless(docs, rows, empty):
    got = sharding.assign_shards(docs, 8).select("doc_id", "shard", "slot").collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert len(got) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(found == list(range(len(found))) for found in slots.values())
    assert sharding.assign_shards(empty, 8).count() == 0


def test_a_new_shard_moves_few_rows(spark):
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(ids, 8).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(ids, 9).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)  # dealing anew would move 8 of 9


def test_poisson_steps_invert_the_distribution():
    for rate in (0.3, 4.0, 900.0):
        first, steps = mixing.poisson_steps(rate)
        draws = first + np.searchsorted(steps, np.random.default_rng(1).random(40_000))
        assert abs(draws.mean() - rate) < 0.05 * rate and abs(draws.var() - rate) < 0.1 * rate


def test_mixing_reaches_the_target_weights(spark, docs, empty):
    table = spark.range(20_000).selectExpr("id doc_id", "'same size' text", "if(id % 10 = 0, 'rare', 'common') source")
    got = dict(mixing.mix_sources(table, {"rare": 1.0, "common": 1.0}).groupBy("source").count().collect())
    assert all(abs(n - 10_000) < 600 for n in got.values()) and len(got) == 2
    first, again = (sorted(map(str, mixing.mix_sources(docs).select("doc_id", "copy").collect())) for _ in range(2))
    assert first == again
    assert mixing.mix_sources(empty).count() == 0


def test_token_counts_equal_the_library(docs, rows, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model).collect()}
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or ""))
        assert got[doc_id] == (len((text or "").encode()), n, n > 4096)
    assert token_counts.count_tokens(empty, model).count() == 0
    rng = random.Random(3)
    texts = ["".join(rng.choices("aabenthio  \n▁.19é日😀<s>", k=rng.randrange(50))) for _ in range(1500)]
    transducer = token_counts.TokenTransducer(token_counts.piece_scores(model))
    assert transducer.count(texts).tolist() == [len(x) for x in library.encode(texts)]


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets if i is not None}
    for _ in range(10):
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicates(docs, words=4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), root[i]) for i in root}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_a_middle_text_numbered_last_links_its_neighbours(spark):
    """The outer texts of each chain share no key, and the middle one comes after both."""
    shingler, chains = near_dedup.Shingler(1), []
    keys = lambda s: {(a, b) for bands in [near_dedup.band_keys(s)] for a in bands[:8] for b in bands[8:]}
    seed = 0
    while len(chains) < 5:
        seed += 1
        # Two versions of a made-up text, each with 20 of its 200 words replaced: 0.82 from the text, 0.67 apart.
        middle = [f"w{seed}x{i}" for i in range(200)]
        texts = [" ".join(words) for words in (
            [f"a{w}" for w in middle[:20]] + middle[20:], middle, middle[:180] + [f"b{w}" for w in middle[180:]])]
        a, b, c = map(shingler, texts)
        places = [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in (a, b, c)]
        if places[1] == max(places) and not keys(a) & keys(c) and keys(a) & keys(b) and keys(b) & keys(c):
            chains.append(texts)
    rows = [(10 * i + j, text) for i, texts in enumerate(chains) for j, text in enumerate(texts)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 10 * 10 for i, _ in rows}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(10, 60)] + [(3, 5), (5, 4)], "a long, b long")
    got = dict(components.connected_components(links).collect())
    assert got == {i: 10 for i in range(10, 61)} | {3: 3, 4: 3, 5: 3}


def test_contamination_matches_a_scan(spark, docs, rows, empty):
    items = [("q1", rows[2][1]), ("q2", rows[7][1]), ("q2", rows[7][1]), ("short", "a b c"), ("none", None), (None, "a b")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    got = {r.doc_id: r for r in decontamination.contamination_report(docs, benchmark).collect()}
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names - {None}
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.contamination_report(empty, benchmark).count() == 0
    assert decontamination.contamination_report(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_near_matches_allow_other_order(spark):
    words = "one two three four five six seven eight nine ten".split()
    docs = spark.createDataFrame([(1, " ".join(words[::-1])), (2, " ".join(words[:9]))], "doc_id long, text string")
    item = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.near_items) for r in decontamination.contamination_report(docs, item).collect()}
    assert got == {1: (0, ["q"]), 2: (0, [])}


def test_near_matches_belong_to_their_own_document(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = ["a clean text", " ".join(words[::-1]), "another clean text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    item = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    got = {r.doc_id: r.near_items for r in decontamination.contamination_report(docs, item).collect()}
    assert got == {0: [], 1: ["q"], 2: []}


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(2)
    words = {"en": "the and house with river green their would".split(),
             "de": "der und haus mit fluss grün ihre würde".split()}
    made = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(200) for lang in [rng.choice(["en", "de"])]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.learn_languages(table.where("doc_id < 100"))
    got = table.where("doc_id >= 100").select("lang", language_id.identify_languages(table, model).alias("f"))
    assert got.where("lang != f.lang or not f.reliable").count() == 0
    odd = docs.where("text is null or text = '' or text = '!!! ???'")
    assert {r.f.lang for r in odd.select(language_id.identify_languages(odd, model).alias("f")).collect()} == {"und"}
    assert language_id.learn_languages(empty).samples == {}


def test_texts_in_an_unknown_language_are_not_reliable():
    rng = random.Random(8)
    # Three made-up languages of 300 words each; the model knows two.
    words = [["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(300)]
             for letters in ("etaoinshr", "enirstaudh", "aeiknlstouv")]
    write = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    model = language_id.LanguageModel({name: write(i, 8000).encode() for i, name in enumerate(["one", "two"])})
    compressors = model.compressors()
    least = inspect.signature(language_id.identify_languages).parameters["min_margin"].default
    reliable = lambda lang, n: sum(model.predict(write(lang, n), compressors)[2] >= least for _ in range(100))
    assert reliable(2, 100) <= 10
    assert reliable(0, 100) == reliable(1, 100) == 100
    assert reliable(0, 12) >= 95 and reliable(1, 12) >= 95


def test_secrets_are_found_and_digests_are_not():
    ranks = secret_scan.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    scan = secret_scan.SecretScanner(ranks, 2.2).scan
    # These keys are invented.
    assert scan("é Password: 'hunter22' x") == [(2, 0, 21)]
    assert scan("token=abc") == [] and scan("AKIA" + "A1" * 8) == [(0, 1, 20)]
    assert scan("x" + hashlib.md5(b"a").hexdigest()) == [(1, 2, 33)]
    assert scan("key qX7vT9zKp2LmW4rB8sNd here") == [(4, 3, 24)]
    assert scan("key qXkvTfzKpRLmWgrBnsNdhJ here") == [(4, 3, 26)]
    assert scan("see internationalization/configuration-overview") == []
    assert scan("a 123e4567-e89b-12d3-a456-426614174000") == []
    assert scan("D41D8CD98F00B204E9800998ECF8427E internationalization-2024-report") == []


def test_block_index_finds_the_nearest_examples():
    rng = random.Random(4)
    terms = [f"t{i}" for i in range(30)]
    draw = lambda: {t: rng.randrange(1, 4) for t in rng.sample(terms, rng.randrange(0, 6))}
    examples = [(i, i % 2, 1.0, draw()) for i in range(400)]
    index = toxicity.ExampleIndex(examples, neighbours=10, block=16)
    for query in (draw() for _ in range(50)):
        vector = index.vector(query) if query else {}
        cosines = sorted((sum(v * index.vector(e[3]).get(t, 0) for t, v in vector.items())
                          for e in examples if e[3]), reverse=True)[:10]
        assert np.allclose(index.nearest(query)[1], [c for c in cosines if c > 0])


def test_toxicity_of_held_out_texts(spark, docs):
    rng = random.Random(6)
    plain = [f"w{i}" for i in range(300)]
    made = [(i, " ".join(rng.sample(plain, 30) + ["nastyword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    terms, examples = toxicity.learn_toxicity(table, table.where("doc_id < 300"))
    got = table.where("doc_id >= 300").select("toxic", toxicity.score_toxicity(table, terms, examples).alias("f"))
    assert got.where("toxic != int(f.score >= 0.3)").count() == 0
    terms, examples = toxicity.learn_toxicity(docs, table.limit(0))
    assert docs.select(toxicity.score_toxicity(docs, terms, examples).alias("f")).where("f.score != 0").count() == 0


def test_resampling_prefers_texts_like_the_target(spark, empty):
    rng = random.Random(7)
    made = [(i, " ".join(rng.choices(["good", "fine", "clear"] if i % 2 else ["#$%", "@@", "~~"], k=20))) for i in range(200)]
    table = spark.createDataFrame(made + [(None, None)], "doc_id long, text string")
    target = table.where("doc_id % 2 = 1 and doc_id < 60").select("doc_id")
    got = importance.resample(table, target, keep=0.5).collect()
    assert sorted(r["rank"] for r in got) == list(range(201))
    assert sum(r.selected for r in got) == 100
    assert all(r.doc_id is None or r.doc_id % 2 for r in got if r.selected)
    assert importance.resample(empty, target, keep=0.5).count() == 0
