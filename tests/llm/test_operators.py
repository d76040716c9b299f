"""Every corpus operator against brute force or a round trip, on small rows with odd cases.

All texts are made up for the tests, the credentials in them too.
"""

import base64
import hashlib
import json
import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gridlens.llm import (
    decontamination,
    folds,
    language_id,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secrets,
    segmentation,
    sharding,
    token_counts,
    toxicity,
)
from gridlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node int"


def words(n, seed, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = words(120, 1), words(50, 2)
    edited = base.split()
    edited[60] = "changed"
    rows = [None, "", " ", "one", "x" * 199, "ab" * 300, "é\n" * 250, base, base, " ".join(edited)]
    rows += [words(30, 3) + " " + passage + " " + words(30, 4), words(9, 5) + " " + passage]
    return rows + [words(40_000, 6), words(60, 7) + "\n\n" + words(60, 7), "!!! ??? ..."]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None, None, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def ranked(rows):
    return sorted(map(tuple, rows), key=repr)


def test_token_counts_equal_the_library(docs, empty, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = token_counts.count_tokens(docs, model).collect()
    source = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert ranked(got) == ranked((i, len(t.encode()), len(library.encode(t))) for i, t in source)
    assert token_counts.count_tokens(empty, model).count() == 0
    counter = token_counts.PretokenCounter(model)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(" ab\n\t　.<>s/é▁１ﬁ​the\0", k=rng.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text)), repr(text)


def test_encoding_round_trip(docs, empty, model):
    encoded = segmentation.encode_documents(docs, model)
    assert encoded.filter("token_ids is not null and not round_trip").count() == 0
    decoded = segmentation.decode_documents(encoded, model)
    assert ranked(decoded.collect()) == ranked(docs.select("doc_id", "text").collect())
    assert segmentation.encode_documents(empty, model).count() == 0


def test_bulk_and_single_paths_agree(model):
    segmenter = segmentation.Segmenter(model)
    text = words(300, 8, "etaoins")
    segmenter.encode([text])
    for word, ids in segmenter.memo.items():
        assert segmenter._long(word) == ids


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    chances = {"a": 0.4, "b": 0.2, "ab": 0.2, "ba": 0.1, "aba": 0.1}

    def total(word):
        return sum(p * total(word[len(s) :]) for s, p in chances.items() if word.startswith(s)) if word else 1.0

    import numpy as np

    fitted = language_id.LanguageModel(["x"], pieces, np.array([[chances[p]] for p in pieces]))
    table = language_id.lattice.PieceTable(pieces)
    found, logs = fitted.log_chances(table, ["ababa", "b", "baab"])
    assert {w: round(float(np.exp(v[0])), 12) for w, v in zip(found, logs)} == {
        w: round(total(w), 12) for w in found
    }


def test_language_held_out(spark, empty, model, docs):
    rows = [(i, words(30, i, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(120)]
    known = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 !", "two")], "doc_id long, text string, lang string")
    fitted = language_id.fit(known, [*"abcdevwxyz", "ab", "xy"])
    got = language_id.identify(known, fitted, keep=("doc_id", "lang")).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 900)
    assert [r.lang_pred for r in got if r.doc_id >= 900] == ["und", "und"]
    nothing = language_id.fit(empty, ["a"])
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_toxicity(spark, empty):
    rows = [(i, words(40, i, "etaoinshrdlucmfwyp") + (" grobnik vile" if i % 4 == 0 else "")) for i in range(400)]
    known = spark.createDataFrame([*rows, (990, None), (991, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    fitted = toxicity.learn(known, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(known, fitted).collect()}
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400)) >= 392
    assert max(scores[990], scores[991]) < 0.5
    assert toxicity.learn(empty, labels.limit(0)).weights
    automaton = fitted.automaton()
    assert toxicity.measure("gr0bn1k", automaton) == toxicity.measure("grobnik", automaton) != (0, 0)
    assert toxicity.measure("іdiot", automaton)[0] > 0  # Cyrillic first letter
    assert toxicity.measure("a trash can", automaton) == (0, 0)


def test_toxic_words_with_a_1():
    automaton = toxicity.ToxicityModel({f" {term} ": 3.0 for term in toxicity.SEED_TERMS}).automaton()
    pairs = {"1diot": "idiot", "sh1t": "shit", "b1tch": "bitch", "s1ut": "slut", "1mbec1le": "imbecile"}
    for disguised, plain in pairs.items():
        assert toxicity.measure(disguised, automaton) == toxicity.measure(plain, automaton) != (0, 0)
    assert toxicity.measure("a guinea pig and a class clown", automaton) == (0, 0)


@pytest.mark.parametrize("disguised", ["dumba$$", "dumb@ss", "DUMBА$S", "DUМBASS", "ԁumbass"])
def test_disguised_words(disguised):
    """Symbols for letters, also at the end of a word, and Cyrillic capitals and small letters."""
    automaton = toxicity.ToxicityModel({" dumbass ": 3.0}).automaton()
    assert toxicity.measure(disguised, automaton) == toxicity.measure("dumbass", automaton) != (0, 0)
    plain = toxicity.ToxicityModel({" stupid ": 3.0}).automaton()
    assert toxicity.measure("stup!d!", plain) == toxicity.measure("stupid!", plain) != (0, 0)


def test_megabytes_of_one_phrase():
    """Repeated words that each operator looks at closely take seconds, not hours."""
    began = time.time()
    automaton = toxicity.ToxicityModel({" trash ": 3.0}).automaton()
    assert toxicity.measure("trash can " * 500_000, automaton) == (0, 0)
    assert toxicity.measure("trash can " * 500_000 + "trash", automaton)[0] > 0
    meter = secrets.NoveltyMeter()
    assert secrets.find_secrets("token is " * 550_000, meter) == []
    assert len(secrets.find_secrets("token=abcdefgh1 " * 300_000, meter)) == 300_000  # made up
    assert time.time() - began < 60


def test_samples_of_huge_tables_keep_their_size(spark):
    ids = spark.range(400_000).withColumnRenamed("id", "doc_id")
    kept = ids.filter(folds.share(20_000, 400_000, "doc_id")).count()
    assert 19_000 < kept < 21_000
    plan = ids.select(folds.share(20_000, 100_000_000_000, "doc_id").alias("x"))._jdf.queryExecution().toString()
    assert "2.0E-7" in plan


def test_secret_spans():
    meter = secrets.NoveltyMeter()
    key = "Zk3x9QpLw7Rt2Vb8Ny5Mc1Hd6Jf4"  # made up
    text = f'é password="abcdefgh1" token: short AKIAABCDEFGHIJKL bearer {key} {"0f" * 20}'
    found = [(secrets.KINDS[k], text[a:b]) for a, b, k in secrets.find_secrets(text, meter)]
    assert found == [
        ("assign", 'password="abcdefgh1'), ("access", "AKIAABCDEFGHIJKL"), ("novel", key), ("hex", "0f" * 20)
    ]
    assert secrets.redact(text, secrets.find_secrets(text, meter)).count("[SECRET]") == 4
    assert secrets.find_secrets("the bearer of get_authentication_provider_2", meter) == []


@pytest.mark.parametrize("letters", [secrets.ALPHABETS[-1], secrets.ALPHABETS[2]])
def test_random_secrets_of_any_length(letters):
    """Made-up keys between made-up prose."""
    meter = secrets.NoveltyMeter()
    for n in (16, 28, 64, 200, 500, 1000, 2300, 4000):
        key = "7" + "".join(random.Random(n).choices(letters, k=n - 1))
        text = f"{words(40, n)} credential {key} {words(40, n + 1)}"
        assert [text[a:b] for a, b, _ in secrets.find_secrets(text, meter)] == [key], n
    name = "_".join(secrets.IDENTIFIERS.split()[:150]) + "_2"
    assert secrets.find_secrets(f"credential {name}", meter) == []


@pytest.mark.parametrize("line_break", ["\n", "\r\n    ", "\\n"])
def test_every_line_of_a_key_block(line_break):
    """Made-up keys; the last line is long, short, or without a digit."""
    meter = secrets.NoveltyMeter()
    for seed, ending in enumerate(["Qz7/" * 2 + "kPw3vXb9Lm==", "a8Q=", "xQpLwRtVbNyMcHdJfKsA"]):
        letters = random.Random(seed).choices(secrets.ALPHABETS[-1], k=25 * 64)
        lines = ["".join(letters[i : i + 64]) for i in range(0, len(letters), 64)] + [ending]
        key = line_break.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
        text = f"{words(40, seed)}\n{key}\n{words(40, 9)}"
        clean = secrets.redact(text, secrets.find_secrets(text, meter))
        assert not [line for line in lines if line in clean]
        assert clean.startswith(words(40, seed)) and clean.endswith(words(40, 9))


def test_every_part_of_a_signed_token():
    """Made-up claims and signature."""
    meter = secrets.NoveltyMeter()
    claims = {"sub": "1234567890", "name": "A. Person", "iat": 1516239022, "scope": "read write", "aud": "shop"}
    parts = [base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256", "typ": "JWT"}, claims)]
    parts.append("".join(random.Random(5).choices(secrets.ALPHABETS[-1][:-2] + "-_", k=43)))
    text = f"Authorization: Bearer {'.'.join(parts)} {words(40, 3)}"
    clean = secrets.redact(text, secrets.find_secrets(text, meter))
    assert clean == f"Authorization: Bearer [SECRET].[SECRET].[SECRET] {words(40, 3)}"


def test_secrets_of_odd_rows(docs, empty):
    got = secrets.scan_secrets(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.spans for r in got if r.spans} == {5: "hex:0:600"}
    others = docs.filter("doc_id is null or doc_id != 5")
    assert ranked(secrets.redact_secrets(others).collect()) == ranked(others.collect())
    assert secrets.scan_secrets(empty).count() == 0


def test_rule_counts(docs, empty, spark):
    def brute(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        count = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)

    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    got = quality_rules.judge(docs, labels).select("doc_id", *quality_rules.COUNTS)
    assert ranked(got.collect()) == ranked((r.doc_id, *brute(r.text)) for r in docs.collect())
    assert quality_rules.judge(empty, labels).count() == 0


def test_shards(spark, docs, empty):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i // 2 if i < 300 else i}") for i in range(600)]
    many = spark.createDataFrame([*rows, (None, None), (5, None)], "doc_id long, text string")
    got = sharding.shard_documents(many, 7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == 602 and max(sizes) - min(sizes) <= 1
    copies = {r.shard for r in got if r.doc_id is not None and r.doc_id % 3 == 0}
    assert len(copies) == 3  # 200 copies, and a shard holds 86
    pairs = [{r.shard for r in got if r.doc_id in (i, i + 1)} for i in range(4, 300, 6)]
    assert sum(len(p) == 1 for p in pairs) > 0.8 * len(pairs)
    assert sharding.shard_documents(docs, 24).count() == docs.count()
    assert sharding.shard_documents(empty, 3).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [2, 20, 30]


def test_near_duplicates(docs, empty):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    by_id = {r.doc_id: r.class_id for r in got}
    assert len(got) == docs.count()
    assert by_id == {i: (7 if i in (8, 9) else i) for i in by_id}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_in_crowded_buckets(spark, monkeypatch):
    """Hundreds of edits of one text, many of them just under the limit, compared pair by pair."""
    rng, original = random.Random(8), words(150, 8).split()
    rows = []
    for i in range(300):
        edited = list(original)
        for at in rng.sample(range(150), rng.randint(2, 5)):
            edited[at] = f"edit{rng.randint(0, 3)}"
        rows.append((i, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def classes():
        return {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}

    monkeypatch.setattr(near_duplicates, "LISTED_PAIRS", 1 << 40)
    listed = classes()
    monkeypatch.setattr(near_duplicates, "LISTED_PAIRS", 0)
    monkeypatch.setattr(near_duplicates, "COMPARED_BYTES", 1 << 16)
    assert classes() == listed
    assert 1 < len(set(listed.values())) < 300


def test_contamination(spark, docs, texts, empty):
    passage = texts[11].split()[9:]
    items = [(1, " ".join(passage[:20]).upper()), (2, "one"), (3, None), (4, "..."), (5, words(15, 99))]
    items += [(6, " ".join(passage[10:23])), (6, " ".join(passage[10:23])), (None, "no id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    def brute(text):
        mine, hit, found = split(text), set(), set()
        for item, passage in items:
            other = split(passage)
            n = min(13, len(other))
            windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(mine) - n + 1):
                if tuple(mine[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        return len(mine), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(mine)

    small = docs.union(spark.createDataFrame([(12, words(3000, 98) + " " + " ".join(passage), *[None] * 5)], SCHEMA))
    small = small.filter("doc_id is null or doc_id != 12 or length(text) < 100000")
    items.append((7, words(3000, 98)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_contamination(small, benchmark).drop("key")
    assert ranked(got.collect()) == ranked((r.doc_id, *brute(r.text)) for r in small.collect())
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_repeated_strings(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    span = 200
    count = Counter(b[i : i + span] for _, b in rows for i in range(len(b) - span + 1))
    expected = []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - span + 1):
            if count[data[i : i + span]] > 1:
                gone[i : i + span] = b"\1" * span
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        expected.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert ranked(repeated_passages.remove_repeats(docs).collect()) == ranked(expected)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_equal_short_hashes_alone_remove_nothing(spark):
    """Rows 1 and 2 collide in the short hash only; rows 3 to 5 are equal, over several partitions."""
    rows = [(7, 70, 1, 0), (7, 71, 2, 0), (8, 80, 3, 0), (8, 80, 4, 5), (8, 80, 4, 9), (9, 80, 5, 0)]
    suffixes = spark.createDataFrame(rows, repeated_passages.SUFFIX)

    def repeated(same):
        found = repeated_passages._repeats(suffixes, same, unique_too=True).filter("repeated")
        return sorted((r.node, r["at"]) for r in found.collect())

    assert repeated(["key"]) == [(1, 0), (2, 0), (3, 0), (4, 5), (4, 9)]
    assert repeated(repeated_passages.WHOLE) == [(3, 0), (4, 5), (4, 9)]


def test_anchors_of_a_periodic_text_over_16_mb():
    """Every stretch of one repeated letter has its anchor at its start, wherever it lies."""
    text = pa.array(["a" * ((1 << 24) + 1000)])
    (block,) = repeated_passages.blocks(text)
    starts, at = repeated_passages._anchors(block, repeated_passages.Hasher.of_bytes(block.data))
    assert len(starts) == (1 << 24) + 801 and (starts == at).all()


def test_pipeline_stages(spark, docs, data_root):
    import corpus_pipeline

    stage_input = docs.withColumn("lang", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, stage_input, os.path.join(data_root, "sf0.001"))
        assert out.columns == docs.columns, name
        stage_input = corpus_pipeline.materialize(out)
    left = {r.doc_id for r in stage_input.collect()}
    assert {7, 10, 12} <= left and not left & {0, 1, 2, 8, 9, 14}


def test_pipeline_keeps_columns_of_any_name(spark, docs, data_root):
    import corpus_pipeline

    names = ["score", "letters", "lang_pred", "log_chance", "_node", "_key", "id", "same", "row", "c0", "own_id"]
    rows = docs.withColumn("lang", F.lit("x")).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, os.path.join(data_root, "sf0.001"))
        assert out.columns == rows.columns, name
        kept = out.filter("doc_id is not null").select("doc_id", *names).collect()
        assert kept and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names), name


def test_pipeline_keeps_an_unlabelled_corpus(spark, docs, data_root):
    import corpus_pipeline

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    out = corpus_pipeline.known_language(spark, unlabelled, os.path.join(data_root, "sf0.001"))
    lettered = [r for r in unlabelled.collect() if any(c.isalpha() for c in r.text or "")]
    assert 0 < len(lettered) < docs.count()
    assert ranked(out.collect()) == ranked(lettered)


def test_pipeline_drops_texts_in_no_known_language(spark, data_root):
    """Made-up words of two languages, and others that are in neither."""
    import corpus_pipeline

    letters = ["aeinrst", "oulmdgb"]
    rows = [(i, words(60, i, letters[i % 2]), "one" if i % 2 else "two") for i in range(200)]
    rows += [(900, words(60, 900, "кщжфцъ"), None), (901, words(60, 901, "qxzjkvw"), None)]
    rows += [(902, words(60, 902, letters[0]), None), (903, words(1, 903, letters[1]), None)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id for r in corpus_pipeline.known_language(spark, known, data_root).collect()}
    assert left == {*range(200), 902, 903}
