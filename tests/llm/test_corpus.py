"""Corpus operators on small built tables, compared with plain Python versions."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from shoplake.llm import bpe, decontamination, fuzzy_lines, language_id, language_model, license_notices
from shoplake.llm import near_documents, near_groups, outlier_rules, quality_classifier, toxic_spans

SCHEMA = "doc_id long, text string, lang string, source string, id string, score int"


def prose(rng, words, syllables="ba ke li mo nu ra so ti"):
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, repeated passages and odd texts."""
    rng = random.Random(3)
    out = [prose(rng, rng.randint(20, 120)) for _ in range(60)]
    for base in out[:12]:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        out += [base, " ".join(words), base.upper()]
    shared = prose(rng, 60)
    out += [f"{prose(rng, 40)}\n{shared}\n{prose(rng, 40)}" for _ in range(4)]
    return out + [None, "", " \n\t ", "one two", "One  two", "\x00", "ünï çødé 漢字 😀", "x " * 30_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, None, "clash", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def expected_components(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("cluster_items", [4000, 3])
def test_near_duplicates_match_all_pairs(documents, texts, monkeypatch, cluster_items):
    monkeypatch.setattr(near_groups, "CLUSTER_ITEMS", cluster_items)
    monkeypatch.setattr(near_groups, "SHARED_ITEMS", 1)
    found = by_id(near_documents.near_duplicates(documents))
    components, sizes = expected_components(texts)
    assert [found[i].component_id for i in range(len(texts))] == components
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(row.kept == (row.component_id == i) for i, row in found.items())


@pytest.mark.parametrize("group_items", [500, 4])
def test_near_copies_meet_among_unlike_items_of_a_band(spark, monkeypatch, group_items):
    monkeypatch.setattr(near_groups, "GROUP_ITEMS", group_items)
    rng = random.Random(9)
    items = [(i, prose(rng, 30), rng.randbytes(24), [7, i % 3, 100 + i // 5, 200 + i]) for i in range(40)]
    for low, high in ((3, 20), (11, 30), (20, 37)):
        items[high] = (high, *items[low][1:3], [7, *items[low][3][1:3], 200 + high])
    sketches = spark.createDataFrame([(i, bands, sketch) for i, _, sketch, bands in items], "id long, bands array<long>, sketch binary")
    texts = spark.createDataFrame([item[:2] for item in items], "id long, text string")
    groups = near_groups.near_groups(sketches, texts, near_documents.word_shingles, 75)
    assert {row.id: row.component for row in groups.collect() if row.id != row.component} == {20: 3, 30: 11, 37: 3}


def test_one_of_each_group_of_similar_lines_stays(documents, texts):
    rows = fuzzy_lines.drop_repeated_lines(documents)
    assert rows.columns == documents.columns and rows.count() == documents.count()
    found = by_id(rows)
    first = len(texts) - 12
    assert found[first].text == texts[first]
    for i in range(first + 1, first + 4):
        before = texts[i].split("\n")
        assert found[i].text == f"{before[0]}\n{before[2]}"
    assert found[first + 4].text is None and found[first + 6].text == " \n\t "


def words_of(text):
    return [w for w in "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "")).lower().split(" ") if w]


def test_benchmark_windows_match_plain_search(spark, documents, texts, monkeypatch):
    items = [(1, " ".join(texts[0].split()[3:17])), (10, "one two"), (2, texts[5].upper()), (3, None), (4, "?!"), (2, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for size in (10**6, 200):
        monkeypatch.setattr(decontamination, "PASS_CHARS", size)
        found = by_id(decontamination.benchmark_hits(documents, benchmark))
        for i, text in enumerate(texts):
            words, hits, names = words_of(text), set(), set()
            for name, item in items:
                item = words_of(item)
                n = min(10, len(item))
                windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k : k + n]) in windows:
                        hits |= set(range(k, k + n))
                        names.add(str(name))
            assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(words), len(hits), sorted(names))


def test_encoding_equals_the_library(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = by_id(bpe.encode_documents(documents, bpe.tokenizer_file("word_bpe_49k.json")))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].tokens == ids
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoding_special_tokens_and_repeats():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.tokenizer_file("word_bpe_49k.json")))
    texts = ["<|endoftext|>Hi<|startoftext|>", "aaaaaaa hahahaha", "ΟΔΟΣ İ ﬁ", "don't WE'RE ''s", "1234 ½"]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_notices_with_typing_errors():
    find = lambda text: license_notices.find_notices(text)[1]
    assert find("Released under the MIT License.") == [("mit", 1, 4, 0)]
    assert find("under the mit licence") == [("mit", 0, 3, 1)] and find("under a bsd licence") == []
    assert find("Apache License, Version 2") == [("apache-2", 0, 3, 0)]
    assert find("Apache License, Version 1") == [] and find("cc by nd") == [] and find("") == []


def test_language_model_base_scores(documents, texts):
    rows = texts + texts[:1]
    tokens = [[*(t or "").encode().lower().split(), None] for t in rows]
    ids = [*range(len(texts)), 0]
    count = Counter(w for i, t in zip(ids, tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(count.values())
    found = by_id(language_model.score_documents(documents))
    for i, own in zip(ids, tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), total) and found[i].score < 0


def test_language_model_scores_do_not_depend_on_blocks(documents, monkeypatch):
    whole = by_id(language_model.score_documents(documents))
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 5000)
    monkeypatch.setattr(language_model, "RANGE_CHARS", 20_000)
    found = by_id(language_model.score_documents(documents))
    assert {i: row.score for i, row in found.items()} == pytest.approx({i: row.score for i, row in whole.items()})


def test_quality_rules_counts(documents, texts):
    found = by_id(outlier_rules.quality_verdicts(documents))
    for i, text in enumerate(texts):
        words = [w for w in (text or "").split()] if text != "\x00" else ["\x00"]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))


def test_classifiers_on_held_out_documents(spark):
    """Made-up languages differ by syllables, bad texts by symbols, toxic ones by one insulting word."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(500):
        lang = rng.choice(["aa", "bb"])
        words = prose(rng, 40, "ba ke li mo nu" if lang == "aa" else "sch eit und zer ok").split()
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        if toxic:
            words[rng.randrange(len(words))] = "blockhead"
        rows.append((i, " ".join(w if good else w + "###" for w in words), lang, None, "x", 0))
        labels.append((i, int(good), int(toxic)))
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {row.doc_id: row for row in labels.collect()}
    right = lambda found, test: sum(map(test, found)) / len(found)
    held = [r for r in quality_classifier.quality_scores(documents, labels).collect() if r.held_out]
    assert right(held, lambda r: r.predicted == truth[r.doc_id].quality) > 0.95
    held = [r for r in toxic_spans.toxicity(documents, labels).collect() if r.held_out]
    assert right(held, lambda r: r.predicted == truth[r.doc_id].toxic) > 0.95
    assert {rows[r.doc_id][1][s.start : s.end] for r in held for s in r.spans} == {"blockhead"}
    held = [r for r in language_id.identify_languages(documents).collect() if r.held_out]
    assert right(held, lambda r: r.lang_pred == rows[r.doc_id][2]) > 0.95


def test_empty_tables_and_missing_labels(spark, documents, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    jobs = [
        near_documents.near_duplicates, fuzzy_lines.drop_repeated_lines, language_model.score_documents, outlier_rules.quality_verdicts,
        license_notices.notices_in, language_id.identify_languages, lambda d: bpe.encode_documents(d, definition),
        lambda d: decontamination.benchmark_hits(d, benchmark), lambda d: quality_classifier.quality_scores(d, labels), lambda d: toxic_spans.toxicity(d, labels),
    ]
    for job in jobs:
        assert job(empty).count() == 0
        assert job(documents.withColumn("lang", documents.source)).count() == documents.count()


@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_sorted_rows_are_cut_and_paired_across_batches(rows):
    rng = random.Random(rows)
    items = sorted((rng.randrange(60), rng.randrange(40)) for _ in range(500))
    table = pa.table({"key": [key for key, _ in items], "id": [item for _, item in items]})
    batches = table.to_batches(max_chunksize=rows)
    pairs = {tuple(pair.values()) for batch in near_groups._neighbours(iter(batches)) for pair in batch.to_pylist()}
    expected = set()  # key, item, lead
    for key in range(60):
        ids = sorted({item for k, item in items if k == key})
        expected |= {(key, item, lead) for before, item in zip(ids, ids[1:]) for lead in (before, ids[0])}
    assert pairs == expected
    for least in (0, 100, 10**9):
        tables = list(near_groups.runs_of(iter(batches), ["key"], least))
        assert pa.concat_tables(tables).equals(table)
        assert sum(len(set(t["key"].to_pylist())) for t in tables) == len({key for key, _ in items})


def test_languages_of_very_long_texts(spark):
    """Made-up languages; the long texts also hold so many random words that every short n-gram occurs."""
    rng = random.Random(8)
    syllables = {"aa": "ba ke li mo nu", "bb": "sch eit und zer ok"}
    rows = [(i, prose(rng, 40, syllables[lang]), lang, None, "x", 0) for i, lang in enumerate(["aa", "bb"] * 100)]
    noise = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(5))
    for i, lang in enumerate(syllables):
        rows.append((1000 + i, " ".join(f"{prose(rng, 30, syllables[lang])} {noise()}" for _ in range(5000)), None, None, "x", 0))
    found = by_id(language_id.identify_languages(spark.createDataFrame(rows, SCHEMA)))
    assert [found[1000].lang_pred, found[1001].lang_pred] == ["aa", "bb"]


def test_recall_where_all_lines_share_a_template(spark):
    """Made-up lines, half of each a common template; some have a near copy."""
    rng = random.Random(6)
    template, lines, pairs = prose(rng, 12), [], 60
    for _ in range(1500):
        lines.append(f"{template} {prose(rng, 12)}")
    for k in range(pairs):
        lines.append(lines[k] + " more")
    documents = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    near_groups_before, near_groups.GROUP_ITEMS = near_groups.GROUP_ITEMS, 50
    try:
        found = by_id(fuzzy_lines.drop_repeated_lines(documents))
    finally:
        near_groups.GROUP_ITEMS = near_groups_before
    assert all(found[i].text for i in range(1500))
    assert sum(not found[1500 + k].text for k in range(pairs)) >= 0.9 * pairs
