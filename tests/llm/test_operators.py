"""Every operator against a plain version that compares everything with everything."""

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import (benchmark_match, bpe_backtrack, context_tree, cotraining, jaccard_join, license_align, line_runs,
                             quality_ledger, suffix_repeats, token_planes)
from tallystream.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def windows(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_similar_groups(documents, texts):
    sets = {}
    for i, t in texts:
        w = WORD.findall(small(t))
        sets[i] = set(windows(w, 5)) if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(jaccard_join.similar_groups(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_groups_of_common_texts(spark):
    """More near copies than a list may hold; made up so that some link only through others."""
    base = [f"w{i}" for i in range(90)]
    rows = [(i, " ".join(base[:k] + [f"x{i}"] + base[k + 1:])) for i, k in enumerate([*range(2, 88, 2)] * 2)]
    rows += [(500 + i, " ".join(base[:60] + [f"y{i}_{j}" for j in range(40)])) for i in range(60)]
    sets = {i: set(windows(t.split(), 5)) for i, t in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(12):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = by_id(jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == group


def test_groups_of_short_near_copies(spark, monkeypatch):
    """Made-up texts of 24 words that differ in the last one, in a group of 2 and one of 40, all compared by single shingles."""
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda sizes, percent: 0)
    rows = [(i, " ".join([f"{'a' if i < 2 else 'b'}{k}" for k in range(23)] + [f"x{i}"])) for i in range(42)]
    got = by_id(jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == {i: 0 if i < 2 else 2 for i, _ in rows}


@pytest.mark.parametrize("large_group", [20_000, 3])
def test_repeated_passages(documents, texts, monkeypatch, large_group):
    monkeypatch.setattr(suffix_repeats, "LARGE_GROUP", large_group)
    words = {i: WORD.findall(t or "") for i, t in texts}
    count = collections.Counter(w for ws in words.values() for w in windows(ws, 35))
    got = by_id(suffix_repeats.drop_repeated_passages(documents))
    for i, ws in words.items():
        gone = {k + j for k, w in enumerate(windows(ws, 35)) if count[w] > 1 for j in range(35)}
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))


@pytest.mark.parametrize("large_group", [20_000, 1])
def test_passages_with_similar_hashes(spark, monkeypatch, large_group):
    """Two made-up passages that differ in the last word; half of the bits of their hashes are equal."""
    monkeypatch.setattr(suffix_repeats, "LARGE_GROUP", large_group)
    head = " ".join(f"w{i}" for i in range(34))
    rows = [(1, f"{head} x8889"), (2, f"{head} x154420")]
    got = by_id(suffix_repeats.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r.n_removed, r.text) for i, r in got.items()} == {i: (0, t) for i, t in rows}


def test_shared_lines(documents, texts):
    key = lambda line: small(line.strip(" \t\n\v\f\r"))
    holders = collections.defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got = by_id(line_runs.drop_shared_lines(documents))
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert got[i].key == "x"
    assert sum(r.n_dropped for r in got.values()) >= 7


def test_benchmark_passages(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(benchmark_match, "GROUP_BYTES", 200)  # several groups of items
    other = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("b", " ".join(texts[3][1].split()[5:40])), ("a", texts[5][1]), ("c", "One"), ("d", "two words"), ("e", None), ("f", "!"), ("a", "again and again")]
    patterns = collections.defaultdict(set)
    for name, t in items:
        w = other.findall(small(t))
        for p in windows(w, min(10, len(w))) if w else []:
            patterns[p].add(name)
    got = by_id(benchmark_match.find_items(documents, spark.createDataFrame(items, "item_id string, text string")))
    for i, t in texts:
        w, hit, found = other.findall(small(t)), set(), set()
        for n in {len(p) for p in patterns}:
            for k, p in enumerate(windows(w, n)):
                if p in patterns:
                    hit.update(range(k, k + n))
                    found |= patterns[p]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))


def test_bpe_equals_the_library(documents, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = by_id(bpe_backtrack.decode_ids(bpe_backtrack.encode_texts(documents, file), file))
    for i, t in texts:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode(t or "", add_special_tokens=False).ids
        assert got[i].text == (t or "")
    words = bpe_backtrack.Vocabulary(open(file, encoding="utf-8").read())
    for t in ["a  b   c ", " \n x\n\n y", "it's<|endoftext|> 12ab", "é́ 　x\x1c y", "aaaaaaaaaaaaa", "\r\n\t  "]:
        assert np.frombuffer(words.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_token_files(spark, documents, texts):
    from tokenizers import Tokenizer
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), scratch_path(spark, "tokens")
    token_planes.write_token_files(documents, file, path)
    got, start, library = by_id(token_planes.read_token_files(spark, path)), 0, Tokenizer.from_file(file)
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_quality_ledger(documents, texts):
    rows = quality_ledger.ledger(documents).cache()
    got = by_id(rows)
    for i, t in texts:
        w = WORD.findall(t or "")
        count, lines = collections.Counter(windows(w, 3)), [x for x in (t or "").split("\n") if WORD.search(x)]
        repeated = {k + j for k, x in enumerate(windows(w, 3)) if count[x] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated))
    kept = by_id(quality_ledger.apply_policy(rows, "base"))
    alone = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_ledger.ablations(rows, "base").collect()}
    few = {i for i, r in kept.items() if r.n_words < 50}
    many = {i for i, r in kept.items() if 100 * r.n_repeat_words > 50 * r.n_words}
    assert {i for i, r in kept.items() if not r.kept} == few | many
    assert alone == {"few_words": (len(few), len(few - many)), "repeated_words": (len(many), len(many - few))}


def test_text_scores(documents, texts):
    count = collections.Counter()
    for i, t in texts:
        if i % 7 != 2:
            count.update([*WORD.findall(small(t)), None])
    n, v = sum(count.values()), len(count)
    for i, r in by_id(context_tree.score_texts(documents)).items():
        tokens = [*WORD.findall(small(texts[i][1])), None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, len(tokens), sum(count[x] > 0 for x in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[x] + 1) / (n + v + 1)) for x in tokens))
        assert r.score < 0


def test_classifier_on_held_out_labels(spark):
    """Made-up prose; rejected documents hold one of three made-up insults, or are mostly symbols."""
    rnd = np.random.default_rng(5)
    rows, good = [], {}
    for i in range(900):
        words, good[i] = [f"w{w}" for w in rnd.integers(0, 400, 80)], int(i % 4 != 0)
        if i % 8 == 0:
            words[int(rnd.integers(80))] = ["grobble", "snark", "fizzwit"][i % 3]
        elif i % 8 == 4:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), "en", f"s{i % 5}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 8 != 4), int(i % 8 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    kept = {i: r.kept for i, r in by_id(cotraining.classify(docs, labels)).items()}
    assert np.mean([kept[i] == good[i] for i in range(600, 900)]) > 0.97


def test_licence_notices(spark):
    mit = license_align.WORDINGS[4][1]
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore of the text under it."), (2, "the license of the work under"),
            (3, "licensed under CC BY-NC 4.0. And again: Licensed under CC BY-NC 4.0."), (4, None), (5, ""),
            (6, "x y " + mit.replace("free of charge", "without any fee") + " z")]
    got = by_id(license_align.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: [n.licence for n in r.notices] for i, r in got.items()} == {1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0"] * 2, 4: [], 5: [], 6: ["MIT"]}
    assert (got[1].notices[0].first_word, got[1].notices[0].last_word, got[1].notices[0].coverage) == (2, 6, 1.0)
    assert 0.8 < got[6].notices[0].coverage < 1


def test_every_wording_is_told_apart(spark):
    """Each known wording inside made-up text, with one word more in the longer ones."""
    rows = []
    for i, (_, wording) in enumerate(license_align.WORDINGS):
        words = wording.split()
        if len(words) > 20:
            words.insert(7, "really")
        rows.append((i, " ".join(["some", "code", "\n//", *words, "\nimport", "things"])))
    got = by_id(license_align.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: [n.licence for n in r.notices] for i, r in got.items()} == {i: [name] for i, (name, _) in enumerate(license_align.WORDINGS)}


def test_empty_tables(spark, no_documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (jaccard_join.similar_groups(no_documents), suffix_repeats.drop_repeated_passages(no_documents),
                   line_runs.drop_shared_lines(no_documents), benchmark_match.find_items(no_documents, items),
                   bpe_backtrack.encode_texts(no_documents, file), quality_ledger.ledger(no_documents), context_tree.score_texts(no_documents),
                   cotraining.classify(no_documents, labels), license_align.scan_licences(no_documents)):
        assert result.count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in jaccard_join.similar_groups(docs).collect()) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert sorted(r.n_removed for r in suffix_repeats.drop_repeated_passages(docs).collect()) == [0, 60, 60, 60]
    assert line_runs.drop_shared_lines(docs).where("n_dropped = 0").count() == 4
    scores = context_tree.score_texts(docs.withColumn("held_out", F.lit(None).cast("boolean")))
    assert scores.count() == 4 and scores.where("held_out").count() == 0
