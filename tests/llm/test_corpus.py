"""Corpus operators against plain versions of what they compute, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routewise.llm import backoff_lm, byte_bpe, exact_dup, labelled, language, line_dup, mixing, near_dup, text_quality, urls, wavelet

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, node string"


def text(seed: int, words: int) -> str:
    chance = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in chance.integers(0, 5000, words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, repeated rows, nulls, an empty and a very long text, and columns with clashing names."""
    base = text(1, 120)
    found = [(i, text(i, 30 + i)) for i in range(10, 30)]
    found += [(1, base), (2, base.upper()), (3, base + " more"), (4, None), (5, ""), (6, " \n "), (7, "two words"), (8, "Two Words")]
    found += [(9, text(9, 60_000)), (1, base), (None, base), (None, None), (40, "1234 !!")]
    return [(i, t, "en" if (i or 0) % 2 else None, ("a", "b", None)[(i or 0) % 3], len(t or ""), 0, "x") for i, t in found]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_near_duplicates(documents, nothing, rows):
    sets = {}
    for i, t, *_ in rows:
        words = (t or "").lower().split()
        if i is not None:
            sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dup.near_duplicates(documents, shingle_words=4).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_dup.near_duplicates(nothing).collect() == []


@pytest.mark.parametrize("centre_rounds", [0, 2])
def test_links_within_a_crowd_of_variants(spark, monkeypatch, centre_rounds):
    """Variants of one text, from nearly equal to too far apart, with links that only a comparison in pairs finds."""
    monkeypatch.setattr(near_dup, "CENTRE_ROUNDS", centre_rounds)
    base, chance = text(1, 150).split(), np.random.default_rng(2)
    texts = []
    for i in range(60):
        words = list(base)
        for at in chance.choice(150, i % 12, replace=False):
            words[at] = f"own{i}x{at % 3}"
        texts.append(words[i % 5 :])
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    linked = {(a, b) for a in range(60) for b in range(60) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    group = list(range(60))
    for _ in range(60):
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(documents, shingle_words=4).collect()}
    assert [got[i] for i in range(60)] == group and len(set(group)) > 5


def test_no_link_of_a_bucket_is_missed(spark):
    """Made-up sets: copies of a core with own changes, families that share theirs, shorter ones and strangers, in two buckets."""
    chance = np.random.default_rng(5)
    core, sets = np.arange(100), []
    for family in range(12):
        changed = chance.choice(100, int(chance.integers(0, 30)), replace=False)
        for _ in range(12):
            own = core.copy() if family else core + 10_000
            own[changed] = 1000 * (family + 1) + changed
            at = chance.choice(100, int(chance.integers(0, 14)), replace=False)
            own[at] = chance.integers(50_000, 50_000 + 400, len(at))
            sets.append(set(own[int(chance.integers(0, 12)) :].tolist()))
    group = [i // 5 if i % 3 else i + 1000 for i in range(len(sets))]
    members = spark.createDataFrame([(b, i, group[i]) for i in range(len(sets)) for b in (1, 2) if b == 1 or i % 2], "bucket bigint, node bigint, component bigint")
    shingles = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node bigint, shingles array<bigint>")
    got = {tuple(sorted(r)) for r in near_dup._pairs_apart(members, shingles, 80).collect()}
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if group[a] != group[b]]
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(linked) > 100 and linked <= got and len(got) < len(pairs) / 2


def test_similarity_estimate_is_close():
    chance = np.random.default_rng(3)
    shared, a, b = (chance.integers(0, 1 << 63, n).astype(np.uint64) for n in (800, 100, 100))
    left, right = np.concatenate([shared, a]), np.concatenate([shared, b])
    got = near_dup.similarity(near_dup.registers(left)[None], near_dup.registers(right)[None], np.array([900.0]), np.array([900.0]))
    assert abs(got[0] - 0.8) < near_dup.SLACK


@pytest.mark.parametrize("hash_text", [exact_dup.fingerprint, len], ids=["fingerprint", "clashing"])
def test_exact_duplicates(documents, nothing, rows, hash_text):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").lower(), []).append(i)
    got = exact_dup.exact_duplicates(documents, hash_text).collect()
    own = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        ids = own[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert exact_dup.drop_copies(documents).count() == len(groups)
    assert exact_dup.drop_copies(nothing).count() == 0


def test_fingerprint_depends_on_every_byte():
    long = b"a" * 5000
    assert len({exact_dup.fingerprint(long[:k] + b"b" + long[k + 1 :]) for k in range(0, 5000, 97)}) == len(range(0, 5000, 97))


def test_mixture_meets_targets(documents, nothing, rows):
    got = mixing.mixture_shares(documents).collect()
    assert sorted(r.size for r in got) == sorted(len((t or "").split()) for _, t, *_ in rows)
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in got)
    for target in {r.target for r in got}:
        assert abs(sum(r.taken for r in got if r.target == target) - target) <= mixing.BLOCK_WORDS
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mixture_shares(documents).collect()), key=str)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in got)
    assert mixing.mixture_shares(nothing).collect() == [] and mixing.mix_documents(nothing).collect() == []


def test_permutation_is_one():
    size = np.full(1000, 1000, dtype=np.uint64)
    assert sorted(mixing.permuted(np.arange(1000, dtype=np.uint64), size, size)) == list(range(1000))


def test_token_digests(documents, nothing, rows):
    vocabulary = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks={v: i for i, v in enumerate(vocabulary)}, special_tokens={})
    encoded = byte_bpe.encode_texts(documents, vocabulary)
    want = [(i, plain.encode_ordinary(t or "")) for i, t, *_ in rows]
    assert sorted(((r.doc_id, list(r.token_ids)) for r in encoded.collect()), key=str) == sorted(want, key=str)
    decoded = {r.decoded_sha256 for r in byte_bpe.decode_digests(encoded, vocabulary).collect()}
    assert decoded == {hashlib.sha256((t or "").encode()).hexdigest() for _, t, *_ in rows}
    assert byte_bpe.encode_texts(nothing, vocabulary).collect() == []


def test_token_files(spark, documents, nothing, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        wavelet.write_token_files(documents, file.read(), f"{scratch}/files")
    got = wavelet.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    want = sorted(((i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in rows), key=str)
    assert sorted(((r.doc_id, list(r.token_ids)) for r in got), key=str) == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids) and [r.start for r in got] == [sum(len(x.token_ids) for x in got[:k]) for k in range(len(got))]


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.tokens() == ids).all() and all(matrix[k] == ids[k] for k in range(0, 3000, 41))
    for token in range(50):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.find(token, 3) == places[3]


def test_text_scores(documents, nothing, rows):
    def tokens(t):
        return [*(t or "").lower().split(), None]

    def held(i):
        return i is not None and zlib.crc32(str(i).encode()) % 10 == 0

    counts = Counter(w for i, t, *_ in rows if not held(i) for w in tokens(t))
    total = sum(counts.values())
    want = sorted((str(i), held(i), round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t)), 3)) for i, t, *_ in rows)
    got = backoff_lm.score_texts(documents).collect()
    assert sorted((str(r.doc_id), r.held_out, round(r.base_score, 3)) for r in got) == want
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert backoff_lm.score_texts(nothing).collect() == []


def test_text_scores_learn_from_all_blocks(spark):
    """Many blocks, of which some repeat one sentence and the others have random words, score like a single block."""
    texts = [(i, "the same words come in the same order " * 40 if i % 20 < 10 else text(i, 300)) for i in range(200)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string").orderBy("doc_id")
    whole, split = ({r.doc_id: r.score for r in backoff_lm.score_texts(d).collect()} for d in (documents.coalesce(1), documents.repartition(20, F.col("doc_id") % 20)))
    assert split == pytest.approx(whole, rel=1e-9)


def test_rule_counts():
    import pyarrow as pa

    got = text_quality.rule_counts(pa.array(["a b c a b c é#\nx\nx\n \n \n", None, ""]))
    assert {k: v.tolist() for k, v in got.items()} == {
        "n_words": [9, 0, 0], "word_chars": [10, 0, 0], "n_symbols": [1, 0, 0], "n_dup_lines": [1, 0, 0], "n_repeat_words": [6, 0, 0],
    }


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    import pyarrow as pa

    model = text_quality.QualityModel(np.random.default_rng(1).normal(size=3 * text_quality.SLOTS).astype(np.float32))
    texts = ["one two", "", "é", None, "three", "四五六 seven", "a b c d"]
    alone = [model.scores(pa.array([t], pa.string()))[0] for t in texts]
    for order in (list(range(7)), [6, 2, 0, 5, 1, 4, 3]):
        assert model.scores(pa.array([texts[i] for i in order])) == pytest.approx([alone[i] for i in order], abs=1e-6)


def test_models_on_held_out_texts(spark, data_root):
    path = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, path).join(known, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    labels = spark.read.parquet(f"{path}/labels.parquet")
    judged = text_quality.document_quality(spark, path).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in judged) > 0.95 * len(judged)


def test_language_of_short_texts_is_learned(spark):
    """One language has long texts, another only short ones, and a third has no spaces."""
    import pyarrow as pa

    def spoken(kind, seed, words):
        return ("" if kind == "c" else " ").join(f"{kind}{kind}{n}{kind}" for n in np.random.default_rng(seed).integers(0, 300, words))

    sizes = {"a": 200, "b": 12, "c": 30}
    sample = pa.table({"text": [spoken(k, i, n) for k, n in sizes.items() for i in range(60)], "label": [k for k in sizes for _ in range(60)]})
    new = spark.createDataFrame([(i, spoken(k, 100 + i, n)) for i, (k, n) in enumerate(sizes.items())], "doc_id bigint, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(new, language.fit_languages(sample)).collect()}
    assert got == {0: "a", 1: "b", 2: "c"}


def test_rare_labels_are_in_the_sample(spark):
    rows = [(i, f"text {i}", "rare" if i in (70, 800) else "usual") for i in range(1000)] + [(None, "no id", "other"), (5000, "x" * 99, "long")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    found = labelled.sample_of_each_label(texts, rows=20, most_of_label=15, most_chars=50)
    assert Counter(r.label for r in found.collect()) == {"rare": 2, "usual": 15}
    assert sorted(found.collect()) == sorted(labelled.sample_of_each_label(texts.repartition(7), 20, 15, 50).collect())
    assert labelled.fit_in_task(found, len) == 17 and labelled.fit_in_task(found.where("label = 'none'"), len) == 0


def test_texts_in_unnamed_languages_are_dropped(spark, data_root):
    """German texts go when no document is labelled as German, and so do random letters; all others stay."""
    named = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    letters = np.random.default_rng(5).integers(97, 123, (80, 7)).astype(np.uint8)
    random = spark.createDataFrame([(-1, " ".join(bytes(w).decode() for w in letters), None)], named.schema)
    documents = named.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang"))).union(random)
    kept = {r.doc_id for r in corpus_pipeline.identify_languages(spark, documents, "").collect()}
    german, others = ({r.doc_id for r in named.where(rule).collect()} for rule in ("lang = 'de'", "lang != 'de'"))
    assert others <= kept and -1 not in kept and len(german & kept) < 0.2 * len(german)


def test_odd_texts_in_models(documents, nothing, rows):
    model = language.learn_languages(documents)
    assert language.predict_languages(documents, model).count() == len(rows)
    assert language.predict_languages(nothing, model).collect() == []
    assert language.learn_languages(nothing).languages == []


def test_url_rules(spark):
    pages = [(1, "http://A.org/x"), (2, "https://example.org/es/1?q"), (3, "http://m.example.org/en/17"), (4, "http://b.com/fr/"), (5, "http://com/de/2"), (6, None), (7, "b.com/de/")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string")).collect()}
    assert [got[i].rule for i in range(1, 8)] == ["org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/", None, None]
    assert [got[i].verdict for i in range(1, 8)] == ["allow", "block", "block", "allow", "block", "allow", "allow"]
    assert (got[1].host, got[1].path, got[7].host) == ("a.org", "/x", "")
    assert urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string")).collect() == []


def test_mined_url_rules(spark):
    """Verdicts equal those of all rules over single tokens and pairs, and 40 path words that always come together are mined at once."""
    from itertools import combinations

    chance = np.random.default_rng(3)
    many = "/".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    listed = [f"http://a.org/{many}/{'xyz'[i % 3]}" for i in range(30)]
    listed += [f"http://{chance.choice(['b.org', 'com/de', 'com/fr'])}/{'/'.join(chance.choice(['x', 'y', 'z', 'u', 'v'], 2, replace=False))}" for _ in range(60)]
    new = ["http://b.net/waa/wab", "http://b.net/wbn", "http://c.net/none", "http://c.net/x/y", "http://com/u", "http://c.net/z/v?x=1", "http://com/u", "http://n.com/x/u/v"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(listed + new)], "page_id bigint, url string, tokens string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(got) == len(listed) + len(new)

    def tokens(url):
        host, _, path = url.partition("://")[2].partition("/")
        path, _, rest = path.partition("?")
        words = {("host", w) for w in host.split(".")} | {("path", w) for w in path.split("/")} | ({("part", rest.split("=")[0])} if rest else set())
        return {(k, "w") if k == "path" and len(w) == 3 else (k, w) for k, w in words}

    known = [(tokens(u), got[i].verdict) for i, u in enumerate(listed)]
    for i, url in enumerate(new, len(listed)):
        own, best = tokens(url), (0, 0, "allow")
        for needed in (set(c) for n in range(1, len(own) + 1) for c in combinations(sorted(own), n)):
            fits = [v for t, v in known if needed <= t]
            for verdict in set(fits):
                n = fits.count(verdict)
                if n >= 0.01 * len(known) and n >= 0.8 * len(fits):
                    best = max(best, (n / len(fits), n, verdict))
        assert got[i].rule is None and got[i].verdict == best[2], url


def test_site_lines(spark):
    pages = [(i, "h", ["menu", f"own {i}", "menu"]) for i in range(10)] + [(10, "k", ["menu"]), (11, None, None)]
    pages += [(i, "small", ["menu", f"own {i}"]) for i in (12, 13)]
    got = {r.page_id: r for r in line_dup.drop_site_lines(spark.createDataFrame(pages, "page_id bigint, host string, lines array<string>")).collect()}
    assert (got[3].text, got[3].n_dropped, got[10].text, got[11].text) == ("own 3", 2, "menu", "")
    assert (got[12].text, got[13].text) == ("own 12", "own 13")
