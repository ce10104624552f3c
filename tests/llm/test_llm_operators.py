"""Training-data operators on small rows made up for the tests, against plain
versions; nulls, empty texts, repeated rows, empty tables and clashing names included."""

from __future__ import annotations

import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlens.llm import bpe_tables, gru, jobs, language_id, license_scan, quality_outliers, sequence_packing
from firmlens.llm import simhash_dedup, simple8b, token_files, topk_search, toxicity, url_filter
from firmlens.llm.storage import new_folder
from firmlens.llm.tokenization import TOKENIZER_FILE, tokenizer_path

TEXTS = ["", None, "a  b", "  lead", "trail  ", "x \n y\n\nZ", "don't  'll 12,5 — ŵ　q", "<|endoftext|> hi", "漢字 かな。", "=" * 60 + " " * 9, "one two three four five six " * 40, "a\nb", "a\nb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(12, TEXTS[12], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def encoded():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_table_driven_bpe_round_trip(docs):
    path, want = tokenizer_path(bpe_tables.RANK_FILE), encoded()
    got = bpe_tables.encode_texts(docs, path)
    assert all(r["ids"] == want[r["doc_id"]] for r in got.collect())
    assert {(r["doc_id"], bytes(r["decoded"]).decode()) for r in bpe_tables.decode_ids(got, path).collect()} == {(i, t or "") for i, t in enumerate(TEXTS)}
    assert bpe_tables.encode_and_decode(docs.where("false"), path).count() == 0


def test_long_words_have_the_ids_of_the_tokenizer_library():
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    path = tokenizer_path(bpe_tables.RANK_FILE)
    library = tiktoken.Encoding("test", pat_str=bpe_tables.WORD_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    r = np.random.default_rng(4)
    letters = lambda alphabet, n: "".join(r.choice(list(alphabet), n))
    texts = [letters("abcdefghijklmnopqrstuvwxyz", n) for n in (383, 384, 385, 1000, 5000)] + [letters("etaoinß漢é", 4000), letters("ab", 3000), letters("=-", 3000)]
    texts += [c * n for c in ("a", "=", "漢", "é", "A", "7") for n in (577, 4001)] + ["the" * 2000, "abcdefg" * 900, letters("0123456789", 900)]
    texts = [t[:1500] if t[0].isdigit() else t for t in texts] + [letters("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 100_000)]
    got = bpe_tables.bpe_tables(path).encode(pa.array(texts)).to_pylist()
    for text, ids in zip(texts, got):
        assert ids == library.encode_ordinary(text)


def test_simple8b_round_trip():
    r = np.random.default_rng(1)
    for v in ([], [0], [2**64 - 1, 15 << 60, 2**60, 5], r.integers(0, 50_000, 9000), r.integers(0, 2, 9000), [2**64 - 1] * 5000):
        v = np.array(v, np.uint64)
        assert (simple8b.unpack(*simple8b.pack(v), len(v)) == v).all()


def test_token_files_read_back_in_order(spark, docs):
    for rows, ids in ((docs, [*encoded(), encoded()[12]]), (docs.where("false"), [])):
        path, start = new_folder(spark, "tokens"), 0
        token_files.write_token_files(rows, path, tokenizer_path(TOKENIZER_FILE))
        got = token_files.read_token_files(spark, path).orderBy("start").collect()
        assert [r["ids"] for r in got] == [[*x, 0] for x in ids]
        for r in got:
            assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]))
            start += r["n_tokens"]


def test_packing_fills_sequences_without_gaps(docs):
    got = sequence_packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE), capacity=16).toPandas()
    ids = [np.array([*x, 0], "<u4") for x in encoded()]
    for r in got.itertuples():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert got["length"].sum() == sum(map(len, ids)) + len(ids[12])
    got = got.sort_values(["sequence_id", "offset"])
    assert (got["offset"] == got.groupby("sequence_id")["length"].cumsum() - got["length"]).all()
    assert got.groupby("sequence_id")["length"].sum().max() <= 16
    assert sequence_packing.pack_documents(docs.where("false"), tokenizer_path(TOKENIZER_FILE)).count() == 0


def test_packing_bounds_the_memory_of_a_task(spark, monkeypatch):
    words = np.array([f"w{n:x}" for n in range(10**6, 10**6 + 20_000)])
    texts = [" ".join(row) for row in np.random.default_rng(5).choice(words, (5000, 200)).tolist()]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)  # the work of one task, done here
    run = sequence_packing.tokenized_pieces(docs, tokenizer_path(TOKENIZER_FILE), 512)
    assert len(list(run(iter([batch.slice(0, 1)])))) == 1  # loads the tokenizer
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0]
        found = pa.Table.from_batches(run(iter([batch])))
        after, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert found["doc_id"].unique().to_pylist() == list(range(len(texts)))
    assert peak - before < 6 * batch.nbytes
    assert after - before < batch.nbytes / 10  # the worker keeps no chunks


def test_packing_plan_is_near_the_bound():
    r = np.random.default_rng(2)
    sizes, counts = np.unique(r.integers(1, 101, 5000), return_counts=True)
    plan = sequence_packing.packing_plan(dict(zip(sizes.tolist(), counts.tolist())), 100)
    used = 1 + max(sequence + (n - 1) // per for _, _, n, sequence, _, per in plan)
    assert sum(n for _, _, n, *_ in plan) == 5000
    assert used <= 1.02 * (sizes * counts).sum() / 100


def test_top_k_matches_brute_force(spark):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.uniform(-1, 1, 40).round(1)]) for i in range(300)]
    rows += [(900 + i, rows[0][1]) for i in range(9)] + [(1, rows[1][1]), (950, None), (951, [None] * 40), (952, [float("nan")] * 40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", topk_search.quantized(F.col("embedding")).alias("embedding"))
    known = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows if i < 950}
    got = topk_search.top_k(df, df.where("vec_id % 50 = 0"), 5, cell_size=64, query_block=4)
    want = {(q, n + 1, i, s) for q in known if q % 50 == 0 for n, (s, i) in enumerate(sorted(((int(known[q] @ v), i) for i, v in known.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(x) for x in got.collect()} == want
    assert topk_search.top_k(df.where("false"), df, 5).count() == 0


def test_covering_masks_catch_every_close_pair():
    for distance in (2, 4):
        masks = simhash_dedup.covering_masks(distance)
        for bits in np.random.default_rng(4).integers(0, 64, (2000, distance)):
            changed = sum(1 << int(b) for b in set(bits))
            assert any(not changed & m for m in masks)


def test_simhash_links_equal_brute_force(spark):
    r = np.random.default_rng(5)
    base = [int(x) for x in r.integers(-(2**63), 2**63 - 1, 20)]
    prints = {b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in r.integers(0, 63, (10, 2))} | {0}
    groups = simhash_dedup.connected_components(simhash_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2))
    got = {x["node"]: x["component"] for x in groups.collect()}
    left, want = set(prints), {}
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {p for p in left if any(((p ^ q) & (2**64 - 1)).bit_count() <= 2 for q in new)}
            left -= new
        want |= {p: min(group) for p in group if p != min(group)}
    assert got == want


def test_near_duplicate_groups_of_odd_rows(docs):
    got = {r["doc_id"]: r for r in simhash_dedup.simhash_groups(docs).collect()}
    assert [got[i]["component_id"] for i in (0, 1, 11, 12)] == [0, 0, 2, 2]  # the same words as text 2
    assert got[0]["fingerprint"] == "0" * 16
    assert simhash_dedup.simhash_groups(docs.where("false")).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(7, a), (3, a), (3, a), (None, b), (None, b), (None, c), (5, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(a, 3), (b, None), (c, 5)]


def test_quality_statistics_and_outliers(spark, docs):
    for r in quality_outliers.with_statistics(docs).collect():
        text = r["text"] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    n = np.random.default_rng(6).integers(100, 400, 400).tolist()
    rows = [(i, "en", None, k, 5 * k + i % 40, 0 if i else k, 0, 0) for i, k in enumerate(n)]
    stats = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    assert [r["doc_id"] for r in quality_outliers.judge(stats).where("NOT kept").collect()] == [0]
    assert quality_outliers.judge(stats.where("false")).count() == 0
    letters = spark.createDataFrame([(1000, "en", None, 1000, 1000, 0, 0, 0)], stats.schema)  # single letters, as of badly scanned pages
    assert {r["doc_id"] for r in quality_outliers.judge(stats.union(letters)).where("NOT kept").collect()} == {0, 1000}


def test_outlier_estimates_equal_a_plain_version(spark):
    """The same steps in NumPy: two starts, then the nearest three quarters again and again."""
    names, r = list(quality_outliers.FEATURES), np.random.default_rng(8)
    x = r.normal(size=(900, 4)) * [0.2, 0.3, 0.1, 0.2] + [1.6, 0.4, 0.2, 0.1]
    x[:120] += [0, 2, 1, 0]
    floor, share = np.diag([quality_outliers.FEATURES[n] ** 2 for n in names]), 0.75
    bound = quality_outliers._chi2_quantile(share, 2)
    scale = share / quality_outliers._chi2(bound, 3)
    rank = lambda v, p: np.sort(v)[int(np.ceil(p * len(v))) - 1]
    low, middle, high = ([rank(c, p) for c in x.T] for p in (0.25, 0.5, 0.75))
    spread = np.maximum((np.array(high) - low) / 1.349, np.sqrt(np.diag(floor)))
    found = []
    for centre, covariance in ((np.array(middle), np.diag(spread**2)), (x.mean(0), np.cov(x.T, bias=True) + floor)):
        for _ in range(4):
            off = x - centre
            d = np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off)
            own = x[d <= rank(d, share)]
            centre, covariance = own.mean(0), np.cov(own.T, bias=True) * scale + floor
        found.append((np.linalg.det(covariance), centre, covariance))
    _, centre, covariance = min(found, key=lambda f: f[0])
    rows = spark.createDataFrame([("g", *map(float, v)) for v in x], f"grp string, {', '.join(f'{n} double' for n in names)}").repartition(5)
    got = quality_outliers.robust_estimates(rows, names).first()
    factor = np.array([[got[f"l_{i}_{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
    assert np.allclose([got[f"m_{i}"] for i in range(4)], centre, atol=2e-3)
    assert np.allclose(factor @ factor.T, covariance, atol=2e-3)


def test_verdicts_dont_jump_with_the_size_of_a_source(spark):
    stats = lambda n: spark.createDataFrame(
        [(i, "en", "a" if i < n else "b", 300, 1500 + i % 50 + 40 * (i < n), i % 9, 0, 0) for i in range(900)],
        "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    first, second = ({r["doc_id"]: r["distance"] for r in quality_outliers.judge(stats(n)).where("doc_id < 150").collect()} for n in (199, 200))
    assert all(abs(first[i] - second[i]) < 0.05 * (1 + first[i]) for i in first)


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    prose = lambda i: " ".join(f"word{(i * 31 + j * (i + 7)) % 997}" for j in range(60))
    own = ["row_key", "score", "own", "shared", "counts", "grp", "x0", "x3", "n_words", "kept", "distance", "base_failed", "fingerprint", "component_id", "given_1", "id", "toxic", "a.b"]
    rows = [(i, prose(i % 30), "en", f"s{i % 2}", *[f"{c}{i}" for c in own]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in own))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 0, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:30]  # the last ten repeat the first texts
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(30))


def test_licence_inside_a_document(spark):
    rows = [(1, "Some prose.\nReleased under the MIT  License!\nMore."), (2, "The licence of this work is open."), (3, None), (4, "")]
    got = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["dice"]) for r in got] == [(1, "MIT", 1.0)]


def test_usual_licence_wordings_inside_prose(spark):
    mpl = license_scan.LICENSE_TEXTS["MPL-2.0"]
    texts = {
        "Licensed under the MIT License.": {"MIT"},
        "Licensed under CC BY 4.0.": {"CC-BY-4.0"},
        "Copyright 2020 Foo. Released under the MIT License. All rights reserved.": {"MIT"},
        "The text is under the Creative Commons Attribution-ShareAlike 3.0 licence, the code under the GNU\nLGPL v2.1 or later.": {"CC-BY-SA-3.0", "LGPL-2.1"},
        "Use it under the terms of the GNU General Public License, version 2.": {"GPL-2.0"},
        "SPDX-License-Identifier: MIT": {"MIT"},
        f"{'We wrote this long ago. ' * 9}{mpl.replace('Form', 'File')} {'More prose follows here. ' * 9}": {"MPL-2.0"},
        license_scan.LICENSE_TEXTS["LGPL-3.0"]: {"LGPL-3.0"},
        "He works under the MIT roof and has a driving license mit Foto.": set(),
    }
    got = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = [{r["license"] for r in got if r["doc_id"] == i} for i in range(len(texts))]
    assert found == list(texts.values())


def test_every_licence_wording_is_found_under_one_name(spark):
    known = [(name, text) for name, texts in license_scan.license_templates().items() for text in texts]
    rows = [(i, f"We wrote this long ago. Our work is shared {text} and everybody may read on here.") for i, (_, text) in enumerate(known)]
    got = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, (name, _) in enumerate(known)]
    pairs = lambda text: set(zip(text.split(), text.split()[1:]))
    for r in got:
        a, b = pairs(r["passage"]), pairs(r["template"])
        assert r["dice"] == pytest.approx(2 * len(a & b) / (len(a) + len(b)))


def test_licences_anywhere_in_very_long_texts(spark):
    notices = {0: "under the MIT license", 1_999: "under the ISC license", 3_997: "under the zlib license", 30_000: "under CC BY-NC 4.0"}
    text = " ".join(notices.get(i, "word") for i in range(30_001))
    got = license_scan.license_notices(spark.createDataFrame([(1, text), (1, text), (None, "x" * 300_000)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == sorted([(1, n) for n in ("MIT", "ISC", "Zlib", "CC-BY-NC-4.0")] * 2)


def test_repeated_words_do_not_rule_out_a_licence(spark):
    df = spark.createDataFrame([(1, "one two three four one two three four four five six")], "doc_id long, text string")
    got = license_scan.license_notices(df, {"counted": "one two three four five six"}).collect()
    assert [r["dice"] for r in got] == [pytest.approx(10 / 12)]


def test_url_rules_and_learned_verdicts(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow")]
    urls = [(1, "http://X.A.net/en/1?q"), (2, "http://b.net/z#t"), (3, "http://b.net"), (4, None), (5, "b.net/"), (6, "http://xnet/")]
    got = {r["page_id"]: r for r in url_filter.filter_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, trees=2).collect()}
    assert [got[i]["rule"] for i in range(1, 7)] == ["a.net/en/", "net/", None, None, None, None]
    assert (got[1]["host"], got[1]["path"], got[4]["host"], got[5]["path"]) == ("x.a.net", "/en/1", "", "")
    labelled = [(f"http://s{i}.org/" + ("1234567890" * 3 if i % 2 else "page"), "block" if i % 2 else "allow") for i in range(80)]
    new = spark.createDataFrame([(1, "http://new.org/98765432109876543210123"), (2, "http://new.org/page")], "page_id long, url string")
    found = url_filter.filter_urls(new, rules, spark.createDataFrame(labelled, "url string, verdict string"), trees=5)
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow"}


def test_urls_are_judged_by_their_pages_not_their_suffix(spark, tmp_path):
    # Made-up pages: long numbers in a URL go with junk text, under either suffix.
    prose, junk = " ".join(f"word{i}" for i in range(40)), "<script>var a = 1</script>" + "win $$$ now " * 20
    pages = [(i, f"http://s{i}.example.{'com' if i % 4 < 2 else 'org'}/it/" + ("1234567890" * 3 if i % 2 else "page"), f"<p>{junk if i % 2 else prose}</p>") for i in range(160)]
    pages += [(1000 + i, f"http://s{i}.example.{'com/de' if i % 2 else 'org/fr'}/page", f"<p>{prose}</p>") for i in range(20)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.url_verdicts_job(spark, str(tmp_path)).where("rule IS NULL").collect()
    assert len(got) == 160 and all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in got)


def test_suffixes_count_beyond_the_fitted_sample(spark):
    labelled = [(f"http://a.t{i}/{j}", "block" if i % 2 else "allow") for i in range(100, 300) for j in range(5)]
    new = spark.createDataFrame([(i, f"http://a.t{i}/9") for i in range(100, 300)], "page_id long, url string")
    found = url_filter.filter_urls(new, [], spark.createDataFrame(labelled, "url string, verdict string"), max_labelled=100, trees=3)
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in found.collect())


def test_network_gradients():
    network = gru.AttentionGru(size=4, hidden=3, seed=2)
    network.p = {k: 3 * v.astype(np.float64) for k, v in network.p.items()}
    grams, starts = gru.word_grams(["foo", "barx", "Éa", "b"])
    windows, labels = np.array([[0, 1, 2, 3], [1, 1, -1, -1], [3, 2, 0, -1]]), np.array([1.0, 0, 1])
    gradients = network.gradients(grams, starts, windows, labels)[1]
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, losses = network.p[name][at], []
        for step in (1e-3, -1e-3):
            network.p[name][at] = kept + step
            losses.append(network.gradients(grams, starts, windows, labels)[0])
        network.p[name][at] = kept
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(g[at], rel=1e-2, abs=1e-4)


def test_windows_of_texts_without_plain_spaces():
    words = [f"word{chr(97 + i % 26)}" for i in range(200)]
    texts = [s.join(words) for s in (" ", "\t", "\u00a0", "\u3000", "\n\t")] + ["".join(chr(0x4E00 + i) for i in range(1000))]
    found, windows, owner = toxicity.word_windows(pa.array(texts))
    assert np.bincount(owner).tolist() == [5] * 5 + [7]
    spelled = [[found[i].strip() for i in w if i >= 0] for w in windows]
    assert all(spelled[5 * k : 5 * k + 5] == spelled[:5] for k in range(1, 5))
    assert all(any(texts[5][i : i + 4] in w for s in spelled[25:] for w in s) for i in range(0, 996, 7))


def test_toxicity_and_language_on_held_out_texts(spark):
    r = np.random.default_rng(7)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet", "elit"], "bb": ["zkruh", "vchod", "mrzne", "strom", "hrad"]}
    rows = []
    for i in range(400):  # "grumblefoo" stands in for an insult
        lang, toxic = "ab"[i % 2] * 2, int(i % 5 == 0)
        text = [str(w) for w in r.choice(words[lang], int(r.integers(5, 120)))]
        if toxic:
            text[len(text) // 2] = "grumblefoo"
        rows.append((i, " ".join(text), lang, toxic))
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "12 !", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train = df.where("doc_id < 300")
    scores = {x["doc_id"]: x["score"] for x in toxicity.with_toxicity(df, toxicity.fit_toxicity(df, train.select("doc_id", "toxic"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, _, _, t in rows[300:400]]) >= 0.95
    assert all(0 <= scores[i] < 0.5 for i in (1000, 1001, 1002))
    found = {x["doc_id"]: x["lang_pred"] for x in language_id.with_language(df, language_id.fit_languages(train)).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows[300:400])
    assert [found[i] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert toxicity.fit_windows(pa.array([], pa.string()), np.zeros(0)).scores(pa.array(["a", None])).max() < 1e-6


def test_scorers_of_empty_tables_and_very_long_texts(spark):
    words = np.random.default_rng(9).choice(["alpha", "beta", "gamma", "delta", "epsilon"], 300_000)
    rows = [(1, " ".join(words), "en"), (2, "x" * 1_000_000, "en"), (3, None, None), (4, "eine kleine Notiz", "de"), (None, "alpha beta", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, 1), (1, 0)], "doc_id long, toxic int")
    nothing = docs.where("false")
    for learned in (docs, nothing):
        languages, toxic = language_id.fit_languages(learned), toxicity.fit_toxicity(learned, labels)
        for given, n in ((docs, 5), (nothing, 0)):
            named = language_id.with_language(given, languages).collect()
            scored = toxicity.with_toxicity(given, toxic).collect()
            assert len(named) == len(scored) == n
            assert all(0 <= r["score"] <= 1 for r in [*named, *scored])
            assert {r["lang_pred"] for r in named if r["doc_id"] == 3} <= {language_id.UNKNOWN}
    assert license_scan.license_notices(nothing).count() == 0
    assert {r["doc_id"] for r in license_scan.license_notices(docs).collect()} == set()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.filter_urls(pages, jobs.URL_RULES, url_filter.page_verdicts(pages)).count() == 0
