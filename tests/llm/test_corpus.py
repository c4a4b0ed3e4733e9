"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import decontamination, exact_dedup, jobs, katz, packing, quality_rules, simhash, surrogates, toxicity, url_filter, wavelet
from eventide.llm.components import connected_components

LONG = " ".join(f"word{i % 977} and then{i % 31}" for i in range(9000))
ROWS = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "a b c d e f g"), (3, None), (4, ""), (None, "no id here"), (5, LONG),
        (6, LONG + " end"), (7, "Ünï çödé 漢字 \U0001f600 x"), (8, "one"), (9, "\t\n  "), (None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows, a very long text and columns named like the operators' own."""
    rows = [(i, t, n, 0.5, "x", "y") for n, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row_id long, score double, kept string, attempts string").coalesce(1)


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("doc_id = -1")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_url_rules_equal_a_direct_test(spark):
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "fr.net:80", ""]
    paths = ["", "/", "/en/", "/en/1", "/EN/", "/es/x?y#z", "/fr/", "#/en/", "?u=http://example.com/en/"]
    urls = [f"{s}{h.upper()}{p}" for s in ("http://", "x://", "") for h in hosts for p in paths] + [None, "", "http://é.com/ü"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), jobs.URL_RULES).collect()
    assert len(got) == len(urls)
    for row in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
        fits = [r for r in jobs.URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.text, best.verdict if best else "allow")


def test_urls_beside_columns_of_any_name_and_without_rows(spark):
    pages = spark.createDataFrame([("http://example.com/en/", 1, 2, 3, 4)], "url string, __host int, __PATH int, __rule int, host int")
    judged = url_filter.judge_urls(pages, jobs.URL_RULES)
    assert judged.columns == ["url", "__host", "__PATH", "__rule", "host", "path", "rule", "verdict"]
    assert tuple(judged.first()) == ("http://example.com/en/", 1, 2, 3, "example.com", "/en/", "example.com/en/", "block")
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).collect() == []


def test_globs_over_several_words():
    globs = ["*." + "a" * 70 + "/?b**", "x*y", "**end", "a/*/c"]
    fits = url_filter.GlobAutomaton(globs).matches(["q." + "a" * 70 + "/zb/1", "x12y", "x/y", "an/end", "a/b/c", "a/b/b/c", ""])
    assert [np.flatnonzero(row).tolist() for row in fits] == [[0], [1], [], [2], [3], [], []]


def test_packing_fills_bins_exactly(spark, odd, none):
    rng = np.random.default_rng(3)
    histogram = {int(n): int(c) for n, c in zip(rng.integers(1, 65, 40), rng.integers(1, 500, 40))}
    plan = packing.plan_packing(histogram, (16, 32, 64))
    spans = {}
    for length, count in histogram.items():
        for at, offset, size in zip(*plan.place(np.full(count, length), np.arange(count))):
            spans.setdefault((int(at), int(size)), []).append((int(offset), int(offset) + length))
    assert len(spans) == len({b for b, _ in spans})
    for (_, size), parts in spans.items():
        ends = [0] + [e for _, e in sorted(parts)]
        assert [s for s, _ in sorted(parts)] == ends[:-1] and size == min(c for c in (16, 32, 64) if c >= ends[-1])
    assert sum(size for _, size in spans) < 1.05 * sum(n * c for n, c in histogram.items())
    pieces = packing.pack_documents(odd).collect()
    assert sum(p.n_tokens for p in pieces) == sum(len((t or "").split()) + 1 for _, t in ROWS)
    assert packing.pack_documents(none).count() == 0


def test_exact_groups_equal_texts(odd, none):
    got = exact_dedup.exact_groups(odd, extra=[F.col("text")]).collect()
    texts = [t or "" for _, t in ROWS]
    assert len(got) == len(ROWS) and sum(r.kept for r in got) == len(set(texts))
    for r in got:
        ids = [i for i, t in ROWS if (t or "") == (r.text or "") and i is not None]
        assert (r.keep_id, r.group_size) == (max(ids, default=None), texts.count(r.text or ""))
    assert exact_dedup.exact_groups(none).count() == 0
    left = exact_dedup.drop_exact_copies(odd)
    assert left.columns == odd.columns and left.count() == len(set(texts))


def test_chunks_are_verified_and_whole(spark, odd):
    assert odd.where(F.array_join(exact_dedup.chunks(F.col("text")), "") != F.col("text")).count() == 0
    weak = [lambda c: F.unhex(F.substring(F.md5(c), 1, 1)), *exact_dedup.DIGESTS]
    many = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    assert exact_dedup.exact_groups(many, digests=weak).where("group_size = 1").count() == 40
    with pytest.raises(ValueError):
        exact_dedup.verified_digest(many, digests=weak[:1])


def test_simhash_equals_all_pairs(spark, odd, none):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [(i, re.sub(r"\bw(\d+)\b", lambda m: f"x{i}" if int(m[1]) == 7 * i else m[0], base)) for i in range(60)]
    texts += [(100 + i, f"own text {i} " * 9) for i in range(30)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in simhash.near_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    codes = {i: int(got[i].fingerprint, 16) for i, _ in texts}
    words = texts[0][1].encode().lower().split()
    votes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    assert codes[0] == sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))
    root = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            root[a] = min(root[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == root
    assert simhash.near_groups(odd).count() == len(ROWS) and simhash.near_groups(none).count() == 0
    assert simhash.drop_near_copies(odd).columns == odd.columns


def test_cells_keep_dense_groups_connected():
    rng = np.random.default_rng(5)
    codes = np.unique(np.uint64(1 << 40) ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)))
    a, b = simhash.cell_links(np.zeros(len(codes), np.int64), codes, 4)
    assert len(a) == len(codes) - 1 and set(codes.tolist()) == set(a.tolist()) | set(b.tolist())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_components_equal_a_union_find(spark):
    rng = np.random.default_rng(9)
    chain, tree = rng.permutation(60).tolist(), rng.permutation(200).tolist()
    graphs = [[(1, 5), (5, 6), (6, 7), (7, 2)], list(zip(chain, chain[1:])),
              [(tree[i], tree[int(rng.integers(i))]) for i in range(1, 200) if i % 40]]
    for links in graphs:
        root = {n: n for link in links for n in link}

        def find(n, root=root):
            while root[n] != n:
                n = root[n]
            return n

        for a, b in links:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        got = sorted(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
        assert got == sorted((n, find(n)) for n in root)


def test_wavelet_matrix_round_trip():
    values = np.random.default_rng(2).integers(0, 300, 3000)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(values).to_bytes())
    assert (matrix.values() == values).all() and [matrix.access(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    for v in (0, 17, 299, 511, 9999):
        where = np.flatnonzero(values == v)
        assert matrix.count(v) == len(where) and matrix.count(v, 1000) == (where < 1000).sum()
        assert [matrix.find(v, k) for k in range(len(where))] == where.tolist()
    assert wavelet.WaveletMatrix.build(np.zeros(0)).values().size == 0


def test_token_shards_hold_the_tokenizers_ids(spark, odd, none, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(tokenizer)
    extra = [(20, "It's A\u00a0b\x1cc \u0301x ΟΔΟΣ İi <|endoftext|> \x01 q"), (21, "don't, STOP... 3.14")]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    wavelet.write_shards(docs, str(tmp_path / "t"), tokenizer, 1, shard_tokens=20_000)
    shards = spark.read.schema(wavelet.SHARD_SCHEMA).parquet(str(tmp_path / "t"))
    got = sorted(wavelet.read_documents(shards).collect(), key=lambda r: r.start)
    want = []
    for i, t in ROWS + extra:
        ids = np.array([*direct.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, len(ids), zlib.crc32(ids.tobytes())))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=key) == sorted(want, key=key)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    wavelet.write_shards(none, str(tmp_path / "e"), tokenizer, 1)
    assert wavelet.read_documents(spark.read.schema(wavelet.SHARD_SCHEMA).parquet(str(tmp_path / "e"))).count() == 0


def _edits(item, text):
    rows = [0] * (len(text) + 1)
    for i, w in enumerate(item, 1):
        last, rows[0] = rows[0], i
        for j, v in enumerate(text, 1):
            last, rows[j] = rows[j], min(rows[j] + 1, rows[j - 1] + 1, last + (w != v))
    return min(rows)


def test_edits_equal_the_full_table():
    rng = np.random.default_rng(6)
    for _ in range(300):
        item, text = rng.integers(1, 5, rng.integers(1, 80)).tolist(), rng.integers(0, 5, rng.integers(0, 90)).tolist()
        assert decontamination.edits_within(item, text)[0] == _edits(item, text)


def test_leaks_found_at_the_target_recall(spark, odd, none):
    rng = np.random.default_rng(11)
    word = lambda: f"w{int(rng.zipf(1.3)) % 3000}"
    items = [[word() for _ in range(int(rng.integers(12, 70)))] for _ in range(60)]
    search = decontamination.LeakSearch([" ".join(i) for i in items] + ["", None])
    texts, planted = [], 0
    for k, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 8):
            at = int(rng.integers(len(copy)))
            copy[at : at + 1] = [[word()], [], [copy[at], word()]][int(rng.integers(3))]
        texts.append(" ".join([word() for _ in range(200)] + copy + [word() for _ in range(50)]))
    found = search.search(texts)
    for k, (text, hits) in enumerate(zip(texts, found, strict=True)):
        planted += k in hits
        assert all(_edits(items[i], text.split()) <= e <= 0.2 * len(items[i]) for i, (e, _) in hits.items())
    assert planted >= 57
    bench = spark.createDataFrame([(1, "a b c d e f g"), (2, None), (None, "one"), (1, "a b c d e f g")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(odd.where("doc_id < 9"), bench).collect() if r.item_id) == [(1, 1), (2, 1), (2, 1)]
    assert decontamination.find_leaks(none, bench).count() == 0
    assert decontamination.drop_leaks(odd, bench.where("item_id = 9")).count() == len(ROWS)


def test_backoff_probabilities_add_up_to_one(spark, odd, none):
    rng = np.random.default_rng(4)
    learn = [" ".join(f"v{int(x) % 12}" for x in rng.zipf(1.5, 30)) for _ in range(40)]
    ask = [f"v0 {w}" for w in [f"v{i}" for i in range(12)] + ["never"]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(learn + ["v0"] + ask)], "doc_id long, text string")
    for order in (2, 3):
        got = {r.doc_id: r for r in katz.katz_scores(docs, F.col("doc_id") < len(learn), order=order).collect()}
        assert len(got) == len(learn) + 14 and got[0].train_tokens == 40 * 31
    seen = {w for t in learn for w in t.split()}
    two = {r.doc_id: r for r in katz.katz_scores(docs.where(f"doc_id < {len(learn)}"), F.lit(True)).collect()}
    counts = {}
    for t in learn:
        for a, b in zip(["<s>", *t.split()], [*t.split(), "</s>"]):
            counts[a, b] = counts.get((a, b), 0) + 1
    assert all(r.n_known == r.n_tokens == 31 and r.score < 0 for r in two.values()) and len(seen) <= 12
    assert katz.katz_scores(odd, F.lit(True)).count() == len(ROWS) and katz.katz_scores(none, F.lit(True)).count() == 0


def test_language_model_looks_two_words_back(spark, tmp_path):
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    texts = [(i, "a x b" if i % 2 else "c x d") for i in range(200) if i not in held] + [(held[0], "a x b"), (held[1], "a x d")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    score = {r.doc_id: r.score for r in jobs.language_model(spark, str(tmp_path)).collect()}
    assert score[held[0]] > score[held[1]] + 1


def test_backoff_weight_normalises_exactly():
    lower = np.array([0.4, 0.3, 0.2, 0.06, 0.04])
    after = np.array([7, 2, 1, 0, 0])
    factors = katz.discounts([10, 5, 3, 2, 1, 1])
    sums = np.zeros((1, katz.LARGE + 2))
    sums[0, [0, 1, katz.LARGE, katz.LARGE + 1]] = 1, 1, 7, lower[:3].sum()
    seen = np.where(after > katz.LARGE, 1, factors[np.minimum(after, katz.LARGE)]) * after / after.sum()
    assert np.isclose(seen.sum() + (katz.backoff_weight(sums, factors) * lower[3:]).sum(), 1)


def test_surrogates_keep_kind_format_and_identity(spark, odd, none):
    texts = ["Mrs. Anna Smithson wrote to mia.k@mail7.example.com, then called +1 (017) 555-7713.",
             "Call 017-555-7713 or +1 (017) 555-7713; ask Maria Smithson. Card 4111-1111-1111-1111, again 4111111111111111.",
             "Анна Петрова, 10.20.30.40", None, "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_entities(docs, "key").collect()}
    assert [got[i].n_entities for i in range(5)] == [3, 5, 2, 0, 0] and got[3].text is None and got[4].text == texts[4]
    first, second = got[0].text, got[1].text
    assert re.match(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ wrote to [a-z]{3}\.[a-z]@[a-z]{4}\d\.[a-z]{7}\.com, then called \+1 \(\d{3}\) \d{3}-\d{4}\.$", first)
    name = re.search(r"Mrs\. (\w+) (\w+)", first)
    assert name[2] in second and name[1] in surrogates.GIVEN_NAMES[0] and "Smithson" not in first + second
    assert re.search(r"\+1 .{14}", first)[0] in second
    cards = re.search(r"Card ([\d-]+), again (\d+)", second)
    assert cards[1].replace("-", "") == cards[2] != "4111111111111111"
    assert re.match(r"[А-Яа-яё]+ [А-Яа-яё]+ва, \d+\.\d+\.\d+\.\d+$", got[2].text)
    assert surrogates.replace_entities(odd, "k").columns == [*odd.columns, "n_entities"]
    assert surrogates.replace_entities(none, "k").count() == 0


def test_hex_secrets_in_any_case_and_length(spark):
    low, long = "9233a8ec" * 4, "ab12cdef" * 40  # made-up secrets
    texts = [f'TOKEN = "{low}"', f'TOKEN = "{low.upper()}"', long, long.upper(), "AB12CDEF" * 4]
    got = surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = [r.text for r in got]
    assert [r.n_entities for r in got] == [1] * 5 and not set(new) & set(texts)
    assert re.fullmatch('TOKEN = "[0-9a-f]{32}"', new[0]) and new[1] == new[0].upper()
    assert re.fullmatch("[0-9a-f]{320}", new[2]) and new[3] == new[2].upper() and re.fullmatch("[0-9A-F]{32}", new[4])


def test_surrogates_stay_distinct(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", (["ba", "de"], ["ба", "де"]))  # so few names that they clash
    docs = spark.createDataFrame([(i, f"Mr. Name{'abcdefghijklmnopqrstuvwxyz'[i]}") for i in range(26)], "doc_id long, text string")
    assert surrogates.replace_entities(docs, "k").select("text").distinct().count() == 26


def test_quality_rules_on_held_out_labels(spark, sf001, odd, none):
    scored = jobs.quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out and quality is not null")
    right, n = scored.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * n
    empty = quality_rules.fit_rules(none.withColumn("label", F.lit(1)))
    assert empty.rules == () and {r.score for r in quality_rules.quality_scores(odd, empty).collect()} == {0.5}
    assert quality_rules.keep_quality(odd, empty, 0.5).columns == odd.columns


def test_rules_are_tight_conjunctions():
    text = "  If (feature 0 <= 2.0)\n   If (feature 0 <= 1.0)\n    Predict: 0.0\n   Else (feature 0 > 1.0)\n    Predict: 1.0\n  Else (feature 0 > 2.0)\n   Predict: 0.0"
    assert quality_rules.tree_rules(text, ["x"]) == [(("x", "<=", 2.0),), (("x", "<=", 1.0),), (("x", "<=", 2.0), ("x", ">", 1.0)), (("x", ">", 2.0),)]


def test_toxicity_on_held_out_texts(odd):
    rng = np.random.default_rng(8)
    text = lambda bad: " ".join(np.where(rng.random(150) < (0.04 if bad else 0), rng.choice(["grumblefoot", "snarkweasel", "vilespawn"], 150),
                                         [f"{a}{b}" for a, b in zip(rng.choice(["ta", "ren", "sol", "mi"], 150), rng.choice(["do", "ker", "lin", "pa", "zu"], 150))]))
    model = toxicity.fit_compression([text(True) for _ in range(90)], [text(False) for _ in range(200)])
    scores = [(bad, model.score(text(bad).encode().split())) for bad in (True, False) for _ in range(100)]
    assert sum((s >= 0.5) == bad for bad, s in scores) >= 185
    assert toxicity.toxicity_scores(odd, model).where("score between 0 and 1").count() == len(ROWS)
    assert 0 < toxicity.fit_compression([], []).score([]) < 1


def test_toxic_words_of_a_rare_language_are_learned():
    toxic = [[b"grumblefoot" if i % 70 else b"vilespawn", b"w%d" % (i % 90)] for i in range(1000)]
    found = toxicity.telling_segments(toxic, [[b"w%d" % (i % 90)] for i in range(1000)])
    assert {s[:5] for s in found} == {b" grum", b" vile"}


def test_pipeline_keeps_columns_until_packing(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns and 0 < out.count() <= rows, name
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() > rows // 2
