"""The backoff model against a plain one, and operators whose rows are read again.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide.llm import exact_dedup, simhash, surrogates
from eventide.llm.katz import LARGE, discounts, katz_scores
from eventide.session import checkpoint_root


def plain_katz(texts: list[str], learn: list[bool], order: int):
    """log10 probability of each text, and the model, from dictionaries of counts per context."""
    docs = [[*t.lower().split(), None] for t in texts]
    counts = [defaultdict(Counter) for _ in range(order)]

    def contexts(words: list, i: int) -> list[tuple]:
        """The word's context at each level; nothing lies before a text."""
        return [tuple(["^", *words][max(0, i + 1 - n):i + 1]) for n in range(order)]

    for words in (d for d, known in zip(docs, learn, strict=True) if known):
        for i, word in enumerate(words):
            for level, context in enumerate(contexts(words, i)):
                counts[level][context][word] += 1
    factors = [discounts([sum(c == r for f in level.values() for c in f.values()) for r in range(1, LARGE + 2)]) for level in counts]

    def kept(level: int, count: int) -> float:
        return count * (1 if count > LARGE else factors[level][count])

    def p(level: int, context: tuple, word) -> float:
        follow = counts[level].get(context)
        if not follow:
            return p(level - 1, context[1:], word) if level else 0
        mass = sum(kept(level, c) for c in follow.values())
        total = sum(follow.values())
        total += mass >= total
        if follow[word]:
            return kept(level, follow[word]) / total
        if level == 0:
            return 1 - mass / total
        lower = context[1:] if len(context) == level else context
        seen = sum(p(level - 1, lower, w) for w, c in follow.items() if c)
        return (1 - mass / total) / max(1 - seen, 1e-9) * p(level - 1, lower, word)

    return [sum(math.log10(p(order - 1, contexts(d, i)[-1], w)) for i, w in enumerate(d)) for d in docs], p, counts


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_backoff_model(spark, order):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(12)], k=draw.randrange(1, 15))) for _ in range(150)] + ["w1 new w2", ""]
    learn = [i % 5 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, known) for i, (t, known) in enumerate(zip(texts, learn, strict=True))], "doc_id long, text string, known boolean")
    got = {r.doc_id: r for r in katz_scores(docs.repartition(3), F.col("known"), order=order).collect()}
    want, p, counts = plain_katz(texts, learn, order)
    for i, score in enumerate(want):
        assert abs(got[i].score - score) < 1e-5 * max(1, abs(score)), (texts[i], got[i].score, score)
    context = next(c for c in counts[-1] if len(c) == order - 1 and "^" not in c)
    vocabulary = [*counts[0][()], "never seen"]
    assert abs(sum(p(order - 1, context, w) for w in vocabulary) - 1) < 1e-9
    single = counts[0][()]
    total, kinds = sum(single.values()), len(single)
    for i, t in enumerate(texts):
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in [*t.split(), None])
        assert abs(got[i].base_score - base) < 1e-9 * max(1, abs(base))


def test_stored_tables_stay_small_beside_the_texts(spark):
    draw = random.Random(3)
    texts = [" ".join(f"word{int(draw.paretovariate(0.6)) % 40_000}" for _ in range(300)) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "eventide"
    before = set(root.glob("katz-*/*"))
    assert katz_scores(docs, F.col("doc_id") % 5 != 1, order=3).count() == len(texts)
    size = sum(f.stat().st_size for folder in set(root.glob("katz-*/*")) - before for f in folder.glob("*.parquet"))
    assert 0 < size < 0.3 * sum(map(len, texts))


def test_texts_are_scored_when_none_is_learned(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two"), (3, None)], "doc_id long, text string").repartition(2)
    rows = katz_scores(docs, F.lit(False), order=3).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [(1, 4, 0, 0, 0.0), (2, 3, 0, 0, 0.0), (3, 1, 0, 0, 0.0)]


def test_no_text_is_lost_when_files_are_cut_differently(spark, tmp_path):
    path, setting = str(tmp_path / "docs"), "spark.sql.files.minPartitionNum"
    texts = [f"{i} " + " ".join(str(hash((i, j)) % 9973) for j in range(12)) for i in range(400)]
    spark.createDataFrame([(i, texts[i % 400]) for i in range(1000)], "doc_id long, text string").coalesce(2).write.parquet(path)
    before = spark.conf.get(setting, None)
    try:
        for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_copies):
            spark.conf.set(setting, "2")
            kept = drop(spark.read.parquet(path))
            spark.conf.set(setting, "37")
            found = kept.collect()
            assert len(found) == 400 and {r.text for r in found} == set(texts)
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


def test_surrogates_differ_where_their_form_is_used_up(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.com" for a in letters for b in letters]
    docs = spark.createDataFrame([(i, f"write to {m} soon") for i, m in enumerate(mails)], "doc_id long, text string")
    new = [r.text.split()[2] for r in surrogates.replace_entities(docs, "made-up key").collect()]
    assert len(set(new)) == len(mails) and not set(new) & set(mails)


def test_long_keys_go_and_dates_stay(spark):
    texts = ["key sk-" + "Ab3" * 30, "on 20240115 and order 12345678", "call 555-123-4567 or 5551234567"]
    got = [r.text for r in surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert "Ab3Ab3" not in got[0] and len(got[0]) == len(texts[0])
    assert got[1] == texts[1]
    assert "4567" not in got[2]
