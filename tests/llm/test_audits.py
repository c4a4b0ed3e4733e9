"""Filter orders, token counts and the conversation trie against plain Python.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from eventide.llm import filter_audit, prefix_trie, token_counts

LONG = " ".join(f"word{i % 977}, and then{i % 31}!" for i in range(60_000))


def fails(text: str) -> str:
    """The letters of the text filters that ``text`` fails, word by word."""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    return "".join(f for f, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}.items() if bad)


def test_filter_orders_equal_a_run_per_order(spark):
    draw = random.Random(5)
    bodies = ["", "Short one", "many " * 300, " ".join(f"w{i}" for i in range(250)), "A" * 50 + " x" * 90, "price $5 " * 10,
              " ".join(f"w{i} #" for i in range(150)), "a b\x1cc", LONG]
    rows = [(i, draw.choice([*bodies, None]), draw.choice(["a", "b", "", None]), i, "x") for i in range(120)]
    rows += rows[:3]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed long, digest string")
    failed = filter_audit.failed_filters(docs)
    got = sorted(map(tuple, failed.collect()))
    texts = [(i, t or "", s or "") for i, t, s, *_ in rows]
    want = [(i, s, fails(t) + "E" * any(o == t and j < i for j, o, _ in texts)) for i, t, s in texts]
    assert got == sorted(want)

    result = filter_audit.filter_orders(failed, "ABCDE", {"odd_lost": F.col("doc_id") % 2 == 1}).collect()
    assert len(result) == 3 * 120 * 5
    by_step = {(r.part, r.filter_order, r.step): r for r in result}
    shapley = dict.fromkeys([(p, f) for p in ("a", "b", "") for f in "ABCDE"], 0)
    for part in ("a", "b", ""):
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in want if p == part]
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                all_failing = [f for _, p, f in want if p == part and letter in f]
                r = by_step[part, "".join(order), step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), len(all_failing) - len(gone))
                assert (r.unique_fails, r.odd_lost) == (all_failing.count(letter), sum(i % 2 for i, _ in gone))
                shapley[part, letter] += len(gone)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in result)


def test_filter_orders_of_no_rows_and_wrong_letters(spark):
    none = filter_audit.failed_filters(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert filter_audit.filter_orders(none, "AB", {}).count() == 0
    with pytest.raises(ValueError, match="different letters"):
        filter_audit.filter_orders(none, "AA", {})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_whole_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", " ", "it's  a test's\n\n end ", "<|endoftext|>a.b<|endoftext|> <|endof", "a   b\x1cc\x85 d　 e", "x" * 5000,
             "Ünï çödé, 漢字！ \U0001f600‍\U0001f600 .,;'s'll 12,5a", "\t\t\ta  b \r\n c", "don't!?...  (why), \"so\"."]
    texts += [LONG, LONG] if name.startswith("byte") else [LONG[:20_000]]
    draw = random.Random(2)
    texts += ["".join(draw.choice("abé Z1.,!'s\n\t  漢|<>") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path).collect()}
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        sizes = list(map(len, SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])))
    else:
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        sizes = [len(whole.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [got[i].n_tokens for i in range(len(texts))] == sizes
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert got[None].n_tokens > 0
    assert token_counts.token_counts(docs.where("doc_id < 0"), path).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """Each sequence of first turns with its figures, from all beginnings of all conversations."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    nodes = {}
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        nodes[path] = (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return nodes


def test_trie_equals_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HEAVY_PARENTS", 5)  # both ways to find a parent
    draw = random.Random(3)
    talks = {c: [(draw.choice(["user", "bot", ""]), draw.choice(["hi", "üb", "", "why"])) for _ in range(draw.choice([0, 1, 2, 3, 9]))]
             for c in range(150)}
    talks |= {c: [("user", "the same"), ("bot", "every time")] for c in range(1000, 1300)}
    rows = [(c, None if i == 0 else i, r or None, t or None, 1) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path int")
    ids = spark.createDataFrame([(c, c) for c in talks], "conv_id long, path long")
    got = sorted(tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect())
    assert got == sorted(plain_trie(talks).values(), key=lambda n: tuple(n))
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0


def test_turns_with_one_number_have_one_order(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b")]
    schema = "conv_id long, turn int, role string, text string"
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()
    assert sorted(n.n_convs for n in nodes) == [2, 2, 2]
