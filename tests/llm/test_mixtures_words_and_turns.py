"""Source mixtures, spelling variants and the conversation trie against plain Python over odd rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from custlytics.llm import conversation_trie, source_mixing, spelling_variants

# Texts, words and turns below are made up for these tests.


@pytest.fixture(scope="module")
def sourced(spark):
    sizes = {"a": [30, 0, 500], "b": [4000, 4000, 9000], "é": [20], None: [7, 7]}
    rows = [(i, s, " \n" + " ".join(f"w{j}" for j in range(n)) + "\t", "clash")
            for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    return spark.createDataFrame([*rows, rows[-1], (None, "a", None, "clash")],
                                 "doc_id long, source string, text string, row string")


def test_targets_share_all_words_within_three_passes(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), ("d", 0), (None, 40)], "source string, size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # a, d and the null source are full; b and c share the rest as 2 to 1.
    assert got == pytest.approx({"a": 30, "d": 0, None: 120, "b": 1400 * 2 / 3, "c": 1400 / 3})


def test_mixture_meets_targets_and_returns_its_texts(sourced, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_WORDS", 64)
    monkeypatch.setattr(source_mixing, "SHARD_BLOCKS", 50)
    documents, pieces = source_mixing.mix(sourced)
    rows, taken = documents.toPandas(), pieces.toPandas()
    assert len(rows) == sourced.count() and rows["size"].sum() == 17571
    by_row = taken.groupby("row")["words"].sum().reindex(rows["row"]).fillna(0).to_numpy()
    assert (by_row <= 3 * rows["size"]).all()
    rows["taken"] = by_row
    for _, source in rows.groupby(rows["source"].fillna("none")):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 64
    assert taken["shard"].nunique() == 6
    assert all(sorted(p) == list(range(len(p))) for _, p in taken.groupby("shard")["place"])
    again = source_mixing.mix(sourced)[1].toPandas()
    order = ["shard", "place"]
    assert taken.sort_values(order)["words"].tolist() == again.sort_values(order)["words"].tolist()
    unique = sourced.filter("source != 'none'").dropDuplicates(["doc_id"])
    for r in source_mixing.piece_texts(unique, pieces).join(pieces, ["shard", "place", "id"]).collect():
        assert r.text.split() == [f"w{j}" for j in range(r.first_word, r.first_word + r.words)]


def test_mixture_of_nothing(spark, sourced):
    documents, pieces = source_mixing.mix(sourced.limit(0))
    assert documents.count() == pieces.count() == 0
    documents, pieces = source_mixing.mix(spark.createDataFrame([(1, "a", " "), (2, None, None)], "doc_id long, source string, text string"))
    assert documents.count() == 2 and pieces.count() == 0


def test_splitting_tree_keeps_margins_and_mixes_evenly(spark):
    quotas = {0: 4000, 1: 0, 2: 37, 3: 12000}
    dealt = source_mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source_no int, draws long"), 33).toPandas()
    assert dealt.groupby("source_no")["n"].sum().to_dict() == {k: n for k, n in quotas.items() if n}
    shards = dealt.groupby("shard")["n"].sum()
    assert len(shards) == 33 and shards.max() - shards.min() <= 1
    # A shard of 486 blocks holds 121 of the first source, give or take nine.
    first = dealt[dealt["source_no"] == 0]["n"]
    assert 4 < first.std() < 15 and (abs(first - 4000 / 33) < 50).all()


WORDS = ["house", "houses", "hause", "hose", "mouse", "aaaaa", "aaaa", "aaaaaa", "étuve", "étuvé", "abcdef", "badcef",
         "abcdeg", "xbcdef", "x" * 9000, "x" * 9001, "straße", "strasse", "strase"]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [512, 2])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    texts = [None, "", "123 __"] + [" ".join([w.capitalize() + "9"] * (3 + 5 * (i % 4)) + ["rare"]) for i, w in enumerate(WORDS)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(
        str.maketrans(spelling_variants.UPPER, spelling_variants.LOWER))))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    neighbours = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: next((v for v in neighbours[w][:1] if counts[v] >= 2 * counts[w]), None) for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(neighbours[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {tuple(r) for r in spelling_variants.group_variants(docs).collect()} == want
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0


def test_edits():
    for a in WORDS[:14]:
        for b in WORDS[:14]:
            assert spelling_variants.one_edit_apart(a, b) == (a != b and near(a, b))


def trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = {n: ",".join(str(c) for c in sorted(m) if conversations[c] == n) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def test_conversation_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", 10)
    hello, answer, odd = ("user", "hello"), ("assistant", "é😀 yes"), ("", "")
    conversations = {3: (hello, answer), 11: (hello, answer), 2: (hello,), 100: (hello, answer, hello), 7: (odd, odd, hello),
                     8: (odd,) * 60, 5: ((hello[1], hello[0]),), 9: (), **{i: (hello, answer, odd) for i in range(200, 230)}}
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1] + [(None, 1, "user", "nobody's", "clash")],
                                  "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(9,)], "conv_id long")
    got = conversation_trie.prefix_nodes(turns, ids).fillna(-1).collect()
    assert sorted(map(tuple, got)) == trie(conversations)
    assert conversation_trie.prefix_nodes(turns.limit(0)).count() == 0
    assert [tuple(r)[:4] for r in conversation_trie.prefix_nodes(turns.limit(0), ids).collect()] == [(9, 0, None, 1)]


def test_slots_have_no_gaps_and_tell_digests_apart(monkeypatch):
    digests = np.array([[1, 2], [3, 4], [1, 2], [5, 6]], np.int64)
    keys = conversation_trie.slot_keys
    # The first seed gives every digest the same key.
    monkeypatch.setattr(conversation_trie, "slot_keys", lambda d, seed: keys(d, seed) * np.uint64(seed > 0))
    slot, first, seed = conversation_trie.slots(digests)
    assert seed == 1 and sorted(set(slot)) == [0, 1, 2] and slot[0] == slot[2]
    assert (digests[first][slot] == digests).all()


def test_ids_are_hashed_across_batches():
    batches = [pd.DataFrame({"a": [1, 1], "b": [1, 1], "conv_id": [3, 5]}), pd.DataFrame({"a": [1, 2], "b": [1, 1], "conv_id": [40, 6]})]
    got = pd.concat(conversation_trie._digests_of_ids(iter(batches)))
    assert got["ends_sha256"].tolist() == [hashlib.sha256(t).hexdigest() for t in (b"3,5,40", b"6")]
