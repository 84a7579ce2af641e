"""Similar documents, aligned tokenizers and conversation tries, against brute force.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from citylake.llm import alignment, jaccard, storage, trie

BYTE_BPE, PIECE_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(n)]


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _components(texts):
    """Smallest position that each text reaches through pairs with 90 percent in common."""
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("tile", "lookup"), [(1 << 16, jaccard.LOOKUP_ROWS), (300, jaccard.LOOKUP_ROWS), (300, 5)])
def test_similar_documents_match_all_pairs(spark, monkeypatch, tile, lookup):
    monkeypatch.setattr(jaccard, "TILE_TOKENS", tile)
    monkeypatch.setattr(jaccard, "LOOKUP_ROWS", lookup)
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "two words", "é É", "É É", "a b c", "a b c", "a b c d"]
    passage = _words(rng, 60)
    for _ in range(12):
        base = _words(rng, rng.choice([12, 40, 150, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            # Copies of copies, each a little further away, so that some are linked through others only.
            base = list(base)
            base[rng.randrange(len(base))] = "new"
            texts.append(" ".join(base).upper())
        texts.append(" ".join(passage + _words(rng, rng.randint(0, 9))))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, row int, size int")
    got = {r["doc_id"]: r for r in jaccard.similar_documents(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(_components(texts)))
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(_shingles(t)) for i, t in enumerate(texts)}


def test_prefixes_are_shuffled_once_by_token_and_once_by_document(spark, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return storage.stored(df, name)

    monkeypatch.setattr(jaccard, "stored", stored)
    monkeypatch.setattr(jaccard, "LOOKUP_ROWS", 0)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text), (2, text + " x"), (1, text), (0, "alone here now")], "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert got == {(3, 1), (2, 1), (1, 1), (0, 0)}
    assert plans["keys"].count("Exchange hashpartitioning") == 2


def test_similar_documents_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "x y z"), (None, None)], "doc_id bigint, text string")
    got = Counter(map(tuple, jaccard.similar_documents(docs).collect()))
    assert got == Counter({(None, 2, 4): 2, (4, 2, 4): 2, (None, 1, None): 1, (None, 0, None): 1})
    assert jaccard.similar_documents(docs.where("false")).count() == 0


def test_prefixes_grow_with_frequent_tokens():
    tokens = np.arange(100)
    rare, often = np.ones(100, int), np.where(tokens < 11, 50, 1)
    (short, long), lengths = jaccard.choose_prefixes([tokens, tokens], [rare, often], 90)
    assert short < long and lengths == [10 + short, 10 + long]


def _aligned(text, a, b):
    """``(a, b)`` of all overlapping tokens and the text of the groups, token by token."""
    sides, at = [], 0
    for ids, spelled in (a, b):
        at, rows = 0, []
        for i in ids:
            rows.append((at, at + len(spelled[i]), i))
            at = rows[-1][1]
        sides.append(rows)
    links = [(x[2], y[2]) for x in sides[0] for y in sides[1] if x[0] < y[1] and y[0] < x[1]]
    groups, low = [], 0
    for end in sorted({r[1] for r in sides[0]} & {r[1] for r in sides[1]}):
        groups.append("|".join(",".join(str(i) for _, e, i in rows if low < e <= end) for rows in sides))
        low = end
    return links, groups


def test_joined_words_align_like_single_ones():
    words = ["plain", "words,", "<s>", "<|endoftext|>", "x=1;", "--", "don't", "12345", "a\\b", "▁", "naïve", "zzzzqqqq", " two", "tab\tbed"]
    joined, single = (alignment.Aligner(BYTE_BPE, PIECE_BPE) for _ in range(2))
    runs = []
    whole = joined._align_run
    joined._align_run = lambda run: runs.append(len(run)) or whole(run)
    joined._align(words)
    single._align_each(words)
    assert joined.known == single.known and runs == [10]


def test_alignment_matches_token_by_token(spark):
    texts = [
        None, "", " ", "\n", " x", "x  ", "a <|endoftext|> <s> </s> <unk> <0x41> b", "x▁y", "日本語 😀😀 é \r\n {\r\n }\r x;\r\n",
        "a  b \n c\t d ", "\x00 a\x1c b\x85 c　 d​ e", "ﬁ ½ Å", "word word Word", "word " * 300, "Übergröße, naïve.\nNext", "y" * 5000,
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, a int")
    got = {r["doc_id"]: r for r in alignment.align_tokens(docs, BYTE_BPE, PIECE_BPE).collect()}
    tools = alignment.aligner(BYTE_BPE, PIECE_BPE)
    want = {}
    for i, text in enumerate(texts):
        a = tools.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tools.b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if text and b"".join(tools.a_bytes[t] for t in a) == b"".join(tools.b_bytes[t] for t in b) == whole:
            want[i] = len(a), len(b), *_aligned(text, (a, tools.a_bytes), (b, tools.b_bytes))
        else:
            want[i] = 0, 0, [], []
    counts = Counter(pair for *_, links, _ in want.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, (n_a, n_b, links, groups) in want.items():
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected = (i, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
        assert tuple(got[i]) == expected
    assert want[7][0] == 0 and want[8][0] > 0
    assert alignment.align_tokens(docs.where("false"), BYTE_BPE, PIECE_BPE).count() == 0


def _trie(conversations):
    """All nodes of the trie of ``{conv_id: [(role, text), ...]}``, by walking every path."""
    members, below = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    leaves, saved, nodes = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            below[path[:-1]].append(path)
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        nodes.add(
            (members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())
        )
    return nodes


@pytest.mark.parametrize("small", [False, True])
def test_trie_matches_walking_every_path(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(trie, "PART_TURNS", 40)
        monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 3)
        monkeypatch.setattr(trie, "JOINED", 2)
    rng = random.Random(2)
    conversations = {}
    for conv in range(60):
        start = conversations[rng.randrange(conv)] if conv else []
        conversations[conv] = start[: rng.randint(0, 5)] + [(rng.choice(["user", ""]), rng.choice(["hi", "", "ünder 😀"])) for _ in range(rng.randint(1, 3))]
    conversations[-7] = [("user", f"turn {i}") for i in range(150)]
    conversations[99] = conversations[-7][:149]
    rows = [(c, None if i == 0 else i, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)], "conv_id bigint, turn bigint, role string, text string, key int")
    listed = spark.createDataFrame([(3,), (1000,), (1000,), (None,)], "conv_id bigint")
    got = trie.conversation_trie(turns, listed).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _trie(conversations | {1000: []})))
    assert trie.conversation_trie(turns.where("false")).count() == 0


def test_queue_keeps_order_when_it_spills():
    rng = random.Random(1)
    sent = [(rng.randrange(30).to_bytes(24), rng.randrange(9), rng.randrange(9)) for _ in range(200)]
    queue = trie.MessageQueue(held=7)
    for message in sent:
        queue.send(*message)
    for address in sorted({a for a, *_ in sent}):
        assert queue.receive(address) == tuple(sum(m[k] for m in sent if m[0] == address) for k in (1, 2))
