"""Archives, chat transcripts and vector search. All pages, turns and vectors are made up."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from citylake.llm import chat, topk, warc


def test_merging_runs_sorts():
    rng = random.Random(0)
    for k in (0, 1, 2, 3, 7, 12):
        runs = [sorted(rng.choices(range(40), k=rng.randint(0, 9))) for _ in range(k)]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(sum(runs, []))


def test_spilled_runs_come_back_in_order(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 3)
    rng = random.Random(1)
    for n in (0, 1, 10, 11, 95):
        entries = [(rng.choice("abc"), rng.randint(0, 5), None) for _ in range(n)]
        runs = warc.SpilledRuns(lambda e: e[:2], run_entries=10)
        runs.add(entries[: n // 2])
        runs.add(entries[n // 2 :])
        assert len(runs.held) < 10
        assert list(runs.merged()) == sorted(entries, key=lambda e: e[:2])


def test_archived_pages_come_back(spark):
    html = ["<p>one</p>", None, "", "<p>one</p>", "x\r\n\r\nWARC/1.1\r\n\r\n", "é" * 40_000, "<p>one</p>"]
    urls = ["http://b.example/x y", None, "https://www.a.example/?q=1#top", "http://[bad", "", "http://c.example", "http://b.example/"]
    pages = spark.createDataFrame([(i, u, h, 1) for i, (u, h) in enumerate(zip(urls, html))], "page_id bigint, url string, html string, size int")
    rows = warc.archive_pages(pages).collect()
    data = [(h or "").encode() for h in html]
    for r in rows:
        i = r["page_id"]
        last = max(j for j, d in enumerate(data) if d == data[i])
        assert r["payload_bytes"] == len(data[i])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data[i]).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == last else ("revisit", last))
    assert sorted(r["page_id"] for r in rows) == list(range(7))
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    assert warc.archive_pages(pages.where("false")).count() == 0


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")


def _talk(n, conv=1):
    """Questions and long answers in turn, few of them with a speaker."""
    rows = []
    for i in range(n):
        speaker = [("Human", "user"), ("bot", "ASSISTANT")][i % 2][i % 3 == 0] if i % 4 < 2 else None
        rows.append((conv, i, speaker, "why is that so?" if i % 2 == 0 else "Because of this. " * 12))
    return rows


def test_roles_are_recovered_across_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 60)
    table = _turns(spark, _talk(400)).repartition(4)
    got = chat.format_conversations(table).orderBy("turn").collect()
    assert [r["role"] for r in got] == ["user", "assistant"] * 200
    assert sum(not r["marked"] for r in got) == 200


def test_transcript_inside_a_text(spark):
    text = "User: hello?\nmore\n### Assistant:\nhi there\n[user] bye"
    rows = _turns(spark, [(1, 0, None, text), (2, None, None, None), (None, 1, "gpt", ""), (2, None, None, None)])
    got = chat.format_conversations(rows).collect()
    first = sorted((r["part"], r["role"], r["content"]) for r in got if r["conv_id"] == 1)
    assert first == [(0, "user", "hello?\nmore"), (1, "assistant", "hi there"), (2, "user", "bye")]
    assert len(got) == 6
    assert chat.format_conversations(rows.where("false")).count() == 0


def test_long_stretches_chain_like_one():
    model = chat.RoleModel({("follows", 1, 2): 50, ("follows", 2, 1): 40, ("follows", 4, 1): 9, ("kinds", 1, 3): 20, ("kinds", 2, 9): 30})
    rng = np.random.default_rng(1)
    evidence = list(rng.normal(size=(30, 4)))
    whole = model.decode(evidence, -1, None)
    first, second = model.stretch(evidence[:13])[-1], model.stretch(evidence[13:])[:-1]
    border = int((first[:, None] + second).max(axis=1).argmax())
    assert model.decode(evidence[:13], -1, border) + model.decode(evidence[13:], border, None) == whole


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_COMPONENTS", 600)
    monkeypatch.setattr(topk, "STEP", 3)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 16)) / 4
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (550, [float("nan")] * 16), (600, [None] * 16), (650, [1.0, 2.0]), (None, [0.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for q in range(0, 500, 50):
        score = whole @ whole[q]
        order = [j for j in np.lexsort((np.arange(500), -score)) if j != q][:5]
        expected += [(q, r + 1, int(j), int(score[j])) for r, j in enumerate(order)]
    assert sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 50 == 0).collect())) == expected


def test_search_beyond_doubles(spark):
    table = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1e30, 0.0]), (2, [-1e30, 0.0])], "vec_id bigint, embedding array<double>")
    got = topk.top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 2**63 - 1), (2, -(2**63))]


def test_search_of_repeated_and_empty_vectors(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, []), (4, []), (3, [0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3)
    got = topk.top_k(table, F.col("vec_id") % 2 == 0, k=3).orderBy("query_id", "rank").collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2 * 256**2), (0, 2, 1, 2 * 256**2), (0, 3, 3, 0), (2, 1, 4, 0), (4, 1, 2, 0)]
    assert topk.top_k(table.where("false"), F.lit(True)).count() == 0


def test_few_candidates_are_proven_before_the_last_segment():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, size=(400, 8)).astype(float)
    vectors[:5, 0] = 1000
    shard = topk.Shard(np.arange(400), vectors)
    possible = shard._possible(np.array([399]), np.array([[50.0] + [1.0] * 7]), 5)
    assert set(np.flatnonzero(possible[:, 0])) == set(range(5))
