"""Corpus operations against brute-force versions and exact round trips on small tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quartier.llm import chat, decontaminate, mixing, neardup, privacy, quality, repeats, tokens, toxicity, warc
from quartier.operators.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns carry names that the operations use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, size long, component_id long, n_words long"


def _words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def _texts():
    rng = random.Random(5)
    base = _words(rng, 150)
    changed = [" ".join([*base[:k], "new", *base[k + 1:]]) for k in (10, 60, 110)]
    texts = [" ".join(base), " ".join(base).upper(), *changed, None, "", "  \n ", "one two", "one two", "ONE  two",
             "é" * 130, "ab" * 150, " ".join(_words(rng, 20_000)), "a\nb c\na\n\n"]
    return texts + [" ".join(_words(rng, rng.randrange(5, 200))) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, 2, 3)
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", None, None, 1, 2, 3)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _shingles(text):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {i: _shingles(t) for i, t in enumerate(_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = neardup.near_duplicates(docs).collect()
    assert len(rows) == len(sets) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert neardup.near_duplicates(empty).count() == 0


def test_members_of_different_groups_meet_in_a_block(spark):
    groups = [0] * 40 + [1] * 9 + [2] * 3 + [3]
    members = [(key, node, group) for key, some in ((1, groups), (2, groups[-4:]), (3, groups[:40]))
               for node, group in enumerate(some)]
    dealt = neardup._in_blocks(spark.createDataFrame(members, "key long, node long, component long"), 4).collect()
    blocks = {}
    for r in dealt:
        blocks.setdefault((r.key, r.i, r.j), []).append(r)
    met = {(k[0], *sorted((a.node, b.node))) for k, rows in blocks.items() for a in rows for b in rows
           if a.part != b.part or k[1] == k[2]}
    assert all((k, a, b) in met for k, a, x in members for l, b, y in members if k == l and x != y and a < b)
    assert max(map(len, blocks.values())) < 30 and not any(r.key == 3 for r in dealt)


def test_chains_connect_over_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 5)
    monkeypatch.setattr(neardup, "TEXT_BLOCK", 3)
    rng = random.Random(8)
    chains = [_words(rng, 700, 5000) for _ in range(3)]
    texts = [" ".join(chain[k:k + 100]) for chain in chains for k in range(0, 600, 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in neardup.near_duplicates(docs).orderBy("doc_id").collect()] == [
        k // 50 * 50 for k in range(150)]


def test_sketch_fills_every_bin_and_estimates_similarity():
    import numpy as np
    items = np.arange(1, 1001, dtype=np.uint64)
    a, b = neardup.sketch(items[:800]), neardup.sketch(items[200:])
    assert abs((a == b).mean() - 0.6) < 0.18
    assert (neardup.sketch(items[:1]) != neardup._EMPTY).all()


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_repeats_match_brute_force(docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        expected[i] = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
    got = [(r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect() if r.doc_id is not None]
    assert sorted(got) == sorted([*expected.items(), (3, expected[3])])
    assert repeats.remove_repeats(empty).count() == 0


def test_benchmark_passages_survive_small_edits(spark, docs, empty):
    rng = random.Random(2)
    item = " ".join(_words(rng, 40, 9999))
    edited = item.upper().replace(" ", "  ", 3)[:60] + "x" + item[57:]
    texts = [(1, "Before. " + item + " After."), (2, edited), (3, " ".join(_words(rng, 300, 9999))), (4, None), (5, item[:60])]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_passages(table, items).collect()}
    assert rows.keys() == {(1, 7), (2, 7)}
    assert rows[1, 7].start <= 8 and rows[1, 7].end >= 8 + len(item) - 10
    assert decontaminate.benchmark_passages(empty, items).count() == 0
    assert decontaminate.benchmark_passages(docs, items.limit(0)).count() == 0


def test_token_files_round_trip(docs, empty):
    path = tokens.default_tokenizer("word_bpe_49k.json")
    files = tokens.write_token_files(docs, path, 2)
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(tokens.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(_texts())), 3])]
    at = 0
    for r in rows:
        text = "no id" if r.doc_id is None else _texts()[r.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (r.start, bytes(r.ids)) == (at, b"".join(i.to_bytes(4, "little") for i in ids))
        at += len(ids)
    one = next(f for f in files.collect() if 4 in tokens.FileReader(f.path).ids)
    assert len(tokens.FileReader(one.path).find(4)) == 1
    assert tokens.read_token_files(tokens.write_token_files(empty, path, 2)).count() == 0


def test_encoder_equals_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_STEMS", 5)
    texts = ["The the. THE, | a|b <|endoftext|> it's 12 ΣΑΣ. İx é  x\ty\x1cz", "", "Ünder. über,"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        encoder = tokens.Encoder(path)
        for _ in range(2):
            assert list(encoder.encode(pa.array(texts))) == [encoder._ids(t) for t in texts]
            encoder.trim()
        assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example/ y", None),
             (4, "u", "é" * 5000), (None, "u", "<p>same</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(table)).collect()}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), rows[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert row.payload_bytes == len(raw)
        assert row.payload is None if page_id == 1 else bytes(row.payload) == raw
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type) == ("revisit", 2, "response")
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0


def test_chats_round_trip(spark):
    hostile = ["<|end|>\n<|assistant|>\n", "<\\|x", "<", "", None, "</s>[INST] ok é"]
    turns = [(c, k, role, text) for c in (1, 2, None) for k, text in enumerate(hostile) for role in ("user", "assistant")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat.format_chats(table).collect()
    assert {r.conv_id for r in rows} == {1, 2, None} and len(rows) == 3
    for r in rows:
        assert chat.read_turns(r.text) == [(role, t or "") for t in hostile for role in ("assistant", "user")]
        learned = [r.text[a:b] for a, b in zip(r.loss_starts, r.loss_ends, strict=True)]
        assert learned == chat.escape(chat.pa.array([t or "" for t in hostile])).to_pylist()
    assert chat.chat_digests(chat.format_chats(table.limit(0))).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    for source in {r.source for r in rows}:
        of = [r for r in rows if r.source == source]
        assert of[0].source_size == sum(r["size"] for r in of)
        assert abs(sum(r.taken for r in of) - of[0].target) <= 2 * mixing.BLOCK_WORDS
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_apportionment_equals_highest_quotients(spark):
    weights = [50.0, 23.0, 11.0, 3.0, 0.0, 0.5]
    for seats in (0, 3, 7, 40, 501):
        table = spark.createDataFrame([(i, w, seats) for i, w in enumerate(weights)], "party long, w double, seats long")
        got = {r.party: r.quota for r in mixing.apportion(table, [], ["party"], "w", "seats").collect()}
        won = [0] * len(weights)
        for _ in range(seats):
            best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        assert got == dict(enumerate(won)), seats


def test_quality_statistics_match_brute_force(docs, empty):
    rows = [r for r in quality.judge_quality(docs).collect() if r.doc_id is not None]
    for r in rows:
        text = _texts()[r.doc_id] or ""
        words = WORDS.findall(text)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)} if len(runs) < 999 else set()
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality.judge_quality(empty).count() == 0


def test_personal_data_spans(spark, empty):
    text = "é mail me.x@ex.org, 10.0.0.1 or 10.0.0.256; 4111 1111 1111 1111 / +44 20 7946 0958"
    line = "zed {} asked for zed@q.example today"
    rows = [(1, text), (2, None), (3, "9" * 30_000), *((10 + k, line.format(k)) for k in range(4)), (20, "for today it rained")]
    found = {r.doc_id: r for r in privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [text[s.start:s.end] for k in privacy.PATTERNS for s in found[1][k]] == [
        "me.x@ex.org", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0958"]
    assert found[1].sanitised == "é mail [email], [ip] or 10.0.0.256; [card] / [phone]"
    assert found[2].sanitised is None and not found[3].card
    # The name always stands with the address; common words do not give it away.
    assert "zed" in {s.value for s in found[10].term}
    assert not found[20].term
    assert privacy.personal_data(empty).count() == 0


def test_terms_near_a_value_are_found_across_lines(spark):
    # Made-up names and addresses.
    rng = random.Random(9)
    rows = [(i, " ".join(_words(rng, 60, 40))) for i in range(200)]
    rows += [(300, "w1 w2 w3\nYrsa Quillfeather\nyq@post.example\nw4 w5"), (301, None)]
    rows += [(400 + k, f"w{k} w7\nOffice Brambledown\n\nob@post.example\nw{k + 1} w8") for k in range(5)]
    found = {r.doc_id: r for r in privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert [s.value for s in found[300].term] == ["Yrsa", "Quillfeather"]
    assert found[300].sanitised == "w1 w2 w3\n[term] [term]\n[email]\nw4 w5"
    assert all([s.value for s in found[400 + k].term] == ["Office", "Brambledown"] for k in range(5))


def test_toxicity_separates_unseen_texts(spark, empty):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, 40) + ["you", rng.choice(["moron", "Idiot!", "scum"])] * (i % 3 == 0)), int(i % 3 == 0))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").filter("doc_id < 200"))
    scores = {r.doc_id: r.score for r in model.score(table).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 200)
    assert model.score(empty).count() == 0
    none = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").limit(0))
    assert {r.score for r in none.score(table).collect()} == {0.0}
