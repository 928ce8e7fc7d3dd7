"""Sequence packing, the audit of sources and the conversation trie against brute force, on small made-up tables."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from passage_engine.llm import conversation_trie, packing, source_divergence


# --- packing --------------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_every_piece_has_a_place_and_its_tokens(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", "a", "  \n\n x", "Ünï 😀\u0085 <|endoftext|> 12", "a " * 2047, "a " * 2048, "z" * 5000, " ".join(str(rng.random()) for _ in range(900))]
    texts += [" ".join(rng.choices(["made", "up", "words", "für", "Tests"], k=rng.randint(1, 1500))) for _ in range(60)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(5, texts[5], "again", 0), (None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string, length long").repartition(5)
    packed = packing.pack(packing.tokenised_pieces(docs, vocabulary)).cache()

    library, want = Tokenizer.from_file(vocabulary), collections.Counter()
    for i, text, *_ in rows[:-1]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 2048 + 1
        edges = [0, *range(first, len(ids) + 1, 2048)]
        want.update((i, k, a, b - a, np.array(ids[a:b], "<u4").tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])))
    got = packed.collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got) == want

    held = collections.defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1]] and sum(p[1] for p in parts) <= 2048
    assert {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()} == {s: b"".join(p[2] for p in parts) for s, parts in held.items()}
    assert len(held) <= best_fit_decreasing(np.bincount([r.length for r in got], minlength=2049), 2048)


def best_fit_decreasing(counts, capacity):
    room = []
    for n in range(capacity, 0, -1):
        for _ in range(counts[n]):
            fits = [i for i, r in enumerate(room) if r >= n]
            if fits:
                room[min(fits, key=room.__getitem__)] -= n
            else:
                room.append(capacity - n)
    return len(room)


@pytest.mark.parametrize("low, high", [(1, 100), (26, 60), (34, 51), (20, 35), (100, 100), (1, 3)])
def test_plan_is_as_good_as_best_fit(low, high):
    rng = np.random.default_rng(high)
    counts = np.bincount(rng.integers(low, high + 1, 700), minlength=101)
    plan = packing.plan_packing(counts, 100)
    assert plan.sequences <= best_fit_decreasing(counts, 100) * 1.01 + 1
    full = np.zeros(plan.sequences, int)
    for n in range(1, 101):
        own = [r for r in zip(*plan[:5]) if r[0] == n]
        for rank in range(counts[n]):
            _, first, sequence, each, _ = [r for r in own if r[1] <= rank][-1]
            full[sequence + (rank - first) // each] += n
    assert full.max(initial=0) <= 100 and full.sum() == counts @ np.arange(101)


def test_configurations_beat_best_fit_where_sizes_match():
    """Triples of made-up sizes that fill a sequence exactly; greedy fitting wastes room on them."""
    counts = np.zeros(101, int)
    counts[[51, 27, 22, 26, 23, 36, 37]] = 600, 600, 600, 300, 300, 100, 200
    assert packing.plan_packing(counts, 100).sequences <= best_fit_decreasing(counts, 100)


def test_no_documents_give_no_pieces(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenised_pieces(docs, vocabulary)).collect() == []


# --- sources --------------------------------------------------------------------

def audit(rows, least, best=10):
    docs = collections.defaultdict(set)
    counts, groups = collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for i, (text, lang, source) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        for term in ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found):
            docs[lang, term].add(i)
            counts[lang, source][term] += 1
    out = set()
    for lang, sources in groups.items():
        kept = [t for (g, t), d in docs.items() if g == lang and len(d) >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, best)):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(sorted(found)[:most])}
    return out


def test_audit_equals_counting_everything(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abéñ", k=rng.choice([1, 2, 3, 4, 5, 8, 9, 16, 17, 40]))) for _ in range(150)]
    vocabulary += [v + "a" for v in vocabulary[:60]] + ["x" * 700, "x" * 701]
    rows = [(None, "en", "s0"), ("", None, None), ("12 34 ... \x00", "en", "silent"), ("only once", "rare", "a"), ("other words", "rare", "b")]
    for _ in range(260):
        source = rng.choice(["s0", "s0", "s1", "é", None])
        some = rng.choices(vocabulary, weights=[1 + (hash_of(v + str(source)) % 7) ** 2 for v in vocabulary], k=rng.randint(0, 40))
        rows.append((rng.choice([" ", "-", "1", "\n"]).join(v.upper() if rng.random() < .1 else v for v in some), rng.choice(["en", "en", "de", None]), source))
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(4)
    for least in (10, 3):
        got = source_divergence.audit_sources(docs, least).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == audit(rows, least)


def hash_of(text):
    return zlib.crc32(text.encode())


def test_sources_are_compared_in_blocks_of_terms(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(" ".join(rng.choices([a + b for a in "abcdefgh" for b in "uvwxyz"], k=20)), "en", f"s{i % 3}") for i in range(80)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", 5)
    assert {tuple(r) for r in source_divergence.audit_sources(docs).collect()} == audit(rows, 10)


def test_no_documents_give_no_audit(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


# --- conversations --------------------------------------------------------------

def trie(convs):
    members, last, ends = collections.defaultdict(set), {}, collections.defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    out = set()
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        joined = ",".join(map(str, sorted(ends[p]))) if p in ends else ""
        out.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], sum(not children[q] for q in below), saved,
                 hashlib.sha256(joined.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns: repeated numbers, nulls, long and equal conversations, and ids without the first of their family."""
    rng, rows = random.Random(4), []
    for c in [*range(0, 90), 102, 103, 5000, 9001, 20000]:
        for t in range(rng.choice([1, 2, 3, 9, 12, 30])):
            rows.append((c, None if t == 0 and c % 7 == 0 else t, rng.choice(["user", "bot", None]), rng.choice(["hi", "yes", "nö", "", None])))
    rows += [(c, t, "user", "same") for c in range(200, 400) for t in range(10)]
    return rows


def original(rows):
    turns = collections.defaultdict(list)
    for c, t, role, text in rows:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(v)] for c, v in turns.items()}


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_trie_equals_brute_force(spark, chats, ranges):
    df = spark.createDataFrame([(*r, 1) for r in chats], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    own, want = original(chats), {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        want[c] = own.get(c - c % 5, [])[:h] + turns[h:]
    nodes = conversation_trie.prefix_trie(conversation_trie.with_shared_openings(conversation_trie.conversation_turns(df)), ranges).collect()
    assert len(nodes) == len(set(nodes)) and {tuple(r) for r in nodes} == trie(want)


def test_no_conversations_give_no_node(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.with_shared_openings(conversation_trie.conversation_turns(df))).collect() == []
