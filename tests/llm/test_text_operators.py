"""The operators for training text against brute force, on small made-up texts with odd rows among them."""

import collections
import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from passage_engine.llm import (byte_pairs, byte_repeats, components, decontamination, language, near_duplicates,
                                quality, repeats, token_counts, toxicity, warc)
from passage_engine.llm import words as words_of

SPACE = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, bucket int, bits string, part string, n long"


def made_up_texts():
    """Invented prose: near and exact copies, shared passages, and texts that are null, blank, short or very long."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgäéñ", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    base, passage = prose(300), prose(70)
    texts = [None, "", " \t\n ", "One", "one", "a b c d", "A b C d", "....", "😀 😀", "x" * 3000, "la " * 900, " ".join(prose(20_000))]
    for i in range(25):
        near = list(base)
        for _ in range(i % 9):
            near[rng.randrange(300)] = rng.choice(vocabulary)
        texts += [" ".join(near), "\n".join(prose(60) + passage + prose(rng.randint(0, 90)))]
    texts += texts[12:16] + [" ".join(base).upper(), " ".join(prose(120))]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use inside, too."""
    return spark.createDataFrame([(i, t, 1, "x", None, None) for i, t in texts.items()], SCHEMA).repartition(5)


def words(text):
    return [x for x in re.split(SPACE, text or "") if x]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("crowded", [2, repeats.CROWDED])
def test_repeated_windows_of_earlier_texts_go(docs, texts, crowded):
    first, want = {}, {}
    for i in sorted(texts):
        ws = words(texts[i])
        for k in range(len(ws) - 49):
            first.setdefault(tuple(ws[k:k + 50]), i)
        gone = {j for k in range(len(ws) - 49) if first[tuple(ws[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(ws), len(gone), " ".join(x for k, x in enumerate(ws) if k not in gone))
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, crowded=crowded).collect()}
    assert got == want and sum(x[1] > 0 for x in want.values()) > 25


def test_repeated_byte_strings_go_everywhere(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = collections.Counter(b[k:k + 400] for b in raw.values() for k in range(len(b) - 399))
    want = {}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if count[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        runs = len(re.findall(b"\x01+", gone.astype(np.uint8).tobytes()))
        want[i] = (len(b), int(gone.sum()), runs, np.frombuffer(b, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in byte_repeats.remove_byte_repeats(docs).collect()}
    assert got == want


def test_cover_reaches_every_distance():
    period, cover = byte_repeats.PERIOD, byte_repeats.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("block", [4, near_duplicates.BLOCK])
def test_links_are_those_of_all_pairs(docs, texts, block):
    sets = {}
    for i, t in texts.items():
        ws = words(lower(t))
        sets[i] = {tuple(ws[k:k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(docs, block=block).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (100, 101), (300, 300)]
    got = {r.id: r.component for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


@pytest.mark.parametrize("item_bytes", [1 << 20, 900])
def test_benchmark_phrases_are_found_where_they_stand(spark, docs, texts, item_bytes):
    items = [(1, texts[13][200:700]), (2, None), (3, "..."), (4, "One"), (5, " ".join(words(texts[40])[5:9])), (6, lower(texts[13][200:500])),
             (6, texts[13][200:500]), (6, texts[15][:400]), (None, texts[17][:300])]

    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    wanted = collections.defaultdict(set)
    for i, t in items:
        ws = tokens(t)
        for k in range(max(1, len(ws) - 9) if ws else 0):
            wanted[tuple(ws[k:k + 10])] |= {str(i)} if i else set()
    want = {}
    for i, t in texts.items():
        ws, hit, names = tokens(t), set(), set()
        for size in {len(x) for x in wanted}:
            for k in range(len(ws) - size + 1):
                if (x := wanted.get(tuple(ws[k:k + size]))) is not None:
                    hit.update(range(k, k + size))
                    names |= x
        want[i] = (len(ws), len(hit), sorted(names))
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), item_bytes=item_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    cut = docs.select("doc_id", "text").join(found, "doc_id").select("doc_id", decontamination.without_spans().alias("left")).collect()
    assert {r.doc_id: len(tokens(r.left)) for r in cut} == {i: n - hit for i, (n, hit, _) in want.items()}


def test_quality_counts(docs, texts):
    def count(text):
        ws, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        seen = collections.Counter(zip(ws, ws[1:], ws[2:]))
        again = {j for k in range(len(ws) - 2) if seen[tuple(ws[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
                len(ws) < 50 or 2 * len(again) > len(ws))

    got = quality.judge_quality(docs).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: count(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in got)


def test_stop_words_are_asked_of_their_languages_only(spark):
    """Invented words, none of them a stop word."""
    rng = random.Random(4)
    cyrillic, greek, latin, digits = (" ".join("".join(rng.choices(x, k=6)) for _ in range(80)) for x in ("абвгдежзик", "αβγδεζηθικ", "aijkmtuvyö", "0123456789"))
    rows = [(1, cyrillic, None, True), (2, greek, "und", True), (3, latin, "fi", True), (4, cyrillic, "ru-RU", True),
            (5, latin, None, False), (6, latin, "en", False), (7, latin, "de_AT", False), (8, digits, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    assert {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()} == {i: good for i, _, _, good in rows}
    assert {r.doc_id for r in quality.judge_quality(docs.drop("lang")).where("kept").collect()} == {1, 2, 4}


def test_long_texts_encode_as_if_whole(docs, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        whole = byte_pairs._encoding(f.read())
    got = {r.doc_id: (bytes(r.ids), bytes(r.bytes)) for r in
           byte_pairs.decode(byte_pairs.encode(docs, path, chunk=500, overlap=60), path).collect()}
    assert got == {i: (np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts.items()}


def test_token_counts_come_from_the_cache_the_second_time(spark, docs, texts, tokenizers, scratch):
    from tokenizers import Tokenizer

    path, cache = f"{tokenizers}/word_bpe_49k.json", f"{scratch}/cache"
    tokenizer = Tokenizer.from_file(path)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, cache, " \n").collect()} == want
    stored = spark.read.parquet(cache).count()
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, cache, " \n").collect()} == want
    assert spark.read.parquet(cache).count() == stored < len(texts)


def test_archives_give_back_every_page(spark, scratch):
    pages = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "é\r\n\r\nWARC/1.1\r\n", 6: "z" * 3_000_000, 7: "<p>a</p>"}
    df = spark.createDataFrame([(i, None if i == 3 else f"https://example.org/ü {i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    kept = {(h or ""): i for i, h in sorted(pages.items())}
    want = set()
    for i, h in pages.items():
        payload, last = (h or "").encode(), kept[h or ""]
        want.add((i, len(payload), warc.payload_digest(payload), "response" if last == i else "revisit", None if last == i else last))
    assert {tuple(r) for r in warc.archive_round_trip(df, f"{scratch}/crawl").collect()} == want


def test_language_is_known_on_unseen_and_mixed_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    seen, unseen = docs.where(~language.held_out()), docs.where(language.held_out()).where("lang is not null and n_chars > 40")
    right = language.identify_languages(unseen, seen).join(unseen.select("doc_id", "lang"), "doc_id").where("lang = lang_pred").count()
    assert right >= 0.98 * unseen.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 😀 --")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, seen).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in language.identify_languages(unseen, seen.limit(0)).collect()} == {"und"}


def test_a_rare_language_is_learned_among_many_copies(spark):
    """Invented prose: one language in 4 of 8,000 rows, and half of the rows one text."""
    rng = random.Random(3)

    def prose(letters):
        vocabulary = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(150)]
        return lambda: " ".join(rng.choices(vocabulary, k=40))

    common, other, rare = prose("abcdefgh"), prose("ijklmnop"), prose("qrstuvwx")
    rows = [(common(), "aa") for _ in range(2000)] + [(other(), "bb") for _ in range(1996)] + [(common(), "aa")] * 4000 + [(rare(), "cc") for _ in range(4)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    chosen = language.training_texts(labelled, 300).collect()
    assert len(set(chosen)) == len(chosen) and collections.Counter(r.lang for r in chosen) == {"aa": 148, "bb": 148, "cc": 4}
    unseen = [(i, text()) for i, text in enumerate([common, other, rare] * 10)]
    found = language.identify_languages(spark.createDataFrame(unseen, "doc_id long, text string"), labelled, 300).collect()
    assert all(r.lang_pred == ("aa", "bb", "cc")[r.doc_id % 3] for r in found)


def test_toxicity_is_known_on_unseen_text(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = labels.where("doc_id % 3 = 0")
    found = toxicity.classify_toxicity(docs.join(labels, "doc_id", "left_semi"), labels.where("doc_id % 3 <> 0"))
    pairs = found.join(unseen.withColumnRenamed("toxic", "truth"), "doc_id").groupBy("truth", "toxic").count().collect()
    n = {(r.truth, r.toxic): r["count"] for r in pairs}
    assert n[1, True] >= 0.9 * (n[1, True] + n.get((1, False), 0)) and n.get((0, True), 0) <= 0.01 * n[0, False]
    assert not toxicity.classify_toxicity(docs, labels.limit(0)).where("toxic").count()


def test_a_doubled_text_keeps_its_degree_of_toxicity(data_dir):
    rows = duckdb.sql(f"""select text, toxic from '{data_dir}/sf0.1/documents.parquet' join '{data_dir}/sf0.1/labels.parquet' using (doc_id)
                          where text is not null order by doc_id""").fetchall()
    texts, toxic = [r[0] for r in rows], np.array([r[1] for r in rows])
    chain = toxicity.fit(pa.array(texts), toxic)
    once, twice = (toxicity.predict(chain, *words_of.text_bytes(pa.array([" ".join([t] * n) for t in texts[:400]]))) for n in (1, 2))
    assert np.allclose(once[:, :-1], twice[:, :-1]) and (once[:, 0] > 0.5).any() and (once[:, 0] < 0.5).any()


def test_every_degree_of_toxicity_is_found_in_every_language(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = docs.join(labels.where("doc_id % 3 = 0 and toxic = 1"), "doc_id").select("doc_id", "text", "lang")
    found = toxicity.classify_toxicity(docs.join(labels, "doc_id", "left_semi"), labels.where("doc_id % 3 <> 0"))
    rows = found.join(unseen, "doc_id").collect()
    for lang in ("en", "de", "fr", "es"):
        for category in toxicity.CATEGORIES:
            assert any(r[f"p_{category}"] >= 0.5 for r in rows if r.lang == lang), (lang, category)


def test_empty_tables(spark, tokenizers, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, item_id long, page_id long, url string, html string")
    ranks = f"{tokenizers}/byte_bpe_50k.tiktoken"
    for result in (repeats.remove_repeats(none), byte_repeats.remove_byte_repeats(none), near_duplicates.link_near_duplicates(none),
                   decontamination.find_contamination(none, none), quality.judge_quality(none), language.identify_languages(none, none),
                   toxicity.classify_toxicity(none, none), byte_pairs.decode(byte_pairs.encode(none, ranks), ranks),
                   token_counts.count_tokens(none, f"{tokenizers}/word_bpe_49k.json", f"{scratch}/cache"), warc.archive_round_trip(none, f"{scratch}/crawl")):
        assert result.count() == 0


def test_rows_given_twice_are_answered_twice(spark, texts, tokenizers, scratch):
    """A row without an id is no document; a repeated row neither fails nor multiplies."""
    rows = [(i, t) for i, t in texts.items() if i % 3 == 0] * 2 + [(None, "lost")]
    docs, ranks = spark.createDataFrame(rows, "doc_id long, text string"), f"{tokenizers}/byte_bpe_50k.tiktoken"
    for result in (repeats.remove_repeats(docs), byte_repeats.remove_byte_repeats(docs), near_duplicates.link_near_duplicates(docs),
                   quality.judge_quality(docs), byte_pairs.encode(docs, ranks, chunk=500, overlap=60),
                   token_counts.count_tokens(docs, f"{tokenizers}/word_bpe_49k.json", f"{scratch}/cache")):
        assert result.count() == len(rows) - 1
