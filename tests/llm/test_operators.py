"""Each corpus operator against a plain Python version, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import decontaminate, licenses, line_dedup, packing, passages, preferences, quality, sharding, simhash, web_text
from cohortlake.llm.components import connected_components
from cohortlake.llm.jobs import tokenizer_file
from cohortlake.llm.scratch import Scratch

DOC = "doc_id long, text string"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghiklmnoprstuü", k=RANDOM.randint(2, 8))) for _ in range(900)]


def prose(n: int, seed: int) -> str:
    """Made-up sentences."""
    pick = random.Random(seed)
    words = [pick.choice(VOCABULARY) + pick.choice(["", "", "", "", ",", "."]) for _ in range(n)]
    return " ".join(words)


ODD = [(None, "a text without an id"), (900, None), (901, ""), (902, " \n\t \n"), (903, "One"), (904, "One"), (904, "One")]


def texts() -> list[tuple]:
    rows = [(k, prose(40 + 7 * k, k) + "\n" + prose(30, k + 100)) for k in range(40)]
    rows += [(100 + k, rows[3][1]) for k in range(5)]
    rows += [(200 + k, rows[5][1].replace(rows[5][1].split()[k + 4], "other", 1)) for k in range(5)]
    return rows + [(300, prose(30_000, 300))] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    df = spark.createDataFrame(texts(), DOC)
    clashing = ("row", "hits", "lines", "kept", "fingerprint", "component_id", "shard", "n_lines", "group", "tie")
    return df.withColumns({c: F.lit("x") for c in clashing}).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_fingerprints_link_all_within_the_distance(docs, none):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = sorted({f for _, f in got})
    near = {(a, b) for a in prints for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    group = {f: f for f in prints}
    for _ in prints:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    first = {g: min((i for i, f in got if group[f] == g and i is not None), default=None) for g in group.values()}
    assert got == {(i, f): first[group[f]] for i, f in got}
    assert got[900, 0] == got[901, 0] == 900
    assert simhash.near_duplicates(none).collect() == []


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    text = "One two  THREE four\tfive"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four five")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.text_fingerprint(text.encode(), 3) & (2**64 - 1) == want


def test_dropping_near_duplicates_keeps_one_of_each_group(docs):
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.select("doc_id").collect())
    assert ids[3] == 1 and not any(ids[100 + k] for k in range(5)) and ids[None] == 1


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, none, keep_first):
    rows = [(k, f"own line {k}\n Common LINE \n\nrare\ncommon line") for k in range(12)] + [(50, "rare"), (51, None), (52, "common line")]
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOC), min_documents=13, keep_first=keep_first).collect()}
    for k, text in rows:
        lines = (text or "").split("\n")
        first = {"common line": 0, "rare": 0}
        kept = []
        for line in lines:
            key = line.strip().lower()
            if key not in first or (keep_first and first.get(key) == k):
                kept.append(line)
                if key in first:
                    del first[key]
                    first[key] = -1
        assert (got[k].text, got[k].n_lines, got[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_shared_lines(none).collect() == []


def test_benchmark_passages(spark, docs, none):
    items = [("a", prose(60, 3)), ("b", "one"), ("b", "one"), ("c", None), ("d", "--"), (None, prose(20, 7)), ("e", " ".join(prose(60, 9).split()[10:30]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (1 << 20, 100):
        found = decontaminate.find_passages(docs.select("doc_id", "text"), benchmark, block_bytes=block)
        windows = defaultdict(set)
        for name, text in items:
            words = decontaminate.split_words((text or "").encode())
            for a in range(max(1, len(words) - 12) if words else 0):
                windows[tuple(words[a : a + 13])].add(name or "")
        for row in found.collect():
            words = decontaminate.split_words((row.text or "").encode())
            inside, names = set(), set()
            for size in {len(w) for w in windows}:
                for a in range(len(words) - size + 1):
                    if (w := tuple(words[a : a + size])) in windows:
                        inside |= set(range(a, a + size))
                        names |= windows[w]
            assert row.hits.n_words == len(words) and row.hits["items"] == sorted(names)
            assert {k for s in row.hits.spans for k in range(s.start, s.end)} == inside
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.drop_contaminated(none, benchmark).columns == none.columns


def test_packing_is_an_exact_round_trip(docs, none):
    from tokenizers import Tokenizer

    rows = docs.select("doc_id", "text").dropDuplicates().collect()
    packed = packing.pack_documents(docs.select("doc_id", "text").dropDuplicates(), tokenizer_file(), capacity=512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces, bins = defaultdict(list), defaultdict(list)
    for p in packed:
        pieces[p.doc_id].append(p)
        bins[p.sequence_id].append((p.offset, p.length))
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in rows}
    for doc, ids in want.items():
        own = sorted(pieces[doc], key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == ids
        assert all(p.length == 512 for p in own[:-1])
    for places in bins.values():
        ends = [0] + [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert len(bins) <= 1.05 * sum(map(len, want.values())) / 512 + 1
    assert packing.pack_documents(none, tokenizer_file()).collect() == []


@pytest.mark.parametrize("text", ["It's 'dogs', <|endoftext|>x! <|ENDOFTEXT|>", "É É. İstanbul, ΣΑΣ. 1,000%%% a|b", "", "  x　y"])
def test_word_tokenizer_equals_the_whole_text(text):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordTokenizer(tokenizer_file()).encode([text.encode()])[0], "<u4").tolist() == want


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, word):
            Counted.looked_up += 1
            return super().__getitem__(word)

    encoder = packing.WordTokenizer(tokenizer_file())
    for name in [name for name, value in vars(encoder).items() if isinstance(value, dict)]:
        setattr(encoder, name, Counted(getattr(encoder, name)))
    found = encoder.encode([b"the cat, the dog and the cat"] * 50)
    assert len(set(found)) == 1
    assert Counted.looked_up < 20


def test_quality_statistics_and_verdict(spark, docs, none):
    noise = [(500 + k, " ".join(f"{w}%%%" for w in prose(80, 500 + k).split())) for k in range(20)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(noise, DOC))
    trusted = spark.createDataFrame([(k,) for k in range(0, 40, 2)] + [(None,)], "doc_id long")
    word = re.compile(r"[^\x20\x09-\x0D]+")
    source = defaultdict(list)
    for r in rows.collect():
        source[r.doc_id].append(r.text or "")
    for r in quality.rate_documents(rows, trusted).collect():
        text = source[r.doc_id][0]
        words = word.findall(text)
        at = defaultdict(list)
        for k in range(len(words) - 2):
            at[tuple(words[k : k + 3])].append(k)
        repeated = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(3)}
        lines = [x for x in text.split("\n") if word.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if r.doc_id is not None:
            assert r.kept == (r.doc_id < 500 and len(words) >= 50)
    assert quality.drop_low_quality(none, trusted).columns == none.columns


def test_quality_scores_whole_words(spark):
    """Made-up words with equal endings: only those of the trusted documents count as such."""
    rows = [(k, " ".join(f"{'trusted' if k % 2 else 'other'}{w}ing" for w in random.Random(k).choices("abcdefgh", k=200))) for k in range(40)]
    rated = quality.rate_documents(spark.createDataFrame(rows, DOC), spark.createDataFrame([(k,) for k in range(1, 20, 2)], "doc_id long")).collect()
    assert all((r.score > 0) == (r.doc_id % 2 == 1) for r in rated)


def test_quality_score_is_the_mean_log_ratio(spark):
    """The score from plain counts of n-grams; buckets hold one of them each, as there are few."""
    rows = [(k, " ".join(random.Random(k).choices(["one", "two", "three", "four"][k % 2 :], k=60))) for k in range(12)] + [(12, "one"), (13, None)]
    good = {0, 2, 4}

    def grams(text: str | None) -> list[tuple]:
        words = (text or "").split()
        ends = [w[-2:] for w in words]
        return [(w,) for w in words] + list(zip(words, words[1:], strict=False)) + list(zip(ends, ends[1:], strict=False))

    corpus = Counter(g for _, text in rows for g in grams(text))
    target = Counter(g for k, text in rows if k in good for g in grams(text))
    share = target.total() / corpus.total()
    ratio = {g: np.log((target[g] + quality.PRIOR) / (n * share + quality.PRIOR)) for g, n in corpus.items()}
    rated = quality.rate_documents(spark.createDataFrame(rows, DOC), spark.createDataFrame([(k,) for k in good], "doc_id long")).collect()
    want = {k: np.mean([ratio[g] for g in grams(text)]) if text else 0.0 for k, text in rows}
    assert {r.doc_id: r.score for r in rated} == pytest.approx(want)


def test_licenses_in_text(spark, none):
    header = licenses.TEMPLATES["mit-permission"].replace("any person", "each person")
    rows = [(1, f"{prose(90, 1)}\n# {header}\n{prose(50, 2)}"), (2, "x ALL RIGHTS\nreserved y"), (3, prose(400, 3)), (4, "Released under the BSD License.")] + ODD
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {(1, "mit-permission"), (2, "all-rights-reserved")}
    for name, wording in licenses.TEMPLATES.items():
        shifted = spark.createDataFrame([(k, f"{prose(k, k)} {wording} {prose(9, 5)}") for k in range(9)], DOC)
        assert {r.doc_id for r in licenses.find_licenses(shifted, templates={name: wording}).collect()} == set(range(9))
    assert licenses.find_licenses(none).collect() == []


def test_licenses_are_told_apart_by_name_and_version(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License"
    rows = [(1, "This work is licensed under the GNU General Public License, version 2."), (2, "Licensed under the MIT License"), (3, header.format("Lesser "))]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {(1, "gpl-2.0"), (2, "mit-licensed"), (3, "lgpl-3.0")}


def test_preference_pairs(spark):
    # Made-up conversations.
    ask, good, bad = ("user", "Hi <|end|>"), ("assistant", "Hello"), ("assistant", None)
    pairs = [(1, [ask, good], [ask, bad], "p"), (2, [ask], [ask], "p"), (3, None, [good], "p"), (4, [ask, good, ask], [ask, good], "p")]
    kind = preferences.TURNS
    df = spark.createDataFrame(pairs, f"id int, chosen {kind}, rejected {kind}, prompt string")
    got = {r.id: r for r in preferences.format_pairs(df).collect()}
    assert got[1].prompt == "<|user|>\nHi < |end|><|end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("Hello<|end|>\n", True)]
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected) == (1, [], [])
    assert (got[3].prompt, got[3].chosen, len(got[3].rejected)) == ("", [], 2)
    assert (got[4].prompt_turns, [s.trained for s in got[4].chosen], got[4].rejected) == (2, [False, False], [])


def test_main_text_of_pages(spark):
    # Made-up pages of one host.
    def page(k):
        return (
            f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Menu</a></nav>"
            f"<script>x='</p>'</script><div class='cookie-notice'>We use cookies</div><main><h1>Title {k}</h1>"
            f"<p>{prose(50, k)} &amp;\n b<b>old<br>line</b><p>Second &lt;p&gt;</main><div id='comments'><p>First!</p></div>"
            f"<form>Search</form><footer>&copy; {k}</footer></body>"
        )

    rows = [(k, "https://a.example/x", page(k)) for k in range(6)] + [(7, None, None), (8, "bad", ""), (9, "http://b.example", "plain <b>text</b> a < b")]
    got = {r.id: r.text for r in web_text.extract_articles(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    for k in range(6):
        assert got[k] == f"Title {k}\n\n{prose(50, k)} & bold line\n\nSecond <p>"
    assert (got[7], got[8], got[9]) == ("", "", "plain text a < b")


def test_short_parts_beside_a_large_body_stay(spark):
    # Made-up pages of one host.
    rows = [(k, "https://a.example/x", f"<article><h1>Title {k}</h1><p>Lead {k}</p><div class='body'><p>{prose(90, k)}</p></div></article>") for k in range(3)]
    got = {r.id: r.text for r in web_text.extract_articles(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got == {k: f"Title {k}\n\nLead {k}\n\n{prose(90, k)}" for k in range(3)}


def test_template_texts_go_and_slots_stay(spark):
    # Made-up pages of one host, whose address "print" repeats one page.
    def page(k):
        box = "<div class='c7'><p>Written by our staff.</p></div>" if k % 2 else ""
        return f"<body><article><h1>Title {k}</h1><p>Lead {k}</p><div class='body'><p>{prose(90, k)}</p></div>{box}<div class='c8'>All views are ours.</div></article></body>"

    rows = [(k, "https://a.example/x", page(k)) for k in range(16)] + [(20 + k, "https://print.example", page(1)) for k in range(6)]
    got = {r.id: r.text for r in web_text.extract_articles(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    for k in range(16):
        assert got[k] == f"Title {k}\n\nLead {k}\n\n{prose(90, k)}"
    assert all(got[20 + k] == f"Title 1\n\nLead 1\n\n{prose(90, 1)}\n\nWritten by our staff.\n\nAll views are ours." for k in range(6))


@pytest.mark.parametrize(
    "around",
    [
        "<body class='has-sidebar'><article>{}</article><aside>Other</aside>",
        "<body><article class='post comments-open'>{}</article><div class='comments'>First!</div>",
        "<body><form id='page'><div class='nav'>Menu</div><div>{}</div></form>",
        "<body><div class='layout no-sidebar'>{}</div><div class='sidebar'>Other</div>",
    ],
)
def test_names_do_not_hide_the_article(around):
    # A made-up page.
    page = around.format(f"<header class='entry-header'><h1>Title</h1></header><p>{prose(40, 1)}</p>")
    assert web_text.main_text(page) == f"Title\n\n{prose(40, 1)}"


@pytest.mark.parametrize(
    ("part", "want"),
    [
        ("<p>See <a title='a > b' href=\"x>y\">link</a> now</p>", "See link now"),
        ("<section id='related-work'>Others did it before.</section>", "Others did it before."),
        ("<div class='share prices'>Prices of shares rose.</div>", "Prices of shares rose."),
        ("<figure class='banner'><figcaption>A banner of 1848</figcaption></figure>", "A banner of 1848"),
        ("<div class='related'><a href='/a'>Read this</a> <a href='/b'>And that</a></div>", ""),
        ("<div class='comments'>First!</div>", ""),
        ("<div class='related sponsored'>Buy this.</div>", ""),
    ],
)
def test_parts_inside_an_article(part, want):
    # A made-up page, with a menu that only its place gives away.
    page = f"<body><div class='c1'>Home World</div><article><h1>Title</h1><p>{prose(60, 1)}</p>{part}</article></body>"
    assert web_text.main_text(page) == "\n\n".join(["Title", prose(60, 1), *[want] * bool(want)])


def test_shards_are_even_and_keep_groups(spark, none):
    rows = [(k, k // 3 if k < 300 else None) for k in range(900)] + [(2000 + k, 999) for k in range(450)] + [(5, 1)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, same long"), "same", n_shards=8).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    places = defaultdict(Counter)
    for r in got:
        places[r.same][r.shard] += 1
    assert sum(len(places[g]) > 1 for g in range(100)) <= 5
    # Four shards can hold the large group beside the small ones.
    assert sum(n for _, n in places[999].most_common(4)) >= 0.95 * 450
    assert sharding.assign_shards(none, "text").collect() == []


@pytest.mark.parametrize("linked", [0.5, 0.95, 1.0])
def test_small_groups_meet_in_full_shards(spark, linked):
    n = 8000
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") < n * linked, F.floor(F.col("id") / 4)).alias("same"))
    placed = sharding.assign_shards(rows, "same", n_shards=16).cache()
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {n // 16}
    groups = placed.where("same is not null").groupBy("same").agg(F.count_distinct("shard").alias("shards"))
    assert groups.where("shards > 1").count() < 0.05 * groups.count()


def test_passages_shared_by_documents(spark, none):
    shared = "Made up for this test. " + prose(60, 77) + "."
    rows = [(k, f"{prose(80, k)}. {shared} {prose(40, k + 50)}") for k in range(6)] + [(k, prose(150, k)) for k in range(10, 20)] + ODD
    got = passages.repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    assert {(r.doc_id, r.removed, r.first_doc) for r in got} == {(k, k > 0, 0) for k in range(6)}
    assert passages.repeated_passages(none).collect() == []


def test_all_similar_pieces_are_joined(spark):
    rows, choose = [], random.Random(11)
    for k in range(0, 1200, 3):  # one word in 50 differs: 41 of 51 shingles are shared
        words = choose.choices(VOCABULARY, k=50)
        rows += [(k, " ".join(words)), (k + 1, " ".join([*words[:22], "own", *words[23:]]))]
    rows += [(5000, "la " * 20), (5001, "la " * 30), (5002, "so " * 20)]
    scratch = Scratch(spark)
    pieces = scratch.write(passages._pieces(spark.createDataFrame(rows, DOC), "doc_id", "text"), "pieces")
    number = {r.piece: r.doc_id for r in pieces.collect()}
    sets = {d: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for d, t in rows}
    want = {(a, b) for a in sets for b in sets if a < b <= a + 1 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(want) > 300
    assert {tuple(sorted((number[r.a], number[r.b]))) for r in passages._links(pieces, scratch).collect()} == want


def test_unlike_pieces_with_common_words_are_told_apart_by_sketches(spark, monkeypatch):
    common, choose, compared = "as was said at the start of this made up text", random.Random(12), []
    rows = [(k, f"{common} {' '.join(choose.choices(VOCABULARY, k=10))} own{k}") for k in range(150)]
    similar = passages._similar
    monkeypatch.setattr(passages, "_similar", lambda pairs, shingles: compared.append(pairs.count()) or similar(pairs, shingles))
    scratch = Scratch(spark)
    pieces = scratch.write(passages._pieces(spark.createDataFrame(rows, DOC), "doc_id", "text"), "pieces")
    assert passages._links(pieces, scratch).where("a != b").collect() == []
    assert compared[0] > 20 and compared[-1] < 5


def test_shingles_split_a_piece_once(spark):
    piece = spark.createDataFrame([("la so la so la so la so mi",)], "words string").select(passages._shingle_set("words").alias("found"))
    assert len(piece.first().found) == 3
    assert piece._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_exact_repeats_have_their_true_ends(spark):
    words = [w.strip(".,") for w in prose(56, 78).split()]
    lines = "\n".join(" ".join(words[a:b]) for a, b in [(0, 20), (20, 28), (28, 36), (36, 56)])
    rows = [(k, f"{prose(50 + k, k + 300)} own{k}\n{lines}\nown{k} {prose(40, k + 400)}") for k in range(3)]
    got = {(r.doc_id, r.first_word, r.n_words, r.removed) for r in passages.repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {(k, 51 + k, 56, k > 0) for k in range(3)}


def test_finds_of_a_long_repeat_are_merged():
    choose = random.Random(13)
    finds = [[{"first_word": k, "end_word": k + 30, "first_doc": "a"} for k in range(500)], []]
    for _ in range(200):
        spans = [(choose.randrange(300), choose.randrange(1, 40), choose.choice("aceg")) for _ in range(choose.randrange(12))]
        finds.append([{"first_word": a, "end_word": a + n, "first_doc": d} for a, n, d in spans])
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("first_doc", pa.string())]))
    merged = passages.merge_finds(pa.array([[], *finds], kind)[1:])
    assert merged[:2] == [[{"first_word": 0, "end_word": 529, "first_doc": "a"}], []]
    assert [passages.join_finds("d", f, 30) for f in merged] == [passages.join_finds("d", f, 30) for f in finds]
    assert passages.merge_finds(pa.array([[]], kind)) == [[]]


def test_some_document_keeps_each_passage(spark):
    one, two = prose(40, 501), prose(40, 502)
    rows = [(1, f"{one} own1"), (5, f"{one} {two}"), (9, f"own9 {two}")]
    got = {(r.doc_id, r.first_word, r.end_word, r.first_doc, r.removed) for r in passages.repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {(1, 0, 40, 1, False), (5, 0, 40, 1, True), (5, 40, 80, 5, False), (9, 1, 41, 5, True)}


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (5, 5), (None, 3)] + [(200, k) for k in range(201, 260)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b", Scratch(spark)).collect()
    want = {k: 0 for k in range(61)} | {100: 100, 101: 100} | {k: 200 for k in range(200, 260)}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("/models") == os.path.join("/models", packing.TOKENIZER_FILE)
