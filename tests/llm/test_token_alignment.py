"""Token alignment against a plain double loop over the tokenisers' own output, on small made-up texts."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlake.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
SCHEMA = "doc_id long, text string, n_a string, groups string, links string, row string, pair string"
TEXTS = [
    "The quick brown fox, l'été dernier; it's 2024!",
    "  two  spaces\n \n and\t tabs \r\n  x ",
    " leading", "trailing ", " ", "\n", "a", "a b", "naïve café “quoted” — dash… 漢字とかな 🙂👍🏽",
    "<|endoftext|> and </s> <s> <unk> <0x41> ▁ are plain text",
    "\x00 null \x1f unit \x85 next no-break　wide ﻿ mark",
    "ﬁ ligature Å Å é é",
    "word " * 3000 + "end", "x" * 5000, None, "", "a b", "a b",
]


def plain_alignment(text: str | None) -> tuple[list, list, list]:
    """(A ids, B ids, links, groups) by comparing each token with each other one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(k): k for k in plain} | {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in plain)}
    if not text:
        return [], [], []
    ones, others = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    one = [bytes(letters[c] for c in a.id_to_token(i)) for i in ones]
    other = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in others]
    if not b"".join(one) == b"".join(other) == (" " + text).encode():
        return [], [], []

    def spans(ids, tokens):
        end = 0
        return [(i, (end := end + len(t)) - len(t), end) for i, t in zip(ids, tokens, strict=True)]

    left, right = spans(ones, one), spans(others, other)
    cuts = sorted({e for *_, e in left} & {e for *_, e in right})
    groups, start = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (left, right)))
        start = cut
    links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
    return left, links, groups


@pytest.mark.parametrize("pairs_a_slice", [100, token_alignment.SLICE])
def test_alignment_matches_a_double_loop(spark, pairs_a_slice):
    texts = [t for t in TEXTS if t is None or len(t) < 4000]
    rows = [(k, t, "x", "x", "x", "x", "x") for k, t in enumerate(texts)]
    aligned = token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *FILES)
    got = {r.doc_id: r for r in token_alignment.count_links(aligned, pairs_a_slice).collect()}
    want = [plain_alignment(t) for t in texts]
    total = Counter(link for _, links, _ in want for link in links)
    most: dict = {}
    for (_, j), n in total.items():
        most[j] = max(n, most.get(j, 0))
    assert len(got) == len(rows)
    for k, (left, links, groups) in enumerate(want):
        found = got[k]
        assert (found.n_a, found.n_links, found.n_groups, found.groups) == (len(left), len(links), len(groups), ";".join(groups)), texts[k]
        assert found.count_sum == sum(total[link] for link in links)
        assert found.n_best == sum(total[link] == most[link[1]] for link in links)


def test_long_texts_run_in_several_lanes():
    pair = token_alignment.TokenizerPair(*FILES)
    for text in TEXTS[12:14]:
        found = token_alignment.align_texts(["a b", text, None, text], pair)
        left, links, groups = plain_alignment(text[:2000])
        start = ";".join(groups[:100])
        assert found["groups"][1] == found["groups"][3] and found["groups"][1].startswith(start[: start.rfind(";") + 1])
        assert found["n_links"][1] >= max(found["n_a"][1], found["n_b"][1]) and found["n_links"][2] == 0


def test_empty_table(spark):
    none = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *FILES)
    assert token_alignment.count_links(none).collect() == []
    only_null = token_alignment.align_tokens(spark.createDataFrame([(1, None, "", "", "", "", "")], SCHEMA), *FILES)
    assert [(r.doc_id, r.n_best, r.count_sum) for r in token_alignment.count_links(only_null).collect()] == [(1, 0, 0)]


def test_links_are_counted_without_copying_a_batch():
    texts = [np.tile(np.arange(k, k + 500, dtype="<i8"), 100).tobytes() for k in range(60)]
    batch = pa.array([*texts, b""], pa.binary())
    tracemalloc.start()
    pairs, n = token_alignment.count_batch(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs.tolist() == list(range(559))
    assert n.tolist() == [100 * min(k + 1, 60, 559 - k) for k in range(559)]
    assert peak < 0.75 * batch.nbytes
    assert [len(found) for found in token_alignment.count_batch(batch[:0])] == [0, 0]


def test_rare_words_do_not_pile_up_in_memory():
    pair = token_alignment.TokenizerPair(*FILES)
    rare = [" ".join(["the", "of", *(f"w{k}" for k in range(at, at + 10_000))]) for at in range(0, 200_000, 10_000)]
    tracemalloc.start()
    for text in rare:
        found = pair.encode([text])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 40_000_000
    assert found == token_alignment.TokenizerPair(*FILES).encode(rare[-1:])
