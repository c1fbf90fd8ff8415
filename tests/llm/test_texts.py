"""Text operators against plain versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm import byte_pieces, grammar, near_copies, quality, repeats
from sparkfold.session import run_dir

SCHEMA = "doc_id long, text string, source string, places string, size int, pack long"


def documents(spark, texts):
    """Texts numbered from 0, with columns named like inner ones."""
    return spark.createDataFrame([(i, t, None, "x", i, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def some_texts(seed=3):
    """Random texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéß.,'", k=pick.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    texts = [text(pick.randint(1, 300)) for _ in range(60)]
    passage = text(50)
    texts += [f"{text(30)}\n{passage} {text(20)}" for _ in range(5)] + texts[:6]
    for t in texts[:12]:
        words = t.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    return texts + [None, "", " \n\t", "one", "one", "ONE", text(20_000), (text(3) + " ") * 60, "  x　\n y\x1c\x85z"]


@pytest.fixture(scope="module")
def texts():
    return some_texts()


def split(text):
    return (text or "").encode().split()


def test_repeated_windows_are_removed(spark, texts):
    seen = Counter(tuple(w[i:i + 35]) for w in map(split, texts) for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts) and sum(r.n_removed for r in got.values())
    for i, words in enumerate(map(split, texts)):
        keep = [True] * len(words)
        for j in range(len(words) - 34):
            if seen[tuple(words[j:j + 35])] > 1:
                keep[j:j + 35] = [False] * 35
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(words) - sum(keep))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest() and got[i].kept_text == kept.decode()


def test_repeated_rows_and_rows_without_id_are_documents(spark):
    long, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, long), (1, "too short"), (1, other.replace("b", "d")), (2, long + " end"), (None, "x y"), (None, None), (None, other), (3, other), (4, "c" + other), (4, "c" + other)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 0, 0), (0, 2, 0), (0, 40, 40), (1, 2, 0), (1, 40, 0), (1, 40, 40), (2, 41, 40), (3, 40, 40), (4, 40, 40), (4, 40, 40)]


def test_cover_aligns_any_two_places():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("block", [near_copies.BLOCK_BYTES, 500])
def test_near_copies_equal_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", block)
    sets = []
    for text in texts:
        w = [x.lower() for x in split(text)]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 10


def test_large_family_is_joined_without_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 4000)
    words = [f"w{i}" for i in range(100)]
    edited = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(100)]
    members = spark.createDataFrame([(i, 0, len(t)) for i, t in enumerate(edited)], "doc_id long, family long, n_bytes long")
    joined = spark.createDataFrame([(i, 0) for i in range(1, 100)], "doc_id long, component_id long")
    assert near_copies._one_by_one(members).count() < 120
    assert near_copies._remaining(members, joined).count() == 0
    assert near_copies._remaining(members, joined.where("doc_id < 99")).where("doc_id < 99").count() == 99
    below_zero = documents(spark, edited).withColumn("doc_id", F.col("doc_id") - 200)
    assert {r.component_id for r in near_copies.near_copies(below_zero).collect()} == {-200}


def test_bands_fit_the_limit():
    assert [near_copies.band_rows(p) for p in (80, 85)] == [6, 7]
    assert all((1 - (p / 100) ** n) ** (256 // n) < 1e-5 for p in range(20, 100, 5) for n in [near_copies.band_rows(p)])


@pytest.mark.parametrize("percent", [80, 85])
def test_estimates_miss_few_pairs_at_the_limit(percent):
    share, least = percent / 100, near_copies.least_likely(percent) * near_copies.REGISTERS
    assert sum(math.comb(256, n) * share ** n * (1 - share) ** (256 - n) for n in range(257) if n < least) < 1e-7


def test_sketch_estimates_similarity():
    values = near_copies.words.mixed(np.arange(3000, dtype=np.uint64))
    one, other = (near_copies.registers(np.sort(values[a:a + 2000])) for a in (0, 500))
    assert abs(near_copies.similarity(one, other[None])[0] - 0.6) < 0.15


def test_token_files_round_trip(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, path, start = Tokenizer.from_file(file), run_dir(spark, "tokens"), 0
    texts = [*texts, "stop \x01 here", "A.b,C .. d.'s"]
    grammar.write_tokens(documents(spark, texts), file, path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in grammar.token_index(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shard = spark.read.parquet(path).orderBy(F.desc("tokens")).first().asDict()
    ids = grammar.read_tokens(shard)
    assert len(shard["symbols"]) < 2 * len(ids)
    assert all((grammar.read_tokens(shard, a, b) == ids[a:b]).all() for a, b in ((0, 1), (5, 90), (len(ids) - 3, len(ids))))


def expand(grammar_, symbols):
    """The plain way to undo the rules."""
    known = [[int(i)] for i in grammar_.alphabet]
    for a, b in grammar_.rules.tolist():
        known.append(known[a] + known[b])
    return [i for s in symbols.tolist() for i in known[s]], known


def test_grammar_shrinks_phrases_but_no_rule_spans_documents():
    pick = np.random.default_rng(4)
    phrase = pick.integers(10, 5000, 40)
    texts = [np.concatenate([pick.integers(10, 5000, n), phrase, np.full(n % 9, 7), [2]]) for n in range(64)]
    stream = np.concatenate(texts)
    found, symbols = grammar.repair(stream, 2)
    ids, known = expand(found, symbols)
    assert ids == stream.tolist() and not any(2 in x for x in known if len(x) > 1)
    # Each of the 64 copies of the phrase ends up as one symbol.
    assert max(map(len, known)) >= 40 and len(symbols) <= len(stream) - 64 * 39
    pairs = Counter(p for p in zip(symbols.tolist(), symbols[1:].tolist()) if found.alphabet.searchsorted(2) not in p)
    assert max(pairs.values()) < grammar.LEAST_COUNT


def test_long_repeated_passages_take_few_rounds():
    passage = np.append(np.arange(10, 1510), 2)
    found, symbols = grammar.repair(np.tile(passage, 10), 2)
    assert expand(found, symbols)[0] == np.tile(passage, 10).tolist()
    assert len(symbols) == 20 and len(found.rounds) < 40


@pytest.mark.parametrize("ids", [[2], [2, 2], [5, 2], [5] * 100 + [2], [2] * 50, [5, 6] * 50 + [2]])
def test_grammar_of_small_streams(ids):
    assert expand(*grammar.repair(np.array(ids), 2))[0] == ids


def test_byte_pieces_equal_tiktoken(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_pieces.read_ranks(file))}
    plain = tiktoken.Encoding("plain", pat_str=byte_pieces.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pieces.encode_bytes(documents(spark, texts), file).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(texts[r.doc_id] or "") and r.n_tokens == len(ids)
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded).hexdigest()


def test_quality_tells_junk_from_text(spark):
    pick = random.Random(5)
    good = [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(pick.randint(25, 200))) for _ in range(300)]
    junk = [" ".join(w + pick.choice(["###", "$$$"]) for w in t.split()) for t in good[:40]]
    texts = [*good, *junk, None, "", "short text", "a b c d e f g h " * 9]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 340, 2)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts), labels).collect()}
    assert len(got) == len(texts)
    assert sum(got[i].kept for i in range(300)) >= 297 and sum(got[i].kept for i in range(300, 340)) <= 1
    assert all(got[i].base_failed for i in range(340, 344)) and got[343].n_repeat_words == 72


@pytest.mark.parametrize("run", [repeats.remove_repeats, near_copies.near_copies])
def test_empty_tables_give_no_rows(spark, run):
    assert run(documents(spark, ["x"]).where("false")).count() == 0
