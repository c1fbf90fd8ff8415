"""Operators on values, vectors and sources. All values are made up for the tests."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkfold.llm import mixing, pivots, pseudonyms, secret_scan, toxicity

KEY = b"only for this test"


@pytest.mark.parametrize("size", [1, 2, 10, 77, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(i, size, KEY, b"x") for i in range(size)) == list(range(size))


def test_personal_values_keep_format_and_links(spark):
    text = "card 4111 1111 1111 1111, born 1980-02-29, ip 10.0.0.255 tel +1 (212) 555-0199 mail Ann.7@mail.example.com"
    plain = "no card 4111111111111112, no day 1981-02-29, no ip 300.1.1.1, version 3.0."
    rows = spark.createDataFrame([(1, text), (2, text), (3, plain), (4, None), (None, "")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.hide_personal_values(rows, KEY).collect()}
    assert got[1] == got[2] and got[1][1] == 5
    assert got[3] == (plain, 0) and got[4] == (None, 0) and got[None] == ("", 0)
    new = got[1][0]
    assert not any(value in new for value in ("4111 1111", "1980-02-29", "10.0.0.255", "555-0199", "Ann.7"))
    digits = new[5:24].replace(" ", "")
    assert new[9] == " " and pseudonyms.luhn_check(digits[:-1]) == int(digits[-1])
    assert date.fromisoformat(new.split("born ")[1][:10]) and new.endswith("@mail.example.com")


@pytest.mark.parametrize("text, hidden", [
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]), ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("12 4111111111111111", ["4111111111111111"]), ("12 34 4111 1111 1111 1111 5500-0000-0000-0004", ["4111 1111 1111 1111", "5500-0000-0000-0004"]),
    ("212-555-0199 2024", ["212-555-0199"]), ("212-555-0199 2024-01-02 4111111111111111 10.0.0.1", ["212-555-0199", "2024-01-02", "4111111111111111", "10.0.0.1"]),
    ("4111111111111111 77@example.com", ["4111111111111111", "77@example.com"]), ("1 2 3 4 5 6 7 8 9 10 11 12", [])])
def test_neighbouring_numbers_hide_no_value(text, hidden):
    new, count = pseudonyms.pseudonymize(text.encode(), KEY)
    assert count == len(hidden) and not any(value.encode() in new for value in hidden)
    assert all(pseudonyms.pseudonymize(value.encode(), KEY)[0] in new for value in hidden)


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(2)
    calm = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(300)]
    rude = ["rudea", "rudeb", "rudec", "ruded", "rudee"]
    texts = [[*pick.choices(calm, k=60), *pick.sample(rude, i % 6)] for i in range(600)]
    rows = [(i, " ".join(pick.sample(t, len(t))).upper() if i % 2 else " ".join(t) + "!") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.grade_toxicity(docs, labels).collect()}
    held = range(400, 600)
    assert np.mean([got[i].toxic == (i % 6 > 0) for i in held]) > 0.97
    means = [np.mean([got[i].severity for i in held if i % 6 == n]) for n in (0, 1, 3, 5)]
    assert means == sorted(means) and not got[600].toxic and not got[601].toxic
    assert not any(r.toxic for r in toxicity.grade_toxicity(docs, labels.where("false")).collect())


def test_secrets_are_found_and_redacted(spark):
    pick = random.Random(4)
    secret = lambda: "".join(pick.choices("0123456789abcdef", k=40))
    keys = [secret() for _ in range(40)]
    texts = [f'some words token = "{k}" and more' for k in keys] + [f"commit {secret()} fixed" for _ in range(40)] + [None, "", "no numbers here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    assert {r.found for r in found.where("secret").collect()} == set(keys)
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, found).collect()}
    assert clean[0] == 'some words token = "[SECRET]" and more' and clean[50] == texts[50] and clean[80] is None
    assert secret_scan.scan_secrets(docs.where("false")).count() == 0


def test_assigned_secrets_are_found_in_every_form(spark):
    pick = random.Random(8)
    digits, letters = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    forms = ["api_key={}", "AWS_SECRET_ACCESS_KEY={}\nDEBUG=1", "see https://example.com/a?page=2&token={}&x=1", 'password = "{}"',
             '{{"service_account_password": "{}"}}', "export LONG_SERVICE_NAME_TOKEN = {}"]
    keys = ["".join(pick.choices(kind, k=32)) for kind in (digits, letters) for _ in range(60)]
    texts = [f"some words {forms[i % len(forms)].format(key)} and more" for i, key in enumerate(keys)]
    plain = ["an internationalization-friendly text", "commit {} fixed", "https://example.com/files/{}/index", "padded QWxhZGRpbjpvcGVuU2VzYW1lQQ== end"]
    texts += [plain[i % len(plain)].format("".join(pick.choices(digits, k=40))) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_secrets(docs).cache()
    assert {r.found for r in found.where("secret").collect()} == set(keys)
    assert not found.where("found rlike '(?i)^[a-z_]+(key|token|password)=*$'").count()
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, found).collect()}
    assert clean[1] == "some words AWS_SECRET_ACCESS_KEY=[SECRET]\nDEBUG=1 and more"
    assert all(clean[i] == texts[i] for i in range(120, 200))


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 60)
    random_ = np.random.default_rng(1)
    rows = [(i, (random_.integers(-3, 4, 6) / 7).tolist()) for i in range(200)]
    odd = [(200, None), (201, [1.0, None, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in pivots.nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows}
    want = {q: [(-s, i) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]] for q in range(0, 200, 10)}
    assert got == want
    assert pivots.nearest(table.where("false"), F.lit(True)).count() == 0


def test_vector_search_keeps_large_components(spark):
    random_ = np.random.default_rng(2)
    rows = [(i, (random_.integers(-9, 10, 4) * 10.0 ** (i % 7) + 0.5).tolist()) for i in range(70)]
    got = {}
    for r in pivots.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 14).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    assert got == {q: [(-s, i) for s, i in sorted((-score(q, i), i) for i in whole if i != q)[:5]] for q in range(14)}


def test_exact_scores_of_any_size():
    rows, query = np.array([[2.0 ** 40, 1.0], [3.0, -5.0]]), np.array([2.0 ** 22, 1.0])
    assert pivots.exact_scores(rows, query).tolist() == [2 ** 62 + 1, 3 * 2 ** 22 - 5]
    with pytest.raises(ValueError, match="too large"):
        pivots.exact_scores(rows * 2, query)


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_ROWS", 50)
    pick = random.Random(6)
    sizes = {"a": 300, "b": 3000, None: 900}
    rows = [(s, "w " * pick.randint(0, 30)) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)] + [(-1, "a", None)], "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows) + 1 and all(r.taken in (0, r.size, 2 * r.size) for r in mix)
    total, taken = {}, {}
    for r in mix:
        total[r.source_size] = r.target
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
    words = sum(total)
    a, null, b = sorted(total)
    # Weights 3, 1, 2 for a, b, null: a and null are full at twice their size, b gets the rest.
    assert [total[a], total[null]] == [2 * a, 2 * null] and total[b] == pytest.approx(1.5 * words - 2 * a - 2 * null)
    assert all(abs(taken[s] - total[s]) <= 30 for s in total)
    assert sorted(mix) == sorted(mixing.mix_sources(docs).collect())


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(55)]
    texts = [" ".join(words), " ".join([*words[:27], "changed", *words[28:]]), " ".join(words[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_pipeline_takes_each_row_as_a_document(spark, tmp_path):
    pick = random.Random(9)
    text = lambda: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(3, 8))) for _ in range(60))
    again, key = text(), "".join(pick.choices("0123456789abcdef", k=40))
    rows = [(7, again)] * 3 + [(7, text()), (None, text()), (None, f'{text()} token = "{key}"'), (8, text())]
    spark.createDataFrame([(8, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in rows)
    single = corpus_pipeline.drop_near_copies(spark, good, "")
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t in rows})
    hidden = corpus_pipeline.hide_secrets(spark, single, "").collect()
    assert len(hidden) == 5 and not any(key in r.text for r in hidden) and sum(r.doc_id is None for r in hidden) == 2
    # One source alone is mixed to one and a half times its size: here 11 of 14 copies at most.
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert 10 <= mixed.count() <= 11 and corpus_pipeline.encode(spark, mixed, "").count() == mixed.count()


def test_pipeline_stages_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd).cache()
        counts.append(docs.count())
        assert name == "encode" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] < counts[4] == counts[5]


def test_common_forms_of_secrets_are_found(spark):
    """The keys and passwords here are made up for the test."""
    pick = random.Random(12)
    some = lambda n, of="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": "".join(pick.choices(of, k=n))
    forms = {"short": lambda s: f'password = "{s}"', "yaml": lambda s: f"db_password: {s}1", "bearer": lambda s: f"Authorization: Bearer {s}{s}{s}", "url": lambda s: f"postgres://admin:{s}@host/db",
             "prefix": lambda s: f"use ghp_{s}{s}{s} for it", "header": lambda s: f"curl -H 'x-api-key: {s}{s}'"}
    clean = {"commit": lambda s: f"commit {some(40, '0123456789abcdef')}", "path": lambda s: f"see /usr/lib/{some(18)}/{some(8)}.so", "link": lambda s: f"https://example.org/a/{some(20)}",
             "prose": lambda s: "the password was changed and the token expired"}
    rows = [(kind, s, make(s)) for kind, make in (forms | clean).items() for s in (some(12) for _ in range(20))]
    docs = spark.createDataFrame([(i, f"Some words. {text} More words.") for i, (_, _, text) in enumerate(rows)], "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, secret_scan.scan_secrets(docs)).collect()}
    missed, wrong = {}, {}
    for i, (kind, s, text) in enumerate(rows):
        if kind in forms and s in hidden[i]:
            missed[kind] = missed.get(kind, 0) + 1
        if kind in clean and text not in hidden[i]:
            wrong[kind] = wrong.get(kind, 0) + 1
    assert not missed and not wrong


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    pick = random.Random(13)
    names = ["row_hash", "row_hash_2", "row_id", "given_id", "found_secrets", "mix_time", "row", "owner", "kept", "component_id"]
    rows = [(i, " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(50)), "a", *(f"{n}{i}" for n in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in names)]))
    spark.createDataFrame([(8, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        assert {tuple(r) for r in got.collect()} <= set(rows), name
        assert got.where("false").columns and stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
