"""Corpus operations against brute force, round trips and held-out rows, on small and odd tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm import chat, fingerprints, language, lengths, mixing, nearest, pieces, pseudonyms, simhash, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, packed int"
BASE = " ".join(f"word{i}" for i in range(60))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(*texts):
    """Documents with NULLs in turn, and extra columns named like the library's own."""
    return [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, None, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(f"w{i % 977}" for i in range(50_000))
    made = rows(None, "", " \t\n", BASE, BASE, BASE + " more", "Other text, quite short.", long, "é ü ñ", "12345")
    return spark.createDataFrame([*made, made[3]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints_estimate_likeness(spark, odd, empty):
    found = {r["doc_id"]: r for r in fingerprints.fingerprints(odd).collect()}
    assert found[3]["fingerprint"] == found[4]["fingerprint"] and found[0]["fingerprint"] == found[2]["fingerprint"]
    changed = BASE.replace("word59", "end").replace("word30", "middle")
    pair = spark.createDataFrame([(BASE, changed)], "a string, b string")
    pair = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pair, "a", "fa"), "b", "fb")
    shingles = [{tuple(t.split()[i : i + 5]) for i in range(56)} for t in (BASE, changed)]
    true = len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])
    got = pair.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).first()[0]
    assert abs(got - true) < 0.12
    assert fingerprints.fingerprints(empty).count() == 0


def test_length_histogram_answers_every_limit(odd, empty):
    path = tokenizer("byte_bpe_50k.json")
    use = token_files.Encoder(path)
    sizes = [len(use.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in odd.collect()]
    histogram = lengths.length_histogram(odd, path)
    for r in histogram.collect():
        assert r["tokens_kept"] == sum(min(s, r["length"]) for s in sizes)
        assert r["documents_longer"] == sum(s > r["length"] for s in sizes)
    assert lengths.tokens_kept(histogram, 7) == sum(min(s, 7) for s in sizes)
    assert lengths.length_quantile(histogram, 0.5) == sorted(sizes)[(len(sizes) + 1) // 2 - 1]
    none = lengths.length_histogram(empty, path)
    assert lengths.tokens_kept(none, 7) == 0 and lengths.length_quantile(none, 0.5) is None


def test_pseudonyms_keep_format_and_links(spark, empty):
    # Invented values: reserved example numbers and domains.
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; 192.0.2.17, jo.doe7@mail.example.com, +1 (555) 010-0199, 2024-02-29."
    docs = spark.createDataFrame(rows(text, "again 192.0.2.17", None, "nothing here, 12 of 34"), DOCS)
    made = pseudonyms.with_pseudonyms(docs, b"test key", count="n").orderBy("doc_id").collect()
    new = made[0]["text"]
    assert len(new) == len(text) and made[0]["n"] == 5 and "4111 1111 1111 1112" in new and "@mail.example.com" in new
    for value in ("4111 1111 1111 1111", "192.0.2.17", "jo.doe7", "010-0199", "2024-02-29"):
        assert value not in new
    assert made[1]["text"].removeprefix("again ") in new
    assert made[2]["text"] is None and made[3]["text"] == "nothing here, 12 of 34"
    assert pseudonyms.with_pseudonyms(empty, b"k").columns == empty.columns
    assert sorted(pseudonyms.permuted(v, 7, 9, b"k", "x") for v in range(63)) == list(range(63))


def test_pseudonyms_of_values_in_a_row():
    # Invented values: reserved example numbers.
    card, phone, address = "4111 1111 1111 1111", "555-123-4567", "192.0.2.17"
    for text, values in {
        f"{card} 12/25": [card],
        f"{card} {address}": [card, address],
        f"123 {phone}": [phone],
        f"{phone} 8901": [phone],
        f"7 {card} 123, {phone}": [card, phone],
    }.items():
        new, n = pseudonyms.pseudonymised(text, b"test key")
        assert n == len(values) and len(new) == len(text) and not any(v in new for v in values)
    for text in ("555 123 4567", "020 7946 0018", "0161 496 0000"):
        new, n = pseudonyms.pseudonymised(f"Call {text}, or {text}.", b"test key")
        assert n == 2 and text not in new and new.count(new[5 : 5 + len(text)]) == 2
    for text in ("4111 1111 1111 1112", "300.123.123.123", "12 34 56", "100 200 300", "1 000 000 000"):
        assert pseudonyms.pseudonymised(text, b"test key") == (text, 0)


def test_pseudonyms_of_long_addresses():
    # Made-up addresses, far longer than real ones.
    for size in (63, 64, 65, 300, 20_000):
        local = "".join("abcdefg.h1"[i * i % 10] for i in range(size))
        new, n = pseudonyms.pseudonymised(f"write to {local}@mail.example.com now", b"test key")
        parts = [local[i : i + 20] for i in range(0, size - 20, 20)]
        assert n == 1 and len(new) == size + len("write to @mail.example.com now") and not any(p in new for p in parts)


def test_chat_round_trip_and_loss(spark):
    # Made-up turns, some with marks of the template inside.
    said = [(1, 0, "user", "a <|end|> b"), (1, 1, "assistant", "<~|x <|turn|>"), (1, 2, None, None), (1, 3, "assistant", "é🎉"), (None, 0, "user", "hi")]
    table = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.digests(chat.formatted(table, tokenizer("byte_bpe_50k.json"))).collect()}
    told = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in said[:4])
    assert got[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256("<~|x <|turn|>é🎉".encode()).hexdigest()
    assert got[None]["n_turns"] == 1 and got[None]["loss_chars"] == 0
    assert chat.formatted(table.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_mix_reaches_targets(spark, odd, empty):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('w ', int(20 + id % 50)) text", "if(id % 9 < 6, 'a', if(id % 9 = 6, null, concat('b', id % 9))) source")
    taken = mixing.mixed_words(docs).toPandas()
    by = taken.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 0.01 * by["target"] + mixing.BLOCK_WORDS).all()
    assert (taken["taken"] <= 3 * taken["size"]).all() and abs(by["target"].sum() - taken["size"].sum()) < 1
    again = mixing.mixed_words(docs.repartition(5)).toPandas()
    assert taken.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert mixing.mixed_words(odd).count() == odd.count() and mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mixed_words(empty).count() == 0


def highest_quotients(claims, seats):
    """Sainte-Lague one seat at a time; ties go to the first."""
    won = [0] * len(claims)
    for _ in range(seats):
        won[max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))] += 1
    return won


def test_quotas_equal_the_highest_quotients_one_by_one(spark):
    rng = np.random.default_rng(11)
    for n, seats in ((1, 5), (40, 333), (300, 120), (7, 0)):
        claims = [float(x) for x in rng.integers(0, 50, n) ** 2]
        want = highest_quotients(claims, seats) if sum(claims) else [0] * n
        table = spark.createDataFrame([(i, c, "g", seats) for i, c in enumerate(claims)], "source long, c double, g string, seats int")
        for got in (mixing.apportioned(table, "c", seats, "source"), mixing.apportioned_within(table, "g", "c", "seats", "source")):
            assert [r["quota"] for r in got.orderBy("source").collect()] == want


def test_small_sources_reach_three_times_their_size(spark):
    sizes = {"a": 100_000, "b": 1, "c": 20, "d": 60, "e": 64, "f": 700, "g": 0}
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    taken = {r["source"]: (r["taken"], r["target"]) for r in mixing.mixed_words(docs).collect()}
    assert {s: t for s, (t, _) in taken.items() if s != "a"} == {s: 3 * n for s, n in sizes.items() if s != "a"}
    assert abs(taken["a"][0] - taken["a"][1]) <= 1 and sum(t for t, _ in taken.values()) == sum(sizes.values())


def test_mix_with_columns_named_like_its_own(spark):
    docs = spark.range(30).selectExpr("id doc_id", "'a b c' text", "'s' source", "1 k_", "2 s_", "3 z_", "4 n_", "5 _key", "6 _copies", "7 weight")
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs).count() == 30


def test_token_files_give_back_all_ids(spark, odd, empty, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(odd, str(tmp_path / "files"), path)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    use, start = token_files.Encoder(path).tokenizer, 0
    for r, (_, text) in zip(got, sorted((r["doc_id"], r["text"] or "") for r in odd.collect()), strict=True):
        ids = np.array([*use.encode(text, add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert (r["start"], r["ids"], r["ids_crc32"]) == (start, ids, zlib.crc32(ids))
        start += r["n_tokens"]
    assert token_files.document_tokens(empty, path).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(40)] + [0])
    found = token_files.code_lengths(counts, 10).astype(int)
    assert found.max() == 10 and found[-1] == 0 and sum(2.0**-n for n in found if n) == 1


def test_cached_words_encode_like_whole_texts():
    use = token_files.Encoder(tokenizer("byte_bpe_50k.json"))
    for text in ["a \n b", " a", "a ", "a  b", "x.\n\nY", "it's <|endoftext|>", "!'s a_b c1d2 x²y", "\r\n z", "日本 語"]:
        assert use.encode(text) == use.whole(text)


def test_added_tokens_are_single_ids():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    use, library = token_files.Encoder(path), Tokenizer.from_file(path)
    for text in ["<|endoftext|>", "one two <|endoftext|> three", "a<|endoftext|>\n b", "a <|endoftext| > b"]:
        assert np.frombuffer(use.encode(text), dtype=use.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_near_duplicates_match_brute_force(spark, empty):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 20)]
    near = [b ^ sum(1 << int(p) for p in rng.choice(63, int(rng.integers(1, 6)), replace=False)) for b in base for _ in range(9)]
    prints = sorted({*base, *near})
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).distinct()
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == want
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicate_documents(odd, empty):
    got = simhash.near_duplicates(odd).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r["component_id"]].add(r["doc_id"])
    assert len(got) == odd.count() and {0, 1, 2} <= groups[0] and {3, 4} <= groups[3]
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)
    assert simhash.without_near_duplicates(empty).count() == 0


def test_near_duplicate_removal_keeps_other_texts_with_the_same_id(spark):
    texts = ["first text about rivers and boats", "second one on trees in winter", "a third that is about bread"]
    docs = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[0]), (None, texts[2]), (None, "and a fourth, on chairs")], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted({tuple(r) for r in docs.collect()}, key=str)


def test_pieces_equal_the_library(odd, empty):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()} | {100: "  two  spaces \n\n日本語 🎉 aaaaaaa 123 x**2"}
    model = pieces.PieceModel(path)
    for ids, text in zip(model.encode(list(texts.values())), texts.values(), strict=True):
        assert ids.tolist() == library.encode(text) and model.decode(ids) == text
    for r in pieces.document_pieces(odd, path).collect():
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    assert pieces.document_pieces(empty, path).count() == 0


def test_pieces_of_batches_that_end_with_a_part(spark):
    path = tokenizer("piece_bpe_32k.model")
    texts = ["a" * 1_000_000, "b c " * 250_000, "end"]
    for batch in (texts, texts[:1], texts[:2]):
        docs = spark.createDataFrame(list(enumerate(batch)), "doc_id long, text string").coalesce(1)
        got = {r["doc_id"]: r["decoded_sha256"] for r in pieces.document_pieces(docs, path).collect()}
        assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(batch)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.6 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[100:200] = x[100]
    bad = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5020, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *bad], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    scores, hits = x[::20].astype(float) @ x.astype(float).T, []
    for i, row in enumerate(scores):
        order = [j for j in np.lexsort((np.arange(3000), -row.round(9))) if j != 20 * i][:20]
        assert len(got[20 * i]) == 20
        hits.append(len(set(order) & set(got[20 * i])) / 20)
    assert len(got) == 150 and np.mean(hits) >= 0.9
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_equal_score_come_by_id(spark):
    x = np.zeros((300, 8))
    x[:, 0], x[:, 1] = 0.3, np.linspace(0.1, 0.9, 300)
    rows = [(0, [1.0] + [0.0] * 7), *((i + 1, v.tolist()) for i, v in enumerate(x))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = nearest.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == list(range(1, 21))


def test_neighbours_in_one_cloud_over_thousands_of_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 8)
    monkeypatch.setattr(nearest, "_TOGETHER", 64, raising=False)
    x = np.random.default_rng(3).normal(size=(20_000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = defaultdict(set)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 200 == 0).collect():
        got[r["query_id"]].add(r["vec_id"])
    scores = x[::200].astype(float) @ x.astype(float).T
    scores[np.arange(100), np.arange(0, 20_000, 200)] = -np.inf
    hits = [len(set(np.argsort(-row)[:20]) & got[200 * i]) / 20 for i, row in enumerate(scores)]
    assert np.mean(hits) >= 0.97


def test_language_of_unseen_documents(spark, sf01, odd, empty):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    plain = {r["doc_id"]: r for r in language.document_languages(odd).collect()}
    assert {i for i, r in plain.items() if r["lang_pred"] == "und"} == {0, 1, 2, 9}
    assert language.document_languages(empty).count() == 0
    assert language.with_known_language(odd, language.fit(odd)).columns == odd.columns


def test_other_languages_and_gibberish_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) > 400").select("text", "lang").toPandas()
    model = language.fit(spark.createDataFrame(docs[docs["lang"] != "de"][::2]))
    known, other = docs[docs["lang"] != "de"][1::2], docs[docs["lang"] == "de"]
    # Gibberish made up for the test.
    letters = np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz      "), (50, 1500))
    assert model.predict(known["text"].tolist())["rejected"].mean() < 0.01
    assert model.predict(other["text"].tolist())["rejected"].mean() > 0.95
    assert model.predict(["".join(x) for x in letters])["rejected"].all()


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    texts = [(f"l{i}", f"{c * 3} {c}a{c} {c}e{c}o") for i, c in enumerate("bdfgklmn")]
    copies = spark.createDataFrame(texts, "lang string, text string").crossJoin(spark.range(3000)).drop("id")
    model = language.fit(copies)
    assert [model.predict([text])["lang"].item() for _, text in texts] == [lang for lang, _ in texts]


def test_workers_get_long_texts_in_small_batches(spark):
    docs = spark.range(60, numPartitions=1).select(F.repeat(F.lit("word "), 50_000).alias("text"))
    pseudonyms.with_pseudonyms(docs, b"made up for the test")

    def chars(batches):
        for b in batches:
            yield b.text.str.len().agg(["sum"]).to_frame("n")

    sizes = [r.n for r in docs.mapInPandas(chars, "n long").collect()]
    assert sum(sizes) == 60 * 250_000 and max(sizes) < 5_000_000
