"""Operators that work text by text, compared with plain versions on small rows."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from eligo.llm import fingerprints, language, personal_data, pieces, quality, token_files
from eligo.llm.words import find_words, hash_of

WORD = r"[^\x20\x09-\x0D]+"
# Made-up texts for the test: none, empty, blank, odd characters, repeats, long words, identifiers.
PROSE = "The cat sat on the mat, and the dog of the house was not amused by it. It's 3 o'clock!\n"
ODD = [None, "", " \t\n", "a", "x y é 日本語 🙂", PROSE * 3, PROSE * 3, "w" * 5000, "Ab,\x0bcd.\x0c ef-gh\r\n" * 9, "<|endoftext|> <|ENDOFTEXT|> end,"
       "write to ann.lee@mail.example.com or +1 (555) 010-2030, 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
       "a@b.c_x@d.e @f.g 1.2.3.4.5.6.7.8"]


@pytest.fixture(scope="module")
def docs(spark):
    # extra columns carry names that the operators use themselves
    rows = [(7 * i - 3, text, "src", "noise") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, range string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_words_match_the_pattern(texts):
    found = find_words(pa.array(list(texts.values())))
    raw = found.data.tobytes()
    spans = [raw[a:b].decode() for a, b in zip(found.starts, found.ends)]
    assert spans == [w for t in texts.values() for w in re.findall(WORD, t)]
    hashes = collections.defaultdict(set)
    for word, value in zip(spans, found.hashes.tolist()):
        hashes[re.sub("[A-Z]", lambda m: m[0].lower(), word)].add(value)
    assert all(len(v) == 1 for v in hashes.values()) and len(set.union(*hashes.values())) == len(hashes)


def test_fingerprints_compare_with_edited_and_next_text(docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edited_and_next(docs).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    by_text = collections.defaultdict(set)
    for i, key in enumerate(order):
        text, following = texts[key], texts[order[(i + 1) % len(order)]]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        by_text[text].add(got[key].fingerprint)
        if text == following:
            assert got[key].near_next == 1.0
    assert all(len(v) == 1 for v in by_text.values())


def test_texts_without_listed_words_are_told_apart():
    """Made-up Russian notes, a table and a mixed text: a change anywhere changes the spots."""
    anchors = np.unique(np.array([hash_of(w) for w in fingerprints.ANCHORS], np.uint64))
    russian = "Старый мост через реку закрыли утром потому что вода поднялась выше опор и город остался без дороги".split()
    table = [f"cell{i}" for i in range(40)]
    mixed = "The cat of the house sat on the mat".split() + table
    for words in (russian, table, mixed):
        first = 0 if words is not mixed else 9 + fingerprints.NEAR + 1
        texts = [" ".join(words)] + [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in range(first, len(words))]
        sets = fingerprints.spot_sets(pa.array(texts), anchors)
        assert all(0 < fingerprints.likeness(sets[0], s) < 1 for s in sets[1:])
    halves = fingerprints.spot_sets(pa.array([" ".join(russian[:2] + table), " ".join(russian)]), anchors)
    assert fingerprints.likeness(*halves) == 0


def test_spots_match_their_definition():
    """Texts of few made-up words against a plain reading of the rule, through chains of words instead of hashes."""
    rng = np.random.default_rng(5)
    anchors = np.unique(np.array([hash_of(w) for w in fingerprints.ANCHORS], np.uint64))
    texts = [" ".join(rng.choice(["the", "of", *(f"w{k}" for k in range(30))], rng.integers(0, 60))) for _ in range(60)]

    def plain(words):
        listed = [w in ("the", "of") for w in words]
        chains = set()
        for i, word in enumerate(words):
            following = [w for w, common in zip(words[i + 1:], listed[i + 1:]) if not common][:fingerprints.CHAIN]
            if len(following) == fingerprints.CHAIN and (listed[i] or not any(listed[max(0, i - fingerprints.NEAR): i])):
                chains.add((word, *following))
        return chains or ({tuple(words)} if words else set())

    sets, want = fingerprints.spot_sets(pa.array(texts), anchors), [plain(t.split()) for t in texts]
    assert [len(s) for s in sets] == [len(s) for s in want]
    for a, b, x, y in zip(sets, sets[1:], want, want[1:]):
        assert fingerprints.likeness(a, b) == (len(x & y) / len(x | y) if x and y else float(len(x) == len(y)))


def test_token_files_round_trip(docs, texts, spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(docs, f"{tmp_path}/ids", file)
    got = {r.doc_id: r for r in token_files.with_checksum(token_files.read_token_files(spark, f"{tmp_path}/ids")).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key], add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(got[key])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_decode_to_the_text_in_chunks_and_whole(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY_FILE)
    whole = {r.doc_id: r for r in pieces.encode(docs, file).collect()}
    chunked = {r.doc_id: r for r in pieces.encode(docs, file, chunk=50).collect()}
    vocabulary = pieces.Pieces(file)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for key, text in texts.items():
        for got in (whole[key], chunked[key]):
            assert got.restored and vocabulary.decode(np.array(got.ids, np.int64)).tobytes().decode() == (" " + text if text else "")
        assert whole[key].ids == chunked[key].ids == model.encode(text)


def test_pieces_are_those_of_the_model():
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY_FILE)
    model, own = sentencepiece.SentencePieceProcessor(model_file=file), pieces.Pieces(file)
    for text in ("Le gouvernement a entièrement rénové l'établissement.", "a▁b ▁▁ c▁", "▁", "  two  spaces\n\n\ttabs ", "Москва 東京都 🙂🙂"):
        data = f" {text}".encode()
        ids, _ = own.encode(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        assert ids.tolist() == model.encode(text)
        assert b"".join(own.chunks(data, 5)) == data


def test_known_forms_match_their_patterns(docs, texts):
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "learned"] for r in personal_data.personal_data(docs).collect()}

    def plain(text):
        for kind, form in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                           ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                    yield kind, *m.span()

    assert got == {key: list(plain(text)) for key, text in texts.items()}
    hidden = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert "<email>" in " ".join(filter(None, hidden.values())) and "ann.lee@" not in str(hidden)


def test_context_of_known_forms_finds_other_identifiers(spark):
    # Made-up customer notes for the test.
    rows = [(i, f"note {i} reach me at user{i}@mail.example.com today") for i in range(40)]
    rows += [(100, "reach me at k0wn-handle/77 today"), (101, "see page a12345 today")]
    got = {r.doc_id: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in got[100]] == ["learned"] and got[101] == []


def test_context_of_access_tokens_finds_keys_of_any_form(spark):
    # Made-up settings for the test; no key is a real one.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'line {i} sets token = "{token(i)}" for tests') for i in range(30)]
    rows += [(100, 'then token = "pa55-phrase" again'), (101, "then release 2024-11 again"), (102, f"the file {token(5000)} is new")]
    texts, found = dict(rows), personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: [texts[r.doc_id][s.start: s.end] for s in r.spans] for r in found}
    assert got == {i: [token(i)] for i in range(30)} | {100: ["pa55-phrase"], 101: [], 102: []}


def test_rows_without_an_own_id_are_masked(spark):
    # Made-up customer notes for the test.
    rows = [(None, "write to ann@mail.example.com", "x"), (1, "call +44 20 7946 0958 or bob@mail.example.com", "y"),
            (1, "a longer note, then bob@mail.example.com", "z"), (2, None, "n"), (3, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.spans: r.text for r in personal_data.masked(docs).collect()}
    assert got == {"x": "write to <email>", "y": "call <phone> or <email>", "z": "a longer note, then <email>", "n": None, "e": ""}
    assert personal_data.masked(docs.where("false")).count() == 0


def test_quality_features_match_plain_counts(docs, texts):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for key, text in texts.items():
        words = re.findall(WORD, text)
        windows = collections.Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i: i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        row = got[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (row.kept and row.base_failed)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(docs.where(~language.held_out()))
    tested = language.identify(docs.where(language.held_out()), model)
    assert tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_language_profiles_do_not_depend_on_partitions(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    tracker, few = spark.sparkContext.statusTracker(), language.train(docs.coalesce(1))
    spark.sparkContext.setJobGroup("training", "language profiles of many partitions")
    many = language.train(docs.repartition(50))
    jobs = len(tracker.getJobIdsForGroup("training"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert few.languages == many.languages and np.allclose(few.weights, many.weights, atol=0.02)
    assert jobs < 10


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("doc_id > 1000")
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY_FILE)
    assert language.train(none.withColumn("lang", F.lit("en"))) is None
    for result in (fingerprints.compare_with_edited_and_next(none), pieces.encode(none, file), personal_data.personal_data(none),
                   quality.judge_documents(none), language.identify(none, None)):
        assert result.count() == 0
