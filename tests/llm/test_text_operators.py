"""Operators on texts, against plain restatements of their rules. All texts, keys and passwords here
are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import re
from collections import Counter
from urllib.parse import quote

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskroute.llm import bpe, decontaminate, language, licenses, line_dedup, near_dedup, secret_scan, token_counts
from deskroute.llm.words import words_of

SCHEMA = "doc_id long, text string, source string, words string"
PROSE = [" ".join(f"{a}{b}{i}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "xy")) + "."
         for i in range(40)]


def documents(spark, *texts):
    return spark.createDataFrame([(i, t, "s", "clash") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_words():
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for text in ("Ab-c É9 日本 x_y", "", "...", "\x00a\x7fb"):
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        assert [w.decode() for w in words_of(text)] == pattern.findall(lower)


def test_benchmark_hits(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = documents(spark, "x " + item.upper() + " y", "w1 w2 w3", None, "", "short one", "a " * 100 + "Short, one!")
    bench = spark.createDataFrame([(7, item), (8, "short one"), (9, None), (None, "..."), (7, item)], "item_id long, text string")
    for block_words in (1, 1000):  # blocks of one item each give the same result
        found = by_id(decontaminate.find_contamination(docs, bench, block_words=block_words))
        assert [(found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) for i in range(6)] == [
            (22, 20, ["7"], True), (3, 0, [], False), (0, 0, [], False), (0, 0, [], False), (2, 2, ["8"], True),
            (102, 2, ["8"], False)]
    assert decontaminate.remove_contaminated(docs, bench).columns == docs.columns
    assert by_id(decontaminate.remove_spans(docs, bench))[0].text == "x  y"
    assert decontaminate.find_contamination(docs.limit(0), bench.limit(0)).count() == 0


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = ["It's <|endoftext|>x", "aaaaaaa aaaa !!!!!", "ΑΣ İ ½ 日本 🙂", " \x85\n", "", None, "z" * 3000, *PROSE]
    found = by_id(bpe.encode(documents(spark, *texts), with_decoded=True))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(documents(spark, "x").limit(0)).count() == 0


def test_secrets_through_layers(spark):
    secret = "password = hunter22"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    texts = [f"é {secret}", f"a {quote(quote(secret))} b", f"see {packed}.", None, "", "token=abc", "%25" * 50,
             "".join(f"\\u{ord(c):04x}" for c in secret)]
    found = by_id(secret_scan.scan_secrets(documents(spark, *texts)))
    spans = [[(s.kind, s.start, s.end, s.depth) for s in found[i].secrets] for i in range(len(texts))]
    assert spans[0] == [("assign", 2, 2 + len(secret), 0)]
    assert [(texts[1][a:b], d) for _, a, b, d in spans[1]] == [(quote(quote(secret)), 2)]
    assert [texts[2][a:b] for _, a, b, _ in spans[2]] == [packed]
    assert spans[3:7] == [[], [], [], []]
    assert spans[7] == [("assign", 0, len(texts[7]), 1)]


def test_secrets_in_wrapped_base64():
    # The passwords are made up for the test.
    random = np.random.default_rng(4)
    filler = " ".join(f"w{x}" for x in random.integers(0, 10**9, 60))
    plain = base64.b64encode(f"{'x' * 40} password = hunter22 {filler}".encode()).decode()
    packed = base64.b64encode(gzip.compress(f"{filler} password = hunter22".encode())).decode()
    for encoded in (plain, packed):
        for width, line_break in ((64, "\n"), (76, "\r\n"), (76, "\n  ")):
            block = line_break.join(encoded[i:i + width] for i in range(0, len(encoded), width))
            for text in (block, f"see: {block}\nGoodbye then"):
                start = text.index(block)
                assert secret_scan.find_secrets(text) == [("assign", start, start + len(block), 1)]


def test_secrets_in_long_encoded_texts():
    # The password is made up for the test.
    text = "a%2520" * 100_000 + "password%2520=%2520hunter22"
    assert secret_scan.find_secrets(text) == [("assign", 600_000, len(text), 2)]


@pytest.mark.parametrize("mark", ["\xa0", "\ufeff", "\u200b", "\x1b"])
def test_secrets_beside_marks_that_do_not_print(mark):
    # The password is made up for the test.
    packed = base64.b64encode(f"{mark}password = hunter22".encode()).decode()
    assert secret_scan.find_secrets(packed) == [("assign", 0, len(packed), 1)]


def test_secrets_in_large_layers(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 12)
    words = " ".join(f"é{i}" for i in range(5000))
    for text in (f"password = hunter22 {words}", f"{words} password = hunter22", f"{words} password = hunter22 {words}"):
        packed = base64.b64encode(gzip.compress(text.encode())).decode()
        assert ("assign", 0, len(packed), 1) in secret_scan.find_secrets(packed)


def test_licenses(spark):
    notice = licenses.NOTICES[0][0]
    changed = notice.replace("free of charge", "entirely free of charge")
    docs = documents(spark, "MIT License, mit-license", changed, None, "", "general public", "x " * 5000 + "Apache license")
    found = by_id(licenses.scan_licenses(docs))
    assert [(s.start, s.end, s.label, s.base) for s in found[0].spans] == [(0, 2, "mit", True), (2, 4, "mit", True)]
    assert [(s.label, s.base) for s in found[1].spans] == [("mit", False)]
    assert [found[i].spans for i in (2, 3, 4)] == [[], [], []]
    assert [(s.start, s.label) for s in found[5].spans] == [(5000, "apache")]


def test_languages(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [(f"the cat and the dog {i}", "en") for i in range(30)] + [(f"der hund und die katze {i}", "de") for i in range(30)]
        + [(None, "en"), ("nothing", None)])], "doc_id long, text string, lang string")
    trees = language.train(docs)
    found = by_id(language.identify(documents(spark, "the dog", "die katze", None, "12 !", "", "½ ² Ⅷ"), trees))
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "und"]
    odds = np.exp2(-trees.cost.reshape(-1, trees.width, 2).astype(float))
    assert np.allclose((odds * trees.bytes_in[None, :, None]).sum(1), 1, atol=1e-4)
    assert language.train(docs.limit(0)) is None


def test_code_lengths_equal_a_plain_version():
    training = {"en": "the cat sat on the mat and the dog sat too", "de": "der hund und die katze und das haus"}
    pad = b" " * language.ORDER
    grams = Counter((lang, (pad + text.encode())[i:i + language.ORDER + 1]) for lang, text in training.items()
                    for i in range(len(text)))

    def odds(lang: str, context: bytes, byte: int) -> float:
        """The probability of a byte after a context, from the counts alone."""
        counts = Counter()
        for (other, gram), n in grams.items():
            if other == lang and gram[:-1].endswith(context):
                counts[gram[-1]] += n
        total = sum(counts.values())
        lower = (lambda b: odds(lang, context[1:], b)) if context else (lambda b: 1 / 256)
        if total < (language.LEAST_CONTEXT if context else 1):
            return lower(byte)
        if byte in counts:
            return counts[byte] / (total + len(counts))
        return len(counts) / (total + len(counts)) * lower(byte) / (1 - sum(map(lower, counts)))

    frame = pd.DataFrame([(lang, int.from_bytes(gram), n) for (lang, gram), n in grams.items()], columns=["lang", "gram", "n"])
    trees = language.ContextTrees(frame)
    texts = [b"the hund sat", b"und", b"\xff?"]
    plain = [[sum(-np.log2(odds(lang, (pad + text)[i:i + language.ORDER], text[i])) for i in range(len(text)))
              for lang in trees.languages] for text in texts]
    assert np.allclose(trees.code_lengths(texts), plain, rtol=1e-5)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_token_counts_add_up(spark, rule):
    texts = ["one line\n\nthree é 日本\n", "", None, "x" * 5000]
    use = token_counts.counter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    rows = token_counts.attribute_tokens(documents(spark, *texts), rule=rule).collect()
    for i, text in enumerate(texts):
        assert sum(r.n_tokens for r in rows if r.doc_id == i) == pytest.approx(len(use.edges(text or "")) - 1)


def test_tokens_around_long_white_space():
    use = token_counts.counter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    for blank in ("\n" * 100_001, " " * 150_000, "\t \n\u3000" * 30_000):
        for text in (blank, f"a{blank}b", f"{blank}1", f"é.{blank}", f"a {blank}{blank} b{blank}c"):
            assert use.tokens(text).tolist() == use.encoding.encode(text, disallowed_special=())
    assert use.edges("a" + "\n" * 1_000_000 + "b")[-1] == 1_000_002


def test_repeated_lines(spark):
    passage = " ".join(PROSE[:3])
    docs = documents(spark, f"{PROSE[10]} {passage}\n{PROSE[11]}", f"{PROSE[12]} {passage} {PROSE[13]}", passage,
                     PROSE[20], None, "", "Yes. No. " * 3)
    found = by_id(line_dedup.dedup_lines(docs))
    assert found[0].text == docs.first().text and found[3].text == PROSE[20]
    assert found[1].text == f"{PROSE[12]} {PROSE[13]}" and found[2].text == ""
    assert found[4].text is None and found[5].text == "" and found[6].text == "Yes. No. " * 3
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_repeated_long_lines():
    random = np.random.default_rng(3)

    def lines(*sizes):
        return [" ".join(f"w{x}" for x in random.integers(0, 10**9, n)) for n in sizes]

    for sizes in ((50,), (25, 25), (49, 1), (1, 49), (15, 15, 20), (17, 17, 17), (8,) * 7):
        for _ in range(20):  # whatever stands around them, the same lines have a fingerprint in common
            shared = lines(*sizes)
            texts = ["\n".join(lines(*random.integers(1, 40, 4)) + shared + lines(*random.integers(1, 40, 4))) for _ in "ab"]
            one, other = (set(found[0].tolist()) for found in line_dedup.fingerprints(texts))
            assert one & other


def test_near_duplicates(spark):
    text = " ".join(PROSE[:10])
    docs = documents(spark, text, text.replace("kara3", "other"), text.upper(), " ".join(PROSE[20:30]), None, "", "...", "...")
    groups = {i: r.group_id for i, r in by_id(near_dedup.duplicate_groups(docs)).items()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7]
    assert near_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_link_by_link(spark):
    words = [f"w{i}" for i in range(100)]
    chain = [" ".join(["changed" if w % 9 == 4 and w // 9 < n else words[w] for w in range(100)]) for n in range(11)]
    passage = " ".join(f"p{i}" for i in range(60))
    apart = [f"{passage} " + " ".join(f"own{n}x{i}" for i in range(60)) for n in range(8)]
    shingles = [near_dedup.labelled_shingles(t) for t in chain]
    assert near_dedup.alignment_similarity(shingles[0], shingles[1]) >= 0.8 > near_dedup.alignment_similarity(shingles[0], shingles[5])
    groups = {i: r.group_id for i, r in by_id(near_dedup.duplicate_groups(documents(spark, *chain, *apart))).items()}
    assert groups == {i: 0 if i < len(chain) else i for i in range(len(chain) + len(apart))}


def test_texts_are_sorted_out_before_they_are_moved(spark):
    texts = spark.range(20_000).select(F.xxhash64("id").alias("node"), F.col("id").cast("string").alias("text"))
    nodes = texts.where("text % 100 = 0").select("node")
    likely = near_dedup.likely_among(texts, nodes)
    assert "Exchange" not in likely._jdf.queryExecution().executedPlan().toString()
    found = {int(r.text) for r in likely.collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 300
    assert near_dedup.likely_among(texts, nodes.limit(0)).count() == 0


def test_similar_short_texts_share_a_rare_key():
    random = np.random.default_rng(6)
    counts = random.integers(0, 5, 1 << near_dedup.COUNT_BITS)
    for _ in range(300):
        n = int(random.integers(5, 120))
        words = [f"w{x}" for x in random.integers(0, 10**9, n + 4)]
        cut = words[int(random.integers(0, n // 8 + 1)):] + [f"v{x}" for x in range(int(random.integers(0, n // 8 + 1)))]
        one, other = (near_dedup.labelled_shingles(" ".join(t)) for t in (words, cut))
        if near_dedup.alignment_similarity(one, other) >= 0.8:
            a, b = (dict(zip(*map(np.ndarray.tolist, near_dedup.rare_shingle_keys(s, counts, 0.8)))) for s in (one, other))
            assert any((a[k], b[k]) in ((0, 0), (1, 2), (2, 1)) for k in a.keys() & b.keys())


def test_near_duplicates_among_short_texts_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(20))
    texts = [f"{template} " + " ".join(f"own{n}x{i}" for i in range(5)) for n in range(20_000)]
    pairs = [f"{template} p{n} q{n}" for n in range(2)]
    groups = near_dedup.duplicate_groups(documents(spark, *pairs, *texts)).where("group_id != doc_id").collect()
    assert [(r.doc_id, r.group_id) for r in groups] == [(1, 0)]
