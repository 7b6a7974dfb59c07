"""Operators that work on one text at a time, against libraries and plain rules."""

import base64
import os
import pickle
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, decontaminate, prefix_counts, toxicity
from salesmart.llm.words import range_hashes, word_hashes

ODD_TEXTS = [
    None, "", " ", "\n\n", "  two  spaces\r\n\ttab ", "it's <|endoftext|> </s> we'll", "漢字 ñandú 🙂​é", "a" * 3000,
    "ab" * 700 + "🙂" * 40, "nul\0byte", "▁ literal ▁▁ marks", "same", "same", "x" + " " * 50 + "y", "1,000.5 ½ Ⅷ ٣",
]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice("abtheinr AB é\n1.'s漢<>") for _ in range(rng.randint(1, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return byte_bpe.parse_ranks(lines)


def test_word_hashes_follow_white_space_words():
    seen = {}
    for text in [*ODD_TEXTS, *made_up_texts(300), "w " * 700_000]:
        words = (text or "").encode().split()
        hashes = word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)
    hashes = word_hashes("a b c a b c")
    first, again, shorter = range_hashes(hashes, np.array([0, 3, 0]), np.array([3, 6, 2])).tolist()
    assert first == again != shorter


def test_byte_bpe_equals_the_library_and_round_trips(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + made_up_texts(500)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = df.select("doc_id", byte_bpe.encode(F.col("text"), spark, ranks).alias("ids"))
    rows = ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), spark, ranks).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_decoding_does_not_encode_again(spark, ranks, capsys):
    df = spark.createDataFrame([("a text",)], "text string")
    ids = df.select(byte_bpe.encode(F.col("text"), spark, ranks).alias("ids"))
    ids.select("ids", byte_bpe.decode(F.col("ids"), spark, ranks).alias("back")).explain()
    evaluated = [line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line]
    assert [line.count("ids(text") for line in evaluated] == [0, 1]


def test_encoding_and_decoding_take_one_python_function(spark, ranks, capsys):
    texts = ODD_TEXTS + made_up_texts(50)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    both = df.select("doc_id", byte_bpe.encode_and_decode(F.col("text"), spark, ranks).alias("t"))
    both = both.select("doc_id", "t.ids", "t.decoded")
    both.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    apart = dict(df.select("doc_id", byte_bpe.encode(F.col("text"), spark, ranks)).collect())
    for row in both.collect():
        assert row.ids == apart[row.doc_id] and bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_byte_bpe_keeps_nothing_of_the_texts_it_has_encoded(ranks):
    encoder = byte_bpe.Encoder(ranks)
    before = len(pickle.dumps(encoder))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    # Made-up words, each met once; several blocks of them, with parts on both sides of the limit for long ones.
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abehinrst", k=rng.randint(1, 90))) for _ in range(9000)) for _ in range(6)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
    assert len(pickle.dumps(encoder)) == before


def test_vocabulary_lines_are_parsed():
    lines = [base64.b64encode(b"ab") + b" 7\n", b"\n"]
    assert byte_bpe.parse_ranks(lines) == {b"ab": 7}


def test_token_counts_equal_the_library_at_every_prefix(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + made_up_texts(200)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = df.select("doc_id", prefix_counts.token_counts(F.col("text"), spark, model, 6).alias("c")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.c.n_tokens == len(library.encode(text))
        if len(text) < 100:
            fitting = max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 6)
            assert row.c.fitting_chars == fitting


# The texts and insults of this test are made up.
def test_toxicity_learns_words_and_pairs(spark):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(600):
        words = rng.sample(plain, 12)
        kind = i % 4
        if kind == 1:
            words.append("blarg!")
        if kind >= 2:
            words += ["grumble"] if kind == 2 else ["zorgfolk"]
        if i % 12 == 5:
            words += ["grumble", "zorgfolk"]
        rng.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int("blarg!" in words), 0))
    rows += [(1000, None, "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    marks = spark.createDataFrame([*labels, (1000, None, 0)], "doc_id long, toxic int, quality int")
    model = toxicity.fit(docs.filter("doc_id < 400 or doc_id >= 1000"), marks)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == bool(toxic) for i, toxic, _ in labels if i >= 400)
    assert got[1000] == got[1001] < 0.5
    nothing = toxicity.fit(docs.limit(0), marks)
    assert 0 <= nothing.score("blarg") <= 1


# The questions of this test are made up.
def test_leaks_with_other_values_are_found_and_inconsistent_ones_are_not(spark):
    question = (
        "Anna buys 12 apples and 7 pears at the market, then gives 12 apples to her brother Tom. "
        "How many apples does Anna have left in the end"
    )
    other = question.replace("12", "35").replace("Anna", "Maria").replace("7", "4")
    # One number contradicts the rest, but 15 consecutive words after it are the question's own.
    mixed = question.replace("gives 12", "gives 99")
    sums = "She adds 5 and 5 to 5 and then 5 to 5 and 5 more"
    other_sums = "She adds 1 and 2 to 3 and then 4 to 6 and 7 more"
    docs = spark.createDataFrame(
        [(1, f"Before. {question}? After."), (2, f"Quoted: {other}."), (3, mixed), (4, None), (5, ""),
         (6, "Nothing of the kind stands in this text, which is about something else."), (7, question.upper()),
         (8, other_sums), (9, question[question.index("apples to") :])],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(9, question), (10, None), (11, ""), (12, "   "), (13, sums)], "item_id long, text string")
    for chars in (16_000_000, 10):
        found = docs.select("doc_id", decontaminate.leaked_items(F.col("text"), items, block_chars=chars).alias("x"))
        got = {r.doc_id: r.x for r in found.collect()}
        assert got[1] == got[2] == got[3] == got[9] == [9]
        assert got[4] == got[5] == got[6] == got[8] == []
    empty = docs.select(decontaminate.leaked_items(F.col("text"), items.limit(0)).alias("x"))
    assert all(r.x == [] for r in empty.collect())


# The lists of this test are made up.
def test_lists_of_numbers_or_names_leak_only_word_for_word(spark):
    numbers = " ".join(str(100 + i) for i in range(14))
    names = " ".join(f"Bo{chr(97 + i)}" for i in range(14))
    others = [" ".join(str(300 + i) for i in range(14)), " ".join(f"Ka{chr(97 + i)}" for i in range(14))]
    items = spark.createDataFrame([(1, numbers), (2, names)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate([numbers, names, *others])), "doc_id long, text string")
    found = docs.select("doc_id", decontaminate.leaked_items(F.col("text"), items).alias("x")).collect()
    assert {r.doc_id: r.x for r in found} == {0: [1], 1: [2], 2: [], 3: []}
