import os
import random

import pytest

from coldtrail.llm.token_counts import CountTree, count_tokens, load_encoding

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count():
    with open(RANKS, "rb") as file:
        encoding = load_encoding(file.read())
    return lambda text: len(encoding.encode_ordinary(text))


def made_up(rng, n):
    return "".join(rng.choices([" ", "  ", "\n", "word", "it's", "42", "été", "!?", "'", "ll", "\x1f", " ", "日本"],
                               weights=[9, 1, 1, 9, 2, 2, 2, 1, 1, 1, 1, 1, 1], k=n))


def test_counts_after_edits_equal_counting_anew(count):
    rng = random.Random(8)
    for _ in range(40):
        text = made_up(rng, rng.choice([0, 3, 300, 3000]))
        tree = CountTree(text, count)
        assert tree.tokens[1] == count(text)
        for _ in range(25):
            start, removed = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 900])
            inserted = made_up(rng, rng.choice([0, 1, 4, 200]))
            text = text[:start] + inserted + text[start + removed:]
            tree.edit(start, removed, inserted)
            assert tree.text == text and tree.chars[1] == len(text)
            assert tree.tokens[1] == count(text)


def test_an_edit_encodes_only_its_surroundings(count):
    text = "some words of a long text " * 4000
    tree = CountTree(text, count)
    tree.edit(50_000, 3, "new")
    assert tree.encoded < 1000


def test_table(spark, count):
    rows = [(1, "a few words", [(2, 3, "many"), None, (99, 5, " more")], 1), (2, None, [(0, 0, "x")], 1),
            (3, "", None, 1), (4, "text " * 50_000, [(None, None, None)], 1)]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>, n_tokens int")
    got = {r.doc_id: r for r in count_tokens(df, RANKS).collect()}
    assert (got[1].n_tokens, got[1].edited_tokens) == (count("a few words"), count("a many words more"))
    assert (got[2].n_tokens, got[2].edited_tokens, got[3].edited_tokens) == (0, 1, 0)
    assert got[4].n_tokens == got[4].edited_tokens == count(rows[3][1])
    assert [r.n_tokens for r in count_tokens(df.select("doc_id", "text").where("doc_id = 1"), RANKS).collect()] == [3]
    assert count_tokens(df.limit(0), RANKS).collect() == []
