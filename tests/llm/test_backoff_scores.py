import math
import random
from collections import Counter

import pytest

from coldtrail.llm.backoff_scores import backoff_scores


def by_hand(texts, order):
    words = [(t or "").lower().split() for t in texts]
    own = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total = sum(own, Counter())
    out = []
    for w, mine in zip(words, own):
        count = lambda g: total[g] - mine[g]
        rest = sum(map(len, words)) - len(w)

        def score(gram):
            if len(gram) == 1:
                return max(count(gram), 1) / max(rest, 1)
            return count(gram) / count(gram[:-1]) if count(gram) else 0.4 * score(gram[1:])

        out.append(sum(math.log10(score(tuple(w[max(0, i - order + 1):i + 1]))) if i >= order - 1 else
                       math.log10(0.4 ** (order - 1 - i) * score(tuple(w[:i + 1]))) for i in range(len(w))))
    return out


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_plain_counts(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices(["the", "The", "a", "été", "rare%d" % i, "b", "c"], k=rng.randint(0, 50)))
             for i in range(60)] + [None, "", "the", "the a", "the the the"] + ["same text twice"] * 2
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, counts int")
    got = {r.doc_id: r for r in backoff_scores(df, order).collect()}
    for i, expected in enumerate(by_hand(texts, order)):
        assert got[i].log10_score == pytest.approx(expected)
        assert (got[i].log10_per_word is None) == (got[i].n_words == 0)


def test_known_pairs_in_an_unknown_order_score_lower(spark):
    texts = ["a b c"] * 5 + ["x b d"] * 5 + ["a b d", "a b c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log10_score for r in backoff_scores(df).collect()}
    assert got[10] < got[11] - 0.3


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
