import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldtrail.llm.weighted_sampling import _Sampler, fingerprint, likeness


def jaccard(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_the_generalised_jaccard_similarity():
    rng = random.Random(4)
    sampler, errors = _Sampler(), []
    for pair in range(300):  # each pair draws from words of its own, so that errors are independent
        words = rng.choices([f"{pair}w{i}" for i in range(40)], k=rng.randint(5, 200))
        other = words[:rng.randint(0, len(words))] + rng.choices([f"{pair}w{i}" for i in range(60)], k=rng.randint(1, 80))
        a, b = " ".join(words), " ".join(other)
        x, y = (np.frombuffer(sampler.signature(t), np.uint16) for t in (a, b))
        errors.append((x == y).mean() - jaccard(a, b))
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.05


def test_columns(spark):
    rows = [(1, "a b c"), (2, "C  b\na"), (3, None), (4, " "), (5, "x y z"), (6, "long " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", fingerprint(F.col("text")))
    got = {r.doc_id: bytes(r.print) for r in df.collect()}
    assert got[1] == got[2] and got[3] == got[4] and len(set(got.values())) == 4
    pairs = df.alias("a").join(df.alias("b"), F.expr("b.doc_id = a.doc_id + 1"))
    near = {r[0]: r[1] for r in pairs.select("a.doc_id", likeness(F.col("a.print"), F.col("b.print"))).collect()}
    assert near[1] == 1 and near[3] == 1
    assert near[2] == pytest.approx(0, abs=0.02) and near[4] == pytest.approx(0, abs=0.02)
    assert df.select(likeness(F.col("print"), F.lit(None).cast("binary"))).first()[0] is None


def test_many_terms_do_not_disturb_earlier_ones(monkeypatch):
    from coldtrail.llm import weighted_sampling
    expected = [_Sampler().signature(f"a b{i} c{i} c{i} d e f") for i in range(40)]
    monkeypatch.setattr(weighted_sampling, "KEPT_TERMS", 8)
    sampler = _Sampler()
    assert [sampler.signature(f"a b{i} c{i} c{i} d e f") for i in range(40)] == expected
