import random

import numpy as np

from coldtrail.llm.toxicity import _best_threshold, _fit, _predict, _Rows, fit_chain, score_toxicity


def table(spark, n, seed, words=("scum", "nitwit", "dolt")):
    """Made-up texts; toxic ones hold an insult, and harassing ones among them also say 'you'."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        insult, direct = rng.random() < 0.3, rng.random() < 0.5
        text = rng.choices([f"w{k}" for k in range(200)], k=rng.randint(5, 80))
        text += [rng.choice(words).title() + "!"] * insult + ["you"] * direct
        rng.shuffle(text)
        rows.append((seed * 10_000 + i, " ".join(text), int(insult), int(insult and direct), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, insult int, harassment int, rejected string")


def test_held_out_accuracy(spark):
    known, new = table(spark, 1500, 1), table(spark, 600, 2)
    chain = fit_chain(known, known, ("insult", "harassment"))
    got = score_toxicity(new, chain).collect()
    assert len(got) == 600
    assert np.mean([r.rejected == bool(r.harassment) for r in got]) > 0.98
    assert np.mean([(r.p_insult > 0.5) == bool(r.insult) for r in got]) > 0.98
    assert chain.models[1][2][0] > 0  # harassment builds on the probability of an insult


def test_odd_rows_and_missing_labels(spark):
    known = table(spark, 300, 3)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "scum " * 30_000), (None, "fine"), (2, "")],
                                "doc_id long, text string")
    got = score_toxicity(odd, fit_chain(known, known, ("insult",))).collect()
    assert [r.rejected for r in got] == [False, False, True, False, False]
    untrained = fit_chain(known, known.limit(0), ("insult",))
    assert {(r.p_insult, r.rejected) for r in score_toxicity(odd, untrained).collect()} == {(0.5, False)}
    assert score_toxicity(odd.limit(0), untrained).collect() == []


def test_threshold_lies_between_the_classes():
    assert 0.2 < _best_threshold(np.array([0.1, 0.2, 0.8, 0.9]), np.array([0, 0, 1, 1])) < 0.8


def test_training_goes_on_until_the_slope_is_flat():
    rng = np.random.default_rng(1)
    rows = [np.flatnonzero(rng.random(40) < 0.2) for _ in range(600)]
    weights = rng.normal(size=40) * 2
    labels = (rng.random(600) < 1 / (1 + np.exp([-weights[r].sum() for r in rows]))).astype(float)
    model = _fit(rows, np.empty((600, 0)), labels, 40)
    error = (_predict(model, _Rows(rows), np.empty((600, 0))) - labels) / 600
    assert np.abs(_Rows(rows).transposed_times(error, 40) + 1e-5 * model[1]).max() < 3e-4
