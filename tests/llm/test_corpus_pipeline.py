import tempfile

import pytest

import corpus_pipeline

# Texts made up for the tests.
WORDS = [f"w{i}" for i in range(400)]
PLAIN = [" ".join(WORDS[i:i + 60]) for i in range(0, 340, 30)]
ITEM = "which of these numbers is the smallest prime above ninety and below one hundred"
TEXTS = {**dict(enumerate(PLAIN, 1)), 50: PLAIN[0], 51: None, 52: "", 53: f"{' '.join(reversed(WORDS[:50]))} {ITEM} end",
         54: "vile insult " + " ".join(WORDS[300:340:2]), 55: " ".join(WORDS[::7]) * 300}
# Names that the operators use for columns of their own.
CLASHING = ["size", "taken", "target", "_key", "rejected", "removed_bytes", "component_id", "words", "_words", "a.b", "Text2"]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, 1, int(i == 54)) for i in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, texts):
    rows = [(i, t, "web" if i % 2 else None, len(t or ""), *[f"{c}{i}" for c in CLASHING]) for i, t in texts]
    columns = ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, n_chars long, {columns}")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_other_columns_and_odd_rows(spark, root, name, stage):
    docs = table(spark, list(TEXTS.items()) + [(1, PLAIN[0])])
    got = stage(spark, docs, root)
    assert got.columns == docs.columns + ["taken_by_mix"] * (name == "source_mix")
    rows = got.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    gone = sorted(set(TEXTS) - {r.doc_id for r in rows})
    assert gone == {"near_duplicates": [50, 52], "benchmark_leaks": [53]}.get(name, [])
    assert len(rows) == len(TEXTS) + 1 - len(gone)
    if name == "repeated_passages":
        assert {r.doc_id: r.text for r in rows}[51] is None and all(r.n_chars == len(r.text) for r in rows if r.text)
    else:
        assert all(r.text == TEXTS[r.doc_id] for r in rows)
    assert stage(spark, table(spark, []), root).collect() == []


def test_mix_takes_words_from_every_source(spark, root):
    got = corpus_pipeline.mix(spark, table(spark, TEXTS.items()).drop("taken"), root).collect()
    assert {r.source for r in got if r.taken} == {"web", None}
    assert all(r.taken <= 2 * len((r.text or "").split()) for r in got)
