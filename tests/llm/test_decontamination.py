import random

from coldtrail.llm.decontamination import best_match, find_benchmark_items, level


def by_table(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "é"])
    return "".join(text)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abé ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abé ", k=rng.randint(0, 60))) + edited(rng, item, rng.randint(0, 8))
        assert best_match(item, text)[0] == by_table(item, text)


def test_finds_items_within_the_error_budget_only(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(1, 8))) for _ in range(n))
    items = [(i, prose(rng.randint(15, 60)).title(), "x") for i in range(30)] + [(90, None, ""), (91, "the", "")]
    docs, allowed = [], {}
    for d in range(150):
        item = items[rng.randrange(30)]
        size = len(level(item[1]))
        edits = rng.choice([0, 0, size // 20, size // 11, size // 3])
        docs.append((d, f"{prose(50)}\n{edited(rng, item[1], edits)}  {prose(50)} the", d))
        away = by_table(level(item[1]), level(docs[-1][1]))
        if away <= int(size * 0.1):
            allowed[d, item[0]] = away
    docs += [(500, None, 0), (501, "", 0), (502, prose(20_000), 0)]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                                 spark.createDataFrame(items, "item_id long, text string, doc_id string")).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == allowed
    assert len(found) == len(allowed) > 100


def test_blocks_of_items(spark, monkeypatch):
    from coldtrail.llm import decontamination
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    items = [(i, f"item number {i} has a text that is long enough {i}") for i in range(5)]
    docs = [(i, "before " + t + " after") for i, t in items]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"), max_error=0)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items).collect() == []
    assert find_benchmark_items(docs.limit(0), items.union(docs)).collect() == []
