import random

import numpy as np

from coldtrail.llm.chunk_dedup import MAX_CHUNK, cut, drop_repeated_chunks


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 9))) for _ in range(words))


def bytes_of(text):
    return np.frombuffer(text.encode(), np.uint8)


def test_chunks_cover_the_text_and_resist_insertions():
    rng = random.Random(1)
    text = prose(rng, 3000)
    for t in ("", "a", "é" * 2000, "a" * 5000, text):
        data = bytes_of(t)
        ends = cut(data)
        assert ends == sorted(set(ends)) and (ends[-1:] or [0]) == [len(data)]
        pieces = [data[a:b].tobytes() for a, b in zip([0, *ends], ends)]
        assert "".join(p.decode() for p in pieces) == t
        assert all(len(p) <= MAX_CHUNK for p in pieces)
    moved = "inserted " + text
    chunks = [{d[a:b].tobytes() for a, b in zip([0, *cut(d)], cut(d))} for d in (bytes_of(text), bytes_of(moved))]
    assert len(chunks[0] - chunks[1]) <= 3


def test_repeated_passages_go_once_and_other_text_stays(spark):
    rng = random.Random(2)
    passage = prose(rng, 51)
    rows = [(i, prose(rng, 80), "src", i) for i in range(40)]
    rows += [(i, f"{prose(rng, 30)} {passage} {prose(rng, 30)}", "src", i) for i in range(40, 60)]
    rows += [(60, rows[3][1], "copy", 0), (61, None, None, None), (62, "", "", 1), (63, "short copy", "", 1),
             (64, "short copy", "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_bytes int")
    got = {r.doc_id: r for r in drop_repeated_chunks(df).collect()}
    assert len(got) == len(rows)
    before = {r[0]: r[1] for r in rows}
    middle = passage[len(passage) // 3: len(passage) * 2 // 3]
    assert sum(middle in (r.text or "") for r in got.values()) == 1
    for i, r in got.items():
        if i < 40 and i != 3 or i > 60:
            assert r.text == before[i] and r.removed_bytes == 0
        elif r.text is not None:
            assert len(r.text.encode()) + r.removed_bytes == len(before[i].encode())
    assert sorted(len(got[i].text) for i in (3, 60)) == [0, len(before[3])]
    assert all(got[i].text.startswith(before[i][:80]) for i in range(40, 60))


def test_every_short_passage_goes_from_its_second_copy(spark):
    rng = random.Random(3)
    passages = [prose(rng, 51) for _ in range(1000)]
    rows = [(2 * i + k, f"{prose(rng, 30)} {p} {prose(rng, 30)}") for i, p in enumerate(passages) for k in (0, 1)]
    got = drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    cut_from = [r.doc_id // 2 for r in got if r.removed_bytes]
    assert sorted(cut_from) == list(range(1000))


def test_empty_table(spark):
    assert drop_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).collect() == []
