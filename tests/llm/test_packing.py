import random

import numpy as np

from tidewater.llm.packing import best_fit, pack


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.randrange(1, 40)
        lengths = np.array([rng.randrange(1, size + 1) for _ in range(rng.randrange(60))], int)
        rows, room = [], []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [r for r in range(len(rows)) if room[r] >= lengths[i]]
            if not fits:
                rows.append(0)
                room.append(size)
                fits = [len(rows) - 1]
            best = min(fits, key=lambda r: room[r])
            room[best] -= lengths[i]
        packed = best_fit(lengths, size)
        assert sorted(i for row in packed for i in row) == list(range(len(lengths)))
        assert sorted(size - lengths[row].sum() for row in packed) == sorted(room)


def test_packed_rows_hold_every_token_once(spark):
    rng = random.Random(4)
    texts = {i: [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 7, 30, 200]))] for i in range(60)}
    data = [(i, np.array(ids, "<u4").tobytes(), "clash") for i, ids in texts.items()] + [(99, None, "clash")]
    df = spark.createDataFrame(data, "doc_id long, ids binary, n_tokens string")
    pieces = {}
    for row in pack(df, row_tokens=32, pad_id=7, block_tokens=500).collect():
        ids, bounds = np.frombuffer(row.ids, "<u4").tolist(), row.cumulative_lengths
        assert len(ids) == 32 and bounds[-1] == row.n_tokens and set(ids[row.n_tokens:]) <= {7}
        assert row.position_resets == bounds[:-1]
        for doc, start, a, b in zip(row.segment_ids, row.segment_starts, bounds, bounds[1:]):
            pieces.setdefault(doc, []).append((start, ids[a:b]))
    assert {d: sum((p for _, p in sorted(found)), []) for d, found in pieces.items()} == {d: ids for d, ids in texts.items() if ids}
    assert pack(df.limit(0)).collect() == []


def test_repeated_rows_and_null_ids_are_packed_each_time(spark):
    data = [(1, [5, 6, 7]), (1, [5, 6, 7]), (None, [8] * 40), (None, [9])]
    df = spark.createDataFrame([(i, np.array(ids, "<u4").tobytes()) for i, ids in data], "doc_id long, ids binary")
    rows = pack(df.coalesce(1), row_tokens=32).collect()
    tokens = sorted((str(doc), np.frombuffer(row.ids, "<u4")[a:b].tolist()) for row in rows
                    for doc, a, b in zip(row.segment_ids, row.cumulative_lengths, row.cumulative_lengths[1:]))
    assert tokens == [("1", [5, 6, 7])] * 2 + [("None", [8] * 8), ("None", [8] * 32), ("None", [9])]
