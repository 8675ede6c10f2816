import random

from linemill.llm.repeats import _part_count, remove_repeats


def test_tasks_follow_the_size_of_the_texts(spark):
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdefgh ", k=draw.randint(30, 200))) for _ in range(12)]
    texts = ["".join(draw.choices(passages, k=4)) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert _part_count(docs, "text", 1_000) == -(-sum(len(t or "") for t in texts) // 1_000) > 8
    assert _part_count(docs, "text", 10**9) == 8
    few, many = (sorted(map(tuple, remove_repeats(docs, part_bytes=n).collect())) for n in (10**9, 1_000))
    assert few == many and sum(r[2] for r in few) > 0
