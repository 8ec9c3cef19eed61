"""Python workers keep to small parts of a large batch. All texts are made up for the test."""

import tracemalloc

import pyarrow as pa

from linetally.llm import byte_bpe, jaccard_join
from tests.llm.rows import odd_texts, prose, table


def test_shingles_of_a_batch_are_hashed_in_parts():
    texts = pa.array([prose(i, 20_000) for i in range(5)] * 8)
    tracemalloc.start()
    try:
        assert sum(1 for _ in jaccard_join.shingle_sets(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_token_digests_need_one_worker_a_task(spark):
    digests = byte_bpe.token_digests(table(spark, odd_texts()), byte_bpe.read_ranks())
    assert digests._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
