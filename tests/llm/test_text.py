"""Functions sent to tasks stay small after they have been used in this process."""

import pyarrow as pa
from pyspark import cloudpickle

import ribbon.llm
from ribbon.llm.text import NOT_SPACE, chunks, span_hash, spans


def hashes(texts):
    words = spans(texts, NOT_SPACE)
    return span_hash(texts.prefix_hash(), words.start, words.end).tolist()


def test_functions_travel_without_their_tables():
    texts = next(chunks(pa.array(["one two one"])))
    found = hashes(texts)
    assert found[0] == found[2] != found[1]
    cloudpickle.register_pickle_by_value(ribbon.llm)
    sent = cloudpickle.dumps(span_hash)
    assert len(sent) < 100_000
    words = spans(texts, NOT_SPACE)
    assert cloudpickle.loads(sent)(texts.prefix_hash(), words.start, words.end).tolist() == found
