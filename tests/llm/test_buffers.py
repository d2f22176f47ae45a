import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.buffers import cut, tokenize_words, flatten, slice_batches
from tidemark.llm.parcels import RecordCodec, concat_messages

TEXTS = st.lists(st.text("aZé9 \n.,—“«日本。😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_with_one_hash_per_distinct_word(texts):
    words = tokenize_words(pa.array(["skipped", *texts])[1:])
    actual = [
        words.data[start:][:length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    expected = [re.findall("[日本]|[azé9😀]+", text.lower()) for text in texts]
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_slicing_and_flattening_round_trip(texts):
    chunks = [
        cut(*flatten(batch["text"]))
        for batch in slice_batches([pa.record_batch({"text": texts})], size=20)
    ]
    assert pa.concat_arrays(chunks).cast(pa.string()).to_pylist() == texts


def test_messages_are_routed_by_receiver_and_record_type():
    first_codec, second_codec = (
        RecordCodec(name, np.dtype([("n", "i8"), ("bytes", "u1", 3)]))
        for name in ("first", "second")
    )
    records = first_codec.records(n=np.arange(5), bytes=np.arange(15).reshape(5, 3))
    messages = concat_messages(
        [
            first_codec.send(records, records["n"] % 2),
            second_codec.send(records[:0], records["n"][:0]),
        ]
    )
    assert messages["receiver"].to_pylist() == [0, 1]
    assert (first_codec.receive(messages[1:]) == records[1::2]).all()
    assert not len(second_codec.receive(messages)) and not len(
        first_codec.others(messages)
    )
