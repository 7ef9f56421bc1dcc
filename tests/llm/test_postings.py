import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import batches, gaps, postings

NUMBERS = (
    st.integers(-300, 300)
    | st.integers(-(2**63), 2**63 - 1)
    | st.sampled_from([-(2**63), 2**63 - 1])
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(NUMBERS, min_size=1)), st.integers(0, 3))
def test_gap_encoding_round_trips_when_leading_lists_are_skipped(lists, num_skipped):
    flat_values = np.array([value for values in lists for value in values], np.int64)
    encoded = gaps.encode(
        flat_values,
        batches.lengths_to_offsets(
            np.array([len(values) for values in lists], np.int64)
        ),
    )
    assert gaps.decode(encoded[num_skipped:]).tolist() == [
        value for values in lists[num_skipped:] for value in values
    ]


def test_packed_ids_use_about_one_byte_each_without_repeats_in_a_bucket():
    doc_ids = np.arange(10**12, 10**12 + 20_000)
    hashes = batches.mix_bits(doc_ids)
    packed = pa.table(postings.pack_postings(hashes, 16, hash=hashes, doc_id=doc_ids))
    assert sum(map(len, packed["doc_id"].to_pylist())) < 1.1 * len(doc_ids)
    unpacked = postings.unpack_postings(packed, "doc_id")
    assert sorted(unpacked) == doc_ids.tolist()
    assert (
        batches.mix_bits(unpacked).view(np.int64)
        == postings.unpack_postings(packed, "hash")
    ).all()
