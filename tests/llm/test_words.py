import numpy as np
import pyarrow as pa

from tillstar.llm import words


def test_word_hash_uses_every_byte_and_ignores_word_position():
    distinct_words = [
        "x" * prefix_len + "y" + "x" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    forward_hashes, reversed_hashes = np.split(
        words.WordBatch(
            pa.array([" ".join(distinct_words), " ".join(distinct_words[::-1])])
        ).hashes,
        2,
    )
    assert (
        len(set(forward_hashes)) == len(distinct_words)
        and forward_hashes.tolist() == reversed_hashes[::-1].tolist()
    )


def test_powers_are_cached_and_extended_for_larger_batches():
    assert np.shares_memory(words._powers(3, 10), words._powers(3, 1000))
    assert [int(words._powers(3, count)[-1]) for count in (10, 10**6)] == [
        3**10,
        pow(3, 10**6, 2**64),
    ]
