import numpy as np
import pyarrow as pa

from tillmark.llm import maxent
from tillmark.llm.word_index import WordIndex


def test_distinguishes_words_with_same_prefix_suffix_and_length():
    similar_words = [b"beginning%04dtheending" % i for i in range(60)]
    vocabulary = [
        b"",
        b"\0",
        b"a",
        b"a\0",
        *similar_words[:50],
        *(b"%d" % i for i in range(5000)),
    ]
    queries = pa.array(
        [b"skipped", *reversed(vocabulary), b"\0\0", b"5000", *similar_words[50:]]
    )[1:]
    assert WordIndex(pa.array(vocabulary)).places(queries).tolist() == [
        *reversed(range(len(vocabulary))),
        *[-1] * 12,
    ]
    assert set(WordIndex(pa.array([], pa.binary())).places(queries)) == {-1}


def test_scatter_add_rows_is_bitwise_identical_to_numpy_add_at():
    rng = np.random.default_rng(1)
    row_indices = rng.zipf(1.3, 2000) % 500
    values = rng.random((2000, maxent.FAN_OUT), np.float32)
    totals = rng.random((500, maxent.FAN_OUT), np.float32)
    expected = totals.copy()
    np.add.at(expected, row_indices, values)
    maxent._scatter_add_rows(totals, row_indices, values, np.zeros(500, np.int16))
    assert totals.tobytes() == expected.tobytes()
