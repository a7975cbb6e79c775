import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtrace.llm import words
from fieldtrace.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    build_lowercase_table,
    hash_shingles,
)

LOWERCASE_TABLE = build_lowercase_table(WHITE_SPACE)
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\0", " ", "\n", "\xa0", "abcdefgh", "abcdefg"]
)


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), max_size=6))
def test_token_codes_map_one_to_one_to_words(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], LOWERCASE_TABLE)
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    pairs = set(
        zip(tokenized.codes.tolist(), (word for tokens in expected for word in tokens))
    )
    assert (
        len(pairs)
        == len({code for code, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_shingles_depend_on_word_order():
    codes = TokenizedTexts([b"a b a b b a"], LOWERCASE_TABLE).codes
    ab, ba, ab_again, bb, _ = hash_shingles(codes, 2)
    assert ab == ab_again and len({ab, ba, bb}) == 3
    assert len(hash_shingles(codes, 7)) == 0


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(
        [b"", b"x" * 3 * words.CHUNK_BYTES, b"y", b"z" * words.CHUNK_BYTES, b""]
    )
    slices = list(words.chunk_slices(texts))
    assert (slices[0].start, slices[-1].stop, len(slices)) == (0, 5, 3)
    assert all(previous.stop == current.start for previous, current in pairwise(slices))
    assert list(words.chunk_slices(texts[:0])) == []
