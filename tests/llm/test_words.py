import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.arrays import iter_blocks, lengths_to_offsets
from aislewise.llm.tasks import sum_over_partitions
from aislewise.llm.word_table import WordTable
from aislewise.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts, shingles

TEXTS = st.lists(
    st.text("aAbé É1,_\x00\x0b\x1c\n 🙂", max_size=40), min_size=1, max_size=6
)
PATTERNS = {
    NON_SPACE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts, alphabet):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:], alphabet)
    expected = [re.findall(PATTERNS[alphabet], text.encode().lower()) for text in texts]
    tokens = tokenized.spellings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert tokens == sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_shingles_do_not_cross_text_boundaries():
    hashes, offsets = shingles(pa.array(["a b c d", "", "a b", "x A b c", "a b"]), 3)
    assert offsets.tolist() == [0, 2, 2, 3, 5, 6]
    assert hashes[0] == hashes[4] and hashes[2] == hashes[5]
    assert len(set(hashes.tolist())) == 4


def test_iter_blocks_does_not_split_texts():
    blocks = iter_blocks(pa.array(["aa", "bbb", "c" * 10, "", "d"]), 4)
    assert [block.to_pylist() for block in blocks] == [
        ["aa", "bbb"],
        ["c" * 10],
        ["", "d"],
    ]


def test_vectors_are_summed_over_all_partitions(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 5000, minlength=9000)
            for batch in batches
        )

    total = sum_over_partitions(
        spark.range(15000, numPartitions=4), compute_histogram, 9000
    )
    assert total.tolist() == [3] * 5000 + [0] * 4000


def test_word_table_assigns_stable_unique_ids_across_blocks():
    def pack_words(words):
        offsets = lengths_to_offsets(list(map(len, words)))
        return b"".join(words), offsets[:-1], offsets[1:]

    # Words near the key size that differ only in length or in their last byte.
    similar_words = [
        byte * n + suffix
        for byte in (b"a", b"\0")
        for n in range(20)
        for suffix in (b"", b"\x10")
    ]
    bulk_words = [b"%d" % (n % 50_000) * (1 + n % 4) for n in range(90_000)]
    table, vocabulary = WordTable(), []
    for words in (
        [],
        similar_words[::3],
        [b"a"] * 9,
        bulk_words,
        similar_words * 2,
        [],
        bulk_words[::-7],
    ):
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        assert table.find(*pack_words(words)).tolist() == [
            word_to_id.get(word, -1) for word in words
        ]
        word_ids, new_indices = table.add(*pack_words(words))
        vocabulary += [words[index] for index in new_indices]
        assert [vocabulary[word_id] for word_id in word_ids] == words
        assert table.size == len(vocabulary) == len(set(vocabulary))
