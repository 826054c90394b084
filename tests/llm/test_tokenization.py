import hashlib
import json
import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.bpe import BytePairCodec, EncodedWordCache
from aislewise.llm.queries import token_digests
from aislewise.llm.tokenization import (
    decode_documents,
    encode_documents,
    load_codec,
    vocabulary_file,
)
from aislewise.scaling.sized import local_frame
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *("a", "the", "S", "é", "東", "1", "²", "!", "🙂", "\u0301", "\x00", "\x1c"),
    *(" ", "  ", "\n", "\t", "\x85", "\u00a0", "\u3000"),
    *("'", "'s", "'re", "'l", "l", "e", "<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))


def encode(texts, codec=None):
    ids, offsets = (codec or load_codec()).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def get_expected_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_edge_case_sequences_match_reference_tokenizer(library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(6000)
    ]
    for start in range(0, len(texts), 500):
        block = texts[start : start + 500]
        assert encode(block) == get_expected_token_ids(library, block)
    assert encode(["<|endof", "text|>"]) == get_expected_token_ids(
        library, ["<|endof", "text|>"]
    )


@pytest.mark.parametrize(
    ("room", "anew"), [(1 << 20, [b" new"]), (1, [b" new", b" two", b"one"])]
)
def test_words_are_cached_across_blocks_until_cache_is_full(
    library, monkeypatch, room, anew
):
    monkeypatch.setattr("aislewise.llm.word_table._FULL_BYTES", room)
    codec, cache = load_codec(), EncodedWordCache()
    codec.encode(pa.array(["one two three"]), cache)
    with patch.object(codec, "propose", wraps=codec.propose) as propose_spy:
        ids, _ = codec.encode(pa.array(["one new two new"]), cache)
    assert sorted(propose_spy.call_args.args[0].to_pylist()) == anew
    assert [ids.tolist()] == get_expected_token_ids(library, ["one new two new"])


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(texts=st.lists(st.text(), min_size=1, max_size=8))
def test_arbitrary_text_matches_reference_tokenizer_and_round_trips(library, texts):
    assert encode(texts) == get_expected_token_ids(library, texts)
    assert (
        load_codec().decode(*load_codec().encode(pa.array(texts))).to_pylist() == texts
    )


def test_very_long_words_match_reference_tokenizer(library):
    letters = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    texts = [
        letters,
        "a" * 1001,
        "-" * 333,
        " " * 500,
        "0" * 129,
        "é" * 100,
        letters[:64],
    ]
    assert encode(texts) == get_expected_token_ids(library, texts)


def test_pair_compatibility_check_passes_iff_proposal_is_correct(library):
    rng, codec = random.Random(2), load_codec()
    words = ["".join(rng.choices("aaeethnr", k=rng.randint(2, 9))) for _ in range(400)]
    ids, offsets = codec.propose(pa.array(words))
    accepted = []
    for proposal, expected in zip(
        np.split(ids, offsets[1:-1]), get_expected_token_ids(library, words)
    ):
        accepted.append(codec.compatible(proposal[:-1], proposal[1:]).all())
        assert accepted[-1] == (proposal.tolist() == expected)
    assert 0.2 < np.mean(accepted) < 0.9


def test_token_unreachable_by_merges_is_never_proposed(tmp_path):
    config = json.loads(vocabulary_file("byte_bpe_50k.json").read_text())
    vocabulary = {token: n for token, n in config["model"]["vocab"].items() if n < 256}
    config["model"]["vocab"] = vocabulary | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"], config["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    (tmp_path / "small.json").write_text(json.dumps(config))
    assert encode(["abc"], BytePairCodec(tmp_path / "small.json")) == [
        [vocabulary["a"], 256]
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(vocabulary_file("word_bpe_49k.json"))


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(library):
    rng = random.Random(3)
    sequences = [
        rng.choices([*range(90, 260), 50256, 70000], k=rng.randrange(7))
        for _ in range(500)
    ]
    decoded = load_codec().decode(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    assert decoded.to_pylist() == library.decode_batch(
        sequences, skip_special_tokens=False
    )


@pytest.mark.parametrize("packing", [None, "<u2"])
def test_edge_case_documents_round_trip(spark, library, packing):
    encoded_df = encode_documents(
        create_documents_df(spark, make_edge_case_rows()), load_codec(), packing
    )
    for row in collect_and_validate(
        decode_documents(encoded_df, load_codec(), packing), make_edge_case_rows()
    ):
        ids = (
            np.frombuffer(row.token_ids, packing).tolist() if packing else row.token_ids
        )
        assert [ids] == get_expected_token_ids(library, [row.text or ""])
        assert (row.n_tokens, row.decoded) == (len(ids), row.text or "")


def test_peak_decode_memory_per_task_is_bounded(spark, library):
    class MemoryTracingCodec(BytePairCodec):
        """Codec that returns peak decoding memory in place of each decoded text."""

        def decode(self, ids, offsets):
            tracemalloc.start()
            try:
                texts = super().decode(ids, offsets)
                _, peak = tracemalloc.get_traced_memory()
            finally:
                tracemalloc.stop()
            return pa.array([str(peak)] * len(texts))

    texts = [generate_random_text(n, 900 + n) for n in range(7)]
    rows = [(n, texts[n % 7]) for n in range(1500)]
    docs_df = local_frame(spark, rows, "doc_id long, text string").coalesce(1)
    codec = MemoryTracingCodec(vocabulary_file("byte_bpe_50k.json"))
    actual = encode_documents(docs_df, codec, "<u2", round_trip=True).collect()
    expected_bytes = [
        np.array(ids, "<u2").tobytes() for ids in get_expected_token_ids(library, texts)
    ]
    assert sorted(row.doc_id for row in actual) == list(range(1500))
    assert all(row.token_ids == expected_bytes[row.doc_id % 7] for row in actual)
    assert max(int(row.decoded) for row in actual) < 4 << 20


def test_encoding_in_parts_matches_whole_block_encoding(library, monkeypatch):
    monkeypatch.setattr("aislewise.llm.bpe._WORKING_BYTES", 100)
    texts = ["", *[generate_random_text(n, n % 30) for n in range(100)], "", ""]
    parts = list(load_codec().encode_in_parts(pa.array(texts)))
    actual = [
        sequence.tolist()
        for ids, offsets in parts
        for sequence in np.split(ids, offsets[1:-1])
    ]
    assert len(parts) > 50
    assert actual == encode(texts) == get_expected_token_ids(library, texts)
    ids, offsets = load_codec().encode(pa.array([], pa.string()))
    assert (ids.tolist(), ids.dtype, offsets.tolist()) == ([], np.int32, [0])


def test_handles_null_ids_invalid_bytes_and_empty_input(spark):
    tokens_df = local_frame(
        spark, [(None,), ([64, None, -1, 65],)], "token_ids array<int>"
    )
    decoded = decode_documents(tokens_df, load_codec()).collect()
    assert sorted(row.decoded for row in decoded) == ["", "ab"]
    # The invalid UTF-8 byte is synthetic test data.
    malformed_df = spark.sql(
        "select cast(x'61ff62' as string) as text, 'stale' as decoded"
    )
    assert (
        encode_documents(malformed_df, load_codec(), round_trip=True).first().decoded
        == "a\ufffdb"
    )
    assert (
        encode_documents(create_documents_df(spark, []), load_codec()).collect() == []
    )


def test_report_digests_match_reference_token_ids(spark, library):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    report = token_digests(spark, get_sample_dir()).collect()
    assert len(report) == len(texts)
    for row in report:
        ids = np.array(get_expected_token_ids(library, [texts[row.doc_id]])[0], "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
