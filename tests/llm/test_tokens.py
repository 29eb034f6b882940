import itertools
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillprint.llm.bpe import BytePairCodec, decode, encode
from quillprint.llm.perfect_hash import MISSING, PerfectHash
from quillprint.llm.queries import COUNTING_VOCABULARY
from quillprint.llm.support.pair_ranks import NO_MERGE, PairRankTable
from quillprint.llm.support.pretokens import (
    SPLIT_PATTERN,
    Pretokenizer,
    resolve_tokenizer_path,
)
from quillprint.llm.token_counts import TokenCounter, count_tokens
from quillprint.sources.literal import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
)

TEXTS = st.lists(st.text() | st.text("a 'slre\n\0.1é") | st.text("-= "), max_size=20)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(resolve_tokenizer_path(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def true_counts():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return lambda texts: [
        *map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    ]


@pytest.fixture(scope="module")
def true_ids(codec):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": codec.ranks,
        "special_tokens": {},
    }
    encoding = tiktoken.Encoding("test", **options)
    return lambda texts: [*map(encoding.encode_ordinary, texts)]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        generate_text(rng, 3_000).replace(" ", ""),
    ]
    return [*enumerate(texts), (None, "no id"), (3, "one")]


@settings(max_examples=200)
@given(TEXTS)
def test_arbitrary_text_matches_reference_tokenizers(
    counter, codec, true_counts, true_ids, texts
):
    assert counter.count(texts).tolist() == true_counts(texts)
    ids = codec.encode(texts)
    assert ids.to_pylist() == true_ids(texts)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(p) for n in range(6) for p in itertools.product(" \n\0'sl1é", repeat=n)
    ]
    batched, per_text = (
        Pretokenizer(p % SPLIT_PATTERN).split(texts) for p in ("%s", "(?:%s)")
    )
    assert [*map(list, batched)] == [*map(list, per_text)]


def test_unicode_character_classes_match_reference_tokenizers(
    counter, codec, true_counts, true_ids
):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A600, 0x33600, 5)]
    texts = [
        "".join(f"{chr(p)}'s " for p in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    assert counter.count(texts).tolist() == true_counts(texts)
    assert codec.encode(texts).to_pylist() == true_ids(texts)


def test_pretokens_of_varying_length_match_reference_tokenizers(
    counter, codec, true_counts, true_ids
):
    rng = random.Random(7)
    lengths = [*range(1, 140), *rng.choices(range(5, 15), k=3_000)]
    alphabets = ("a", "ab", "etaoinsr", "=-", "éñ語")
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in alphabets
    ]
    assert codec.encode(texts).to_pylist() == true_ids(texts)
    assert counter.count(texts).tolist() == true_counts(texts)


@pytest.mark.parametrize("n_merged", [0, 1, 40, 200])
def test_codec_supports_arbitrary_merge_rank_order(n_merged):
    rng = random.Random(n_merged)
    words = [
        bytes(word) for n in range(2, 6) for word in itertools.product(b"abc", repeat=n)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(words, n_merged)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    texts = [
        "".join(rng.choices("abc", k=length)) for length in range(150) for _ in range(5)
    ]
    expected = [*map(tiktoken.Encoding("test", **options).encode_ordinary, texts)]
    assert BytePairCodec(ranks).encode(texts).to_pylist() == expected


@pytest.mark.parametrize("n_pairs", [0, 1, 255, 4_000])
def test_pair_rank_lookup_returns_rank_or_no_merge(n_pairs):
    pairs = np.random.default_rng(n_pairs).permutation(100 * 100)
    table = PairRankTable(*np.divmod(pairs[:n_pairs], 100), np.arange(n_pairs))
    expected = [*range(n_pairs), *[NO_MERGE] * (len(pairs) - n_pairs)]
    assert table.of(*np.divmod(pairs, 100)).tolist() == expected


def test_count_tokens_handles_edge_cases(spark, counter, true_counts, odd_rows):
    actual = collect_and_check_passthrough(
        count_tokens(documents(spark, odd_rows, "n_tokens"), counter, limit=1)
    )
    texts = [row.text or "" for row in actual]
    assert len(actual) == len(odd_rows)
    assert [row.n_tokens for row in actual] == true_counts(texts)
    assert [row.n_bytes for row in actual] == [len(text.encode()) for text in texts]
    assert all(row.over_limit == (row.n_tokens > 1) for row in actual)


def test_encode_decode_round_trips_edge_cases(spark, codec, true_ids, odd_rows):
    actual = collect_and_check_passthrough(
        decode(encode(documents(spark, odd_rows, "token_ids"), codec), codec)
    )
    texts = [row.text or "" for row in actual]
    assert len(actual) == len(odd_rows)
    assert [row.token_ids for row in actual] == true_ids(texts)
    assert [row.decoded for row in actual] == [text.encode() for text in texts]


def test_unknown_ids_decode_to_null(spark, codec):
    rows = [(None,), ([],), ([0],), ([0, -1],), ([codec.n_ids],), ([None],)]
    actual = decode(literal_table(spark, rows, "token_ids array<int>"), codec).collect()
    assert [row.decoded for row in actual] == [b"", b"", b"!", None, None, None]


def test_handles_empty_input(spark, counter, codec):
    assert (
        decode(
            encode(count_tokens(documents(spark, []), counter), codec), codec
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 5_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = [b"key %d" % i for i in range(n_keys)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(n_keys))
    assert np.array_equal(
        table.find([*keys, b"", b"other"]), [*range(n_keys), MISSING, MISSING]
    )
