"""Tests for rebuilt tokenizers: parity with the sentencepiece library and round trips."""

import os
import random
import re
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from intake_analytics.llm import pieces, queries
from intake_analytics.llm.character_map import CharacterMap
from intake_analytics.llm.piece_model import Algorithm, PieceType, parse_model
from tests.helpers import create_df
from tests.llm.corpora import (
    collect_ordered_by_id,
    create_corpus_df,
    generate_text,
    read_document_texts,
)


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL))
    )


def generate_random_texts(count):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        " " * 13,
        "\n",
        "\t",
        "a",
        "aa",
        "ab",
        "ba",
        "c",
        "the",
        "--",
        "0",
    ]
    parts += ["▁", "<s>", "<0x41>", "é", "中", "😀", "\x00"]
    return ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(count)]


def generate_unnormalized_texts(count):
    """Generate texts with ligatures, width variants, combining accents, jamo and invisible characters."""
    rng = random.Random(0)
    parts = "abeAé ﬁ½Ａｶﾞ™\u0301\u0302\u0323\u1112\u1161\u11ab\xa0\u200b\u200d\ufe0f\r\n\x01"
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]


def field(number, value):
    """Encode a single protocol buffer field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def make_synthetic_model(algorithm, *, tidy=False, prefix=True, extra=()):
    """Build a serialized model with byte fallback and random, untrained scores."""
    rng = random.Random(1)
    normal_pieces = [
        "▁",
        "a",
        "b",
        "c",
        "é",
        "▁a",
        "ab",
        "ba",
        "▁ab",
        "abc",
        "bab",
        *"<s>0x41",
    ]
    vocab = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    vocab += [(f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256)]
    vocab += [(text, -rng.uniform(2, 6), PieceType.NORMAL) for text in normal_pieces]
    entries = (
        field(1, t.encode()) + field(2, s) + field(3, k) for t, s, k in [*vocab, *extra]
    )
    normalizer_spec = field(1, b"identity") + field(3, prefix) + field(4, tidy)
    trainer_spec = field(3, algorithm) + field(35, True)
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


def make_builtin_normalizer(rule_name, *, marks_spaces):
    return SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=marks_spaces,
        escape_whitespaces=marks_spaces,
        remove_extra_whitespaces=marks_spaces,
    )


def test_public_model_is_parsed_and_rebuilt_exactly(codec, original):
    model = parse_model(original.serialized_model_proto())
    assert [piece[:2] for piece in model.pieces] == [
        (original.id_to_piece(n), original.get_score(n)) for n in range(len(original))
    ]
    texts = [*generate_random_texts(3000), *(" " * n + "x" for n in range(70))]
    ids = codec.encode(texts)
    assert ids.to_pylist() == original.encode(texts)
    assert codec.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_parity_check_detects_word_splitting_fault(codec, monkeypatch):
    # Inject a fault: treat hyphens as spaces.
    monkeypatch.setattr(pieces, "_LONE_SPACE", re.compile("[ -]"))
    assert codec.encode_and_compare(["well known", "well-known"])[1] == [True, False]


@pytest.mark.parametrize("algorithm", Algorithm)
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"tidy": True},
        {"prefix": False},
        {"extra": [("c▁", -1.0, PieceType.NORMAL)]},
    ],
)
def test_model_variants_match_sentencepiece(algorithm, options):
    serialized = make_synthetic_model(algorithm, **options)
    texts = generate_random_texts(1000)
    codec = pieces.Codec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    assert codec.encode(texts).to_pylist() == reference.encode(texts)
    ids = reference.encode([text for text in texts if "▁" not in text])
    assert codec.decode(pa.array(ids)) == [
        reference.decode(sequence) for sequence in ids
    ]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_matches_sentencepiece_normalizer(rules):
    reference = make_builtin_normalizer(rules, marks_spaces=False)
    normalizer_proto = make_builtin_normalizer(
        rules, marks_spaces=True
    ).serialized_model_proto()
    model = parse_model(make_synthetic_model(Algorithm.UNIGRAM) + normalizer_proto)
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(0x30000)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [all_chars, *generate_unnormalized_texts(5000)]
    assert list(map(CharacterMap(model.character_map), texts)) == reference.normalize(
        texts
    )


@pytest.mark.parametrize("algorithm", Algorithm)
def test_normalizing_model_matches_sentencepiece(spark, algorithm):
    normalizer = make_builtin_normalizer("nmt_nfkc", marks_spaces=True)
    serialized = make_synthetic_model(algorithm) + normalizer.serialized_model_proto()
    texts = generate_random_texts(500) + generate_unnormalized_texts(2000)
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    encoded_df = pieces.encode_texts(
        create_corpus_df(spark, texts), pieces.Codec(serialized), verify=True
    )
    assert collect_ordered_by_id(encoded_df, "token_ids", "parity") == [
        (ids, True) for ids in expected
    ]


@pytest.mark.parametrize("algorithm", Algorithm)
@pytest.mark.parametrize("normalizing", [False, True])
def test_user_defined_pieces_match_sentencepiece(spark, algorithm, normalizing):
    symbols = ["<mask>", "<mask>>", "ca", "ﬁ", "e", "\n", "▁▁"]
    extra_pieces = [(symbol, 0.0, PieceType.USER_DEFINED) for symbol in symbols]
    normalizer_proto = make_builtin_normalizer(
        "nmt_nfkc", marks_spaces=True
    ).serialized_model_proto()
    serialized = make_synthetic_model(algorithm, extra=extra_pieces) + (
        normalizer_proto if normalizing else b""
    )
    rng = random.Random(0)
    parts = [*symbols[:-1], *"abc >é\u0301", "<mas"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(2000)]
    codec = pieces.Codec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    ids = collect_ordered_by_id(
        pieces.encode_texts(create_corpus_df(spark, texts), codec), "token_ids"
    )
    assert ids == reference.encode(texts)
    assert codec.decode(pa.array(ids)) == [
        reference.decode(sequence) for sequence in ids
    ]


def test_rejects_invalid_or_unsupported_models():
    unsupported_model = make_synthetic_model(
        Algorithm.BPE, extra=[("cab", 0.0, PieceType.UNUSED)]
    )
    for serialized in (
        b"",
        b"not a model",
        make_synthetic_model(Algorithm.BPE)[:-3],
        unsupported_model,
    ):
        with pytest.raises(ValueError, match="SentencePiece"):
            pieces.Codec(serialized)


def test_parity_mismatch_is_reported_only_for_affected_text():
    codec_model, reference_model = (
        make_synthetic_model(Algorithm.BPE, extra=[(piece, -1.0, PieceType.NORMAL)])
        for piece in ("ca", "cc")
    )
    codec = pieces.Codec(codec_model)
    codec._original = SentencePieceProcessor(model_proto=reference_model)
    assert codec.encode_and_compare(["ab c", "ab cc", ""])[1] == [True, False, True]


def test_encodes_and_decodes_dataframes(spark, codec):
    texts = [None, "", " two  spaces\n", "a▁b", generate_text(0, 30_000)]
    encoded_df = pieces.encode_texts(create_corpus_df(spark, texts), codec, verify=True)
    decoded_df = pieces.decode_texts(encoded_df.drop("text"), codec)
    expected = [((text or "").replace("▁", " "), True, text != "a▁b") for text in texts]
    assert collect_ordered_by_id(decoded_df, "text", "parity", "round_trip") == expected


def test_decode_skips_control_and_invalid_ids(spark, codec, original):
    rows = [(0, None), (1, [1, *original.encode("word"), None, -1, 10**6, 2])]
    encoded_df = create_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_ordered_by_id(pieces.decode_texts(encoded_df, codec), "text") == [
        "",
        "word",
    ]


def test_decodes_complete_characters_without_calling_tokenizer(
    codec, original, monkeypatch
):
    texts = [text.replace("▁", " ") for text in generate_random_texts(500)]
    ids = pa.array([[5], None, *original.encode(texts)], pa.list_(pa.int32()))
    monkeypatch.setattr(codec, "_tokenizer", None)
    monkeypatch.setattr(pieces, "_DECODED_IDS", 100)
    assert codec.decode(ids[1:]) == ["", *texts]


@pytest.mark.parametrize("prefix", [False, True])
def test_decode_matches_tokenizer_on_random_ids(prefix):
    # The IDs are random, so their bytes form "é" or the whitespace marker only by chance.
    rng, control_id = random.Random(0), 1
    candidate_ids = [
        0,
        control_id,
        *(2 + byte for byte in " é▁".encode()),
        *range(258, 266),
    ]
    ids = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(20_000)]
    codec = pieces.Codec(make_synthetic_model(Algorithm.BPE, prefix=prefix))
    non_control_ids = [
        [token_id for token_id in sequence if token_id != control_id]
        for sequence in ids
    ]
    expected = codec._tokenizer.decode_batch(non_control_ids, skip_special_tokens=False)
    assert codec.decode(pa.array(ids)) == expected


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, original):
    result_df = queries.sentencepiece_tokens(spark, sample_dir)
    expected = [
        (ids, len(ids), True, True)
        for ids in original.encode(read_document_texts(sample_dir))
    ]
    assert (
        collect_ordered_by_id(
            result_df, "token_ids", "n_tokens", "parity", "round_trip"
        )
        == expected
    )
