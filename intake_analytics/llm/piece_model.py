"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

import struct
from collections import defaultdict
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

# The character SentencePiece uses to represent a space.
METASPACE = "▁"


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    type: int


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary, ordered by token id, and its normalization settings."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @property
    def symbols(self) -> tuple[str, ...]:
        """The user-defined symbols, such as ``<mask>``, which are matched verbatim in the input."""
        return tuple(
            piece.text for piece in self.pieces if piece.type == PieceType.USER_DEFINED
        )


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a ``ModelProto``. Field numbers and defaults follow its published protobuf schema."""
    model = _read_message(serialized)
    trainer, normalizer = (
        _last_values(b"".join(model[field_number])) for field_number in (2, 3)
    )
    pieces = [
        Piece(
            proto[1].decode(),
            struct.unpack("<f", proto.get(2, bytes(4)))[0],
            proto.get(3, 1),
        )
        for proto in map(_last_values, model[1])
    ]
    unsupported = {
        "no pieces": not pieces,
        "word or character pieces": trainer.get(3, 1) not in Algorithm,
        "white space as a suffix": trainer.get(24, 0),
        "unescaped white space": not normalizer.get(5, 1),
        "unused pieces": any(piece.type == PieceType.UNUSED for piece in pieces),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"cannot rebuild a SentencePiece model with {', '.join(reasons)}"
        )
    return PieceModel(
        pieces=pieces,
        algorithm=Algorithm(trainer.get(3, 1)),
        byte_fallback=bool(trainer.get(35, 0)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        add_dummy_prefix=bool(normalizer.get(3, 1)),
        remove_extra_whitespace=bool(normalizer.get(4, 1)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that reproduces the model's ids. Apply the character map to inputs first.

    Control tokens such as ``<s>`` are treated as plain text. A BPE model's user-defined symbols
    must be split out after normalization, but the library splits first. In that case the tokenizer
    has no normalizer and expects text already normalized with ``build_normalizer``.
    """
    tokenizer = Tokenizer(
        _build_bpe(model) if model.algorithm == Algorithm.BPE else _build_unigram(model)
    )
    if model.algorithm == Algorithm.BPE and model.symbols:
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=False) for symbol in model.symbols]
        )
    else:
        tokenizer.normalizer = build_normalizer(model)
    if respects_word_boundaries(model):
        word_pattern = Regex(f"{METASPACE}*[^{METASPACE}]+")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(word_pattern, "isolated")
    tokenizer.decoder = _build_decoder(model)
    return tokenizer


def respects_word_boundaries(model: PieceModel) -> bool:
    """Return True if no piece spans a word and the whitespace that follows it."""
    return not any(METASPACE in piece.text.lstrip(METASPACE) for piece in model.pieces)


def build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    """Build a normalizer that escapes spaces, after optional whitespace cleanup and prefixing."""
    steps = []
    if model.remove_extra_whitespace:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
        )
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(METASPACE))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", METASPACE)])


def get_piece_bytes(model: PieceModel) -> list[bytes]:
    """Return the UTF-8 bytes each piece decodes to, with spaces still escaped as ``METASPACE``."""

    def to_bytes(piece: Piece) -> bytes:
        if piece.type == PieceType.BYTE:
            return bytes.fromhex(piece.text[3:-1])
        if piece.type == PieceType.UNKNOWN and not model.byte_fallback:
            return model.unknown_surface.encode()
        return b"" if piece.type == PieceType.CONTROL else piece.text.encode()

    return list(map(to_bytes, model.pieces))


def _build_decoder(model: PieceModel) -> decoders.Decoder:
    unk_token = model.pieces[_unknown_id(model)].text
    steps = [decoders.ByteFallback(), decoders.Fuse()]
    if model.add_dummy_prefix:
        steps.append(decoders.Strip(METASPACE, left=1))
    steps.append(decoders.Replace(METASPACE, " "))
    if not model.byte_fallback:
        steps.insert(0, decoders.Replace(unk_token, model.unknown_surface))
    return decoders.Sequence(steps)


def _build_unigram(model: PieceModel) -> models.Model:
    """Build a Unigram model that keeps symbols whole and penalizes pieces such as ``<s>``."""
    min_score = min(piece.score for piece in model.pieces)

    def adjust_score(piece: Piece) -> float:
        if piece.type == PieceType.USER_DEFINED:
            return 0.1 * (len(piece.text.encode()) - 1)
        return piece.score if piece.type == PieceType.NORMAL else (min_score - 10) * 16

    scores = [(piece.text, adjust_score(piece)) for piece in model.pieces]
    return models.Unigram(scores, _unknown_id(model), model.byte_fallback)


def _build_bpe(model: PieceModel) -> models.Model:
    """Build a BPE model, deriving the merges because the model file does not store them.

    Any two pieces that concatenate to a third form a merge with the third's score. SentencePiece
    breaks ties by merging leftmost first, so merges with a longer left part take priority.
    """
    scores = {
        piece.text: piece.score
        for piece in model.pieces
        if piece.type == PieceType.NORMAL
    }
    merges = [
        (text[:split_at], text[split_at:])
        for text in scores
        for split_at in range(1, len(text))
        if text[:split_at] in scores and text[split_at:] in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=model.pieces[_unknown_id(model)].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _unknown_id(model: PieceModel) -> int:
    return [piece.type for piece in model.pieces].index(PieceType.UNKNOWN)


def _last_values(serialized: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _read_message(serialized).items()
    }


def _read_message(serialized: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(serialized)
    values = defaultdict(list)
    while stream.tell() < len(serialized):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            values[field_number].append(_read_varint(stream))
        elif wire_type == 2:
            values[field_number].append(_read_bytes(stream, _read_varint(stream)))
        elif wire_type in (1, 5):
            values[field_number].append(_read_bytes(stream, 8 if wire_type == 1 else 4))
        else:
            raise ValueError("the file is no SentencePiece model")
    return values


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := _read_bytes(stream, 1)[0]) & 0x80:
        value |= (byte & 0x7F) << shift
        shift += 7
    return value | byte << shift


def _read_bytes(stream: BytesIO, count: int) -> bytes:
    if len(content := stream.read(count)) < count:
        raise ValueError("the SentencePiece model is cut short")
    return content
