"""Encode and decode SentencePiece token ids with the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from intake_analytics.llm.batches import chunk_slices, map_chunks, release_memory
from intake_analytics.llm.character_map import CharacterMap
from intake_analytics.llm.piece_model import (
    METASPACE,
    PieceType,
    build_normalizer,
    build_tokenizer,
    respects_word_boundaries,
    parse_model,
    get_piece_bytes,
)
from intake_analytics.llm.rows import with_fields
from intake_analytics.sources.filesystem import SharedPath

DEFAULT_MODEL = "piece_bpe_32k.model"
THREADS = 2
# Edge cases where a converted tokenizer is most likely to differ from the original.
PROBE_TEXTS = (
    *("", " ", "Plain words, then 12,345.6!", "  two  spaces  ", " " * 37 + "indented"),
    *("tab\tand\r\nline\n\n", "<s> </s> <0x41>", "naïve Größe ﬁ ½", "日本語 😀"),
    *("a▁b", "-" * 41),
)

_IDS = pa.list_(pa.int32())
_LONE_SPACE = re.compile(" (?<=[^ ] )(?=[^ ])")
_WORDS_PER_CALL = 200
_ENCODED_BYTES = 2 * 2**20
_DECODED_IDS = 200_000


class Codec:
    """A SentencePiece model converted for ``tokenizers``, plus the original for parity checks."""

    def __init__(self, serialized: bytes) -> None:
        """Raise ``ValueError`` if the model cannot be converted or differs on ``PROBE_TEXTS``."""
        model = parse_model(serialized)
        self._tokenizer = build_tokenizer(model)
        self._rewrites: list[Callable[[str], str]] = []
        if model.character_map:
            self._rewrites.append(CharacterMap(model.character_map, model.symbols))
        if self._tokenizer.normalizer is None:
            self._rewrites.append(build_normalizer(model).normalize_str)
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._opens_word = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._is_control = np.array(
            [piece.type == PieceType.CONTROL for piece in model.pieces]
        )
        self._spellings = pa.array(get_piece_bytes(model), pa.binary())
        self._prefix = METASPACE if model.add_dummy_prefix else ""
        self._by_word = (
            respects_word_boundaries(model)
            and model.add_dummy_prefix
            and not (model.character_map or model.remove_extra_whitespace)
            and self._tokenizer.token_to_id(METASPACE) is not None
        )
        _, parity = self.encode_and_compare(list(PROBE_TEXTS))
        if not all(parity):
            raise ValueError(
                f"the rebuilt model differs on {PROBE_TEXTS[parity.index(False)]!r}"
            )

    def __setstate__(self, state: dict) -> None:
        """Disable the word cache on unpickling, as it would outlive the task in a reused worker."""
        self.__dict__.update(state)
        self._tokenizer.model._resize_cache(0)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode texts, tokenizing each distinct word once if its ids are context-independent."""
        if not self._by_word:
            return self._encode_rebuilt(texts)
        word_lists = (
            _LONE_SPACE.split(text.replace(METASPACE, " ")) if text else []
            for text in texts
        )
        words = pa.array(word_lists, pa.list_(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def encode_and_compare(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Return the token ids and, per text, whether they exactly match ``sentencepiece``."""
        ids = self.encode(texts)
        expected_ids = pa.array(
            self._original.encode_as_numpy(texts, num_threads=1), _IDS
        )
        return ids, [
            actual.equals(expected) for actual, expected in zip(ids, expected_ids)
        ]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode token ids, skipping control tokens, nulls and out-of-vocabulary ids."""
        texts = []
        for row_slice in chunk_slices(ids.value_lengths().fill_null(0), _DECODED_IDS):
            texts += map(self._to_text, self._spell(ids[row_slice]), ids[row_slice])
        return texts

    def _spell(self, ids: pa.ListArray) -> list[bytes]:
        """Join each row's piece bytes in bulk; the library would allocate several strings per id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = self._spellings.take(
            pa.array(flat_ids, mask=~self._knows(flat_ids))
        ).fill_null(b"")
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes), b""
        ).to_pylist()

    def _to_text(self, text_bytes: bytes, ids: pa.ListScalar) -> str:
        """Decode UTF-8, falling back to the library, which replaces each invalid byte piece."""
        try:
            return (
                text_bytes.decode().removeprefix(self._prefix).replace(METASPACE, " ")
            )
        except UnicodeDecodeError:
            token_ids = ids.values.drop_null().to_numpy()
            valid_ids = token_ids[self._knows(token_ids)]
            non_control_ids = valid_ids[~self._is_control[valid_ids]].tolist()
            return self._tokenizer.decode(non_control_ids, skip_special_tokens=False)

    def _knows(self, token_ids: np.ndarray) -> np.ndarray:
        return (token_ids >= 0) & (token_ids < len(self._spellings))

    def _encode_rebuilt(self, texts: list[str]) -> pa.ListArray:
        for normalize in self._rewrites:
            texts = list(map(normalize, texts))
        return pa.array(
            [encoding.ids for encoding in self._tokenizer.encode_batch_fast(texts)],
            _IDS,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Batch words into phrases to reduce per-call overhead, then split the ids back by word.

        Entries that still contain spaces (such as repeated or trailing ones) are encoded separately.
        """
        has_space = pc.match_substring(words, " ")
        plain_words = words.filter(pc.invert(has_space)).to_numpy(zero_copy_only=False)
        phrases = [" ".join(batch) for batch in batched(plain_words, _WORDS_PER_CALL)]
        plain_ids = self._encode_rebuilt(phrases).flatten()
        offsets = np.append(
            np.flatnonzero(self._opens_word[plain_ids.to_numpy()]), len(plain_ids)
        )
        spaced_ids = self._encode_rebuilt(words.filter(has_space).to_pylist())
        combined_ids = pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, plain_ids), spaced_ids]
        )
        return combined_ids.take(pc.sort_indices(pc.sort_indices(has_space)))


def load_codec(spark: SparkSession, path: str | None = None) -> Codec:
    """Load a model from any filesystem Spark can access, by default from ``TOKENIZER_DIR``."""
    if path is None:
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    return Codec(SharedPath(spark, path).read_bytes())


def encode_texts(
    docs: DataFrame, codec: Codec, verify: bool = False, threads: int = THREADS
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Empty text yields no ids; no control tokens are added.

    With ``verify``, also add ``parity`` (the ids match the ``sentencepiece`` library) and
    ``round_trip`` (the ids decode to the original text). Text that contains ``▁`` or is changed
    by normalization does not round-trip. Each task encodes with ``threads`` threads.
    """

    def encode(chunks: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        _set_thread_count(threads)
        for chunk in chunks:
            release_memory()
            texts = [
                text.decode(errors="replace")
                for text in chunk.field("text").to_pylist()
            ]
            ids, parity = (
                codec.encode_and_compare(texts)
                if verify
                else (codec.encode(texts), None)
            )
            columns = {
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if verify:
                round_trip = [
                    decoded == text for decoded, text in zip(codec.decode(ids), texts)
                ]
                columns |= {"parity": parity, "round_trip": round_trip}
            yield pa.record_batch(columns).to_struct_array()
        release_memory()

    verification_fields = ", parity boolean, round_trip boolean" if verify else ""
    schema = f"token_ids array<int>, n_tokens long{verification_fields}"
    return with_fields(docs, map_chunks(encode, schema, chunk_bytes=_ENCODED_BYTES))


def decode_texts(
    encoded_df: DataFrame, codec: Codec, threads: int = THREADS
) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. Null ids decode to an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _set_thread_count(threads)
        return (pa.array(codec.decode(ids), pa.string()) for ids in batches)

    return encoded_df.withColumn("text", arrow_udf(decode, "string")("token_ids"))


def _set_thread_count(threads: int) -> None:
    """Size the Rayon thread pool, which is created on first use and defaults to all cores."""
    os.environ["RAYON_NUM_THREADS"] = str(threads)
