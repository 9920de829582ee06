"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadrhythm.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from roadrhythm.llm.columns import sanitize_text

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Words are deduplicated across this many bytes of text, so each is looked up only once.
_POOL_BYTES = 4 << 20
_MAX_KNOWN_WORDS = 500_000
_WORDS_PER_CALL = 1024
_LATIN_LETTERS = "".join(chr(code) for code in range(256) if chr(code).isalpha())
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's a\ttest,  of\nÉlan... and (x2) STRAßE?! a.b 3.14, Σίσυφος 東京。 "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` to each and split into pieces.

    Only documents longer than ``max_tokens`` are split, and only the last piece may be shorter.
    Each output row has ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``keep_ids`` is
    set, ``ids``. Null or empty text yields only ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` are processed like any other document.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library and is needed only on the
    submitting machine. It defaults to `DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config = json.loads(path.read_bytes()) | {"truncation": None, "padding": None}
    tokenizer_json = json.dumps(config)
    stem_tokenizer_json = json.dumps(_strip_splitting_config(config))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json, stem_tokenizer_json)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _POOL_BYTES):
                for span, ids in encoder.encode(batch["text"][chunk]):
                    pieces = _split_into_pieces(
                        batch["doc_id"][chunk][span], ids, max_tokens, end_id
                    )
                    yield pieces if keep_ids else pieces.drop_columns("ids")

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize, f"{_PIECE_SCHEMA}, ids array<int>" if keep_ids else _PIECE_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = ids.sizes + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    pieces = Ragged(
        np.insert(ids.values, ids.offsets[1:], end_id), sizes_to_offsets(piece_lengths)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids_crc32": np.fromiter(map(zlib.crc32, pieces), np.int64),
            "ids": pa.ListArray.from_arrays(pieces.offsets, pieces.values.view("<i4")),
        }
    )


def _strip_splitting_config(config: dict) -> dict:
    """Return the tokenizer config without its model or steps that are no-ops on lowercase words."""
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    pre_tokenizer = {
        "type": "Sequence",
        "pretokenizers": [s for s in steps if s["type"] != "Split"],
    }
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return dict(
        config,
        normalizer=None,
        added_tokens=[],
        pre_tokenizer=pre_tokenizer,
        model=empty_model,
    )


class _Encoder:
    """Encodes texts as token ids, using a per-word fast path when the tokenizer supports it.

    A tokenizer that lowercases and splits on whitespace and punctuation encodes words independently
    of context, so each distinct word is encoded only once. If the fast path changes the ids of a
    probe text, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, stem_tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        stem_tokenizer = Tokenizer.from_str(stem_tokenizer_json)
        stem_tokenizer.model = tokenizer.model
        self._tokenizer = tokenizer
        self._stems = _WordTokenCache(stem_tokenizer)
        self._rests = _WordTokenCache(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        (_, expected), (_, actual) = *self._whole(probe), *self._by_word(probe)
        self._allows_shortcut = np.array_equal(actual.values, expected.values)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Encode ``texts`` in chunks, yielding each chunk's slice and token ids."""
        return self._by_word(texts) if self._allows_shortcut else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        for span in iter_text_slices(texts):
            rows = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    _TOKEN_ID_DTYPE,
                )
                for text in texts[span].to_pylist()
            ]
            yield span, Ragged(
                np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
            )

    def _by_word(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        spans = list(iter_text_slices(texts))
        splits = [pc.ascii_split_whitespace(texts[span]) for span in spans]
        word_chunks = (
            pa.chunked_array([split.flatten() for split in splits])
            .dictionary_encode()
            .chunks
        )
        ids_by_word = self._spell(word_chunks[0].dictionary)
        for span, split, chunk in zip(spans, splits, word_chunks, strict=True):
            ids = ids_by_word.take(chunk.indices.to_numpy())
            yield span, Ragged(ids.values, ids.offsets[split.offsets.to_numpy()])

    def _spell(self, words: pa.Array) -> Ragged:
        """Encode distinct words, caching stems and trailing punctuation separately for reuse."""
        is_plain = pc.match_substring_regex(
            words, f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
        parts = Ragged.stack(
            self._stems.look_up(stems), self._rests.look_up(remainders)
        )
        ids = parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel())
        return Ragged(ids.values, ids.offsets[::2])


class _WordTokenCache:
    """Per-task cache of token ids by word. When full, it retains only the oldest half."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = Ragged(np.empty(0, _TOKEN_ID_DTYPE), sizes_to_offsets([]))

    def look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word, encoding only cache misses."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            retained_indices = np.arange(_MAX_KNOWN_WORDS // 2)
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
        num_cached = len(self._words)
        # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = Ragged.stack(self._ids, *self._encode(self._words[num_cached:]))
        return self._ids.take(dict_encoded.indices[num_cached:].to_numpy())

    def _encode(self, words: pa.Array) -> Iterator[Ragged]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield Ragged(np.array(encoding.ids, _TOKEN_ID_DTYPE), offsets)
