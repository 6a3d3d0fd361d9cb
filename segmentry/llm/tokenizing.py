"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from array import array
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from segmentry.llm.texts import slice_by_size

# Limits for each worker's word-to-token-ids cache, which takes about 35 MB when full.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32

ID_BYTES = 4

_TEXT_BYTES_PER_STEP = 1 << 22
_WORDS_PER_CALL = 256
_SEPARATOR = b" \x01 "
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_PROBE_TEXT = (
    " It's  One\tword\nafter, another's. 12 3.\r\n\n'll END?! Qzxvétk... Größe***"
)

# ASCII and Latin-1 letters, a regex for UTF-8 words made of them, and their trailing punctuation.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = r"^(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
_TRAILING_PUNCTUATION = '.,;:!?*#$%&")]'


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer that is broadcast to executors, so only the driver needs its file.

    It adds no special tokens, and never truncates or pads. Use ``by_word`` with tokenizers that
    ignore case and whitespace and split punctuation from letters. These produce the same ids word
    by word as for the full text, so frequent words can be cached, which is several times faster.
    """

    def __init__(self, spark: SparkSession, file: str, by_word: bool = False):
        definition = Path(file).read_text(encoding="utf-8")
        driver_tokenizer = _LoadedTokenizer(definition)
        added_token_probes = [
            f"a{token}."
            for token in driver_tokenizer.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_token_probes], pa.binary())
        if by_word and driver_tokenizer.encode_by_word(
            probes
        ) != driver_tokenizer.encode_whole(probes):
            raise ValueError(
                f"{file} gives other ids word by word than for a whole text"
            )
        self.vocabulary_size = max(driver_tokenizer.tokenizer.get_vocab().values()) + 1
        self._by_word = by_word
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a byte string of packed uint32 token ids."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._shared.value
        if "loaded" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["loaded"] = _LoadedTokenizer(worker_state["definition"])
        tokenizer = worker_state["loaded"]
        return (
            tokenizer.encode_by_word(texts)
            if self._by_word
            else tokenizer.encode_whole(texts)
        )


class _LoadedTokenizer:
    """A per-process tokenizer instance with a word-to-token-ids cache."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._separator_ids = self._ids(_SEPARATOR)
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        self._known = _WORD_IDS_SCHEMA.empty_table()

    def encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._ids(text.as_py()) for text in texts], pa.binary())

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_STEP)
        ids = pa.concat_arrays([self._encode_step(texts[chunk]) for chunk in chunks])
        # Arrow's memory pool would otherwise hold the temporary buffers for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_step(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.values.dictionary_encode()
        stems, punctuation = _split_trailing_punctuation(words.dictionary)
        piece_ids = self._look_up(
            pa.concat_arrays([stems.view(pa.binary()), punctuation])
        )
        n_stems = len(stems)
        ids = pc.binary_join_element_wise(
            piece_ids[:n_stems], piece_ids[n_stems:], b""
        ).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Look up token ids in one scan of the array-backed cache, encoding any cache misses."""
        dict_encoded = pieces.dictionary_encode()
        words = dict_encoded.dictionary
        matches = pc.index_in(self._known["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        cached_ids = self._known["ids"].filter(matches.is_valid()).chunks
        new_entries = self._encode_words(words.take(miss_indices))
        self._remember(new_entries)
        order = np.empty(len(words), np.int32)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids, *new_entries["ids"].chunks]).take(
            order[dict_encoded.indices]
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        """Encode words. Latin-only words need no splitting, so they go directly to the model."""
        word_list = words.to_pylist()
        latin_mask = pc.match_substring_regex(words, _LATIN_WORD).to_pylist()
        other_words = [
            word
            for word, is_latin in zip(word_list, latin_mask, strict=True)
            if not is_latin
        ]
        other_ids = chain.from_iterable(
            map(self._ids_of_each, batched(other_words, _WORDS_PER_CALL))
        )
        ids = [
            self._ids_of_letters(word) if is_latin else next(other_ids)
            for word, is_latin in zip(word_list, latin_mask, strict=True)
        ]
        return pa.table([words, ids], schema=_WORD_IDS_SCHEMA)

    def _spelling(self, letter: str) -> str:
        """Return the model input for a letter, after normalisation and any byte-level mapping."""
        normaliser = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normaliser.normalize_str(letter) if normaliser else letter
        return pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter

    def _remember(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["word"]), MAX_CACHED_WORD_BYTES)
        )
        if to_cache := cacheable[: MAX_CACHED_WORDS - len(self._known)]:
            self._known = pa.concat_tables([self._known, to_cache]).combine_chunks()

    def _ids_of_letters(self, word: bytes) -> bytes:
        normalised = (
            word.decode()
            if word.isascii()
            else word.decode().translate(self._spellings)
        )
        return array(
            "I", [token.id for token in self._model.tokenize(normalised)]
        ).tobytes()

    def _ids_of_each(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode all words in one call, or individually if the separator's ids occur in a word."""
        if self._separator_ids:
            ids_per_word = self._ids(_SEPARATOR.join(words)).split(self._separator_ids)
            if len(ids_per_word) == len(words) and not any(
                len(ids) % ID_BYTES for ids in ids_per_word
            ):
                return ids_per_word
        return list(map(self._ids, words))

    def _ids(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        (encoding,) = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return array("I", encoding.ids).tobytes()


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split trailing punctuation from Latin-only words and lowercase their ASCII letters."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_latin = pc.match_substring_regex(stems.view(pa.binary()), _LATIN_WORD)
    punctuation = pc.utf8_ltrim(pc.if_else(is_latin, words, ""), _LATIN_LETTERS)
    return pc.if_else(is_latin, pc.ascii_lower(stems), words), punctuation.view(
        pa.binary()
    )
