"""Encode text with a ``tokenizers`` file, tokenizing each distinct word once where that is exact.

Tokenization is by far the most expensive step of packing, and nearly every word in a batch is a
duplicate.
"""

import re
from array import array
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wakeline.llm.arrays import release_memory

WORD_BATCH_SIZE = 10_000
PUNCTUATION = "!#$%&*,.:;?"
LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
WORD_WITH_PUNCTUATION = f"^[{LETTERS}]+[{PUNCTUATION}]*$"
PLAIN_WORD = re.compile(f"[{LETTERS.lower()}]+")
# Detects tokenizers that preserve case or whitespace, or attach punctuation to words.
PROBE_TEXT = (
    "The  QUICK brown\tfox, it's said,\r\njumped 1024 times!! Über Éléphants; señor? größer "
    "a.b e\N{COMBINING ACUTE ACCENT} don't ($5) 東京 unbelievablenesses$$$ end."
)


class Encoder:
    """Encodes texts as packed token ids, appending ``end_id`` but adding no other special tokens.

    Per-word encoding is exact for tokenizers that lowercase, drop whitespace and split letters
    from punctuation. Other tokenizers fail the ``PROBE_TEXT`` check and fall back to encoding
    whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        max_id = max(
            end_id,
            self._tokenizer.get_vocab_size(with_added_tokens=False),
            *added_tokens,
        )
        self._id_type = "H" if max_id < 1 << 16 else "I"
        self._end = self._packed([end_id])
        self.id_bytes = len(self._end)
        self._spelling = self._model_spelling()
        probe = [pa.array([PROBE_TEXT])]
        self.by_words = list(self._from_words(probe)) == list(self._from_texts(probe))

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield one array of packed token ids for each input array of texts."""
        return self._from_words(chunks) if self.by_words else self._from_texts(chunks)

    def _from_texts(self, chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            yield pa.array([self._text(text) + self._end for text in texts.to_pylist()])

    def _from_words(self, chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Encode per word, dictionary-encoding each chunk first to store only distinct strings."""
        encoded_chunks = [
            (word_lists.offsets, word_lists.flatten().dictionary_encode())
            for word_lists in map(pc.ascii_split_whitespace, chunks)
        ]
        vocab = pa.chunked_array(
            [words.dictionary for _, words in encoded_chunks]
        ).dictionary_encode()
        release_memory()
        ids = self._written_words(vocab.chunk(0).dictionary)
        for (offsets, words), chunk_vocab in zip(
            encoded_chunks, vocab.chunks, strict=True
        ):
            texts = pa.ListArray.from_arrays(
                offsets, ids.take(chunk_vocab.indices).take(words.indices)
            )
            yield pc.binary_join_element_wise(
                pc.binary_join(texts, b""), self._end, b""
            )

    def _written_words(self, words: pa.Array) -> pa.Array:
        """Encode raw words, reusing results across variants in case or trailing punctuation."""
        is_plain = pc.match_substring_regex(words, WORD_WITH_PUNCTUATION)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        starts = range(0, len(parts.dictionary), WORD_BATCH_SIZE)
        batches = (
            parts.dictionary.slice(start, WORD_BATCH_SIZE).to_pylist()
            for start in starts
        )
        ids = pa.concat_arrays(
            [pa.array(list(map(self._word, batch))) for batch in batches]
        )
        ids = ids.take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _word(self, word: str) -> bytes:
        if not PLAIN_WORD.fullmatch(word):
            return self._text(word)
        pretokenized = word if word.isascii() else word.translate(self._spelling)
        return self._packed([token.id for token in self._model.tokenize(pretokenized)])

    def _text(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self._id_type, ids).tobytes()

    def _model_spelling(self) -> dict[int, str]:
        """Map each letter to its pre-tokenized form, which can differ for byte-level models."""
        if not (pre_tokenizer := self._tokenizer.pre_tokenizer):
            return {}
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in LETTERS
        }
