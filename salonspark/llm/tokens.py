"""Tokenizer lookups that each Python worker keeps between batches."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from unicodedata import is_normalized

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: A pre-token run: text between two places where exactly one blank or line feed parts two visible characters.
#: Byte-level tokenizers never merge across such a place, so the runs can be encoded one by one.
PRETOKEN = re.compile(r"(?:\A\s*|[ \n])\S+(?:(?![ \n]\S)\s+\S*)*")

#: Entries of a cache's younger half; when it is full, it becomes the older half, whose entries in use move over.
CACHE_ENTRIES = 350_000

#: How byte-level vocabularies write bytes: printable ones as themselves, the others as the letters from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

#: Where byte-level tokenizers split a text: English endings, then words, numbers and signs with the blank before them.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Cache(dict):
    """Values by key, made at first sight with `make`, in bounded memory."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= CACHE_ENTRIES:
            self.older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def shipped_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer's definition as a broadcast text (a vocabulary, so of fixed size); workers need no file."""
    with open(tokenizer_file, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(source.read())


@lru_cache(maxsize=2)
def load(definition: str):
    """The tokenizer of a definition, built once for each worker process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters(text: str) -> str:
    """The text as a byte-level vocabulary writes it."""
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


class PretokenLengths(Cache):
    """Token counts by pre-token run, after those of the frequent runs."""

    def __init__(self, tokenizer, frequent: dict[str, int]):
        super().__init__(self.length)
        self.tokenizer, self.model, self.frequent = tokenizer, tokenizer.model, frequent

    def length(self, run: str) -> int:
        if run in self.frequent:
            return self.frequent[run]
        if run[-1] in ".," and run[-2:-1].isalpha():  # a mark after a letter is a token of its own
            return self[run[:-1]] + 1
        if run.removeprefix(" ").isalpha():  # a single pre-token, for which the vocabulary's merges suffice
            return len(self.model.tokenize(byte_letters(run)))
        return len(self.tokenizer.encode(run, add_special_tokens=False))

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        runs = PRETOKEN.findall(text)
        return sum(map(self.__getitem__, runs)) if runs else self[text]


class ByteLevelIds:
    """Token ids of whole texts for byte-level tokenizers, by an encoder that is faster than the tokenizer's own.

    It has the same vocabulary, whose ids stand in the order of the merges, and splits texts alike.
    """

    def __init__(self, tokenizer):
        import tiktoken

        added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        letters = {letter: bytes([value]) for value, letter in BYTE_LETTERS.items()}
        ranks = {b"".join(map(letters.__getitem__, word)): number for word, number in tokenizer.get_vocab(with_added_tokens=False).items() if word not in added}
        self.tokenizer = tokenizer
        self.encoder = tiktoken.Encoding("shipped", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text, four bytes each."""
        try:
            return self.encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # blanks by the hundred thousand are too long for the encoder's pattern
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class WordIds(Cache):
    """Token ids by word as little-endian 32-bit bytes, for tokenizers that drop white space and case."""

    def __init__(self, tokenizer):
        super().__init__(self.ids)
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def ids(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # a mark after a letter is a pre-token of its own
            return self[word[:-1]] + self[word[-1:]]
        text = word.decode()
        if text.isalpha() and text.islower() and is_normalized("NFC", text):
            found = [token.id for token in self.model.tokenize(byte_letters(text))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text, four bytes each."""
        data = (text or "").encode()
        if b"<|" not in data:  # special tokens are written in lower case only
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=1)
def pretoken_lengths(definition: Broadcast, frequent: Broadcast) -> PretokenLengths:
    """A worker's own lookup, kept from task to task."""
    return PretokenLengths(load(definition.value), frequent.value)


def word_ids(definition: Broadcast) -> WordIds:
    """A worker's own lookup, kept from task to task and from job to job."""
    return _word_ids(definition.value)


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(load(definition))


def byte_level_ids(definition: Broadcast) -> ByteLevelIds:
    """A worker's own encoder, kept from task to task and from job to job."""
    return _byte_level_ids(definition.value)


@lru_cache(maxsize=1)
def _byte_level_ids(definition: str) -> ByteLevelIds:
    return ByteLevelIds(load(definition))
