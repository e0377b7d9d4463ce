"""Ids of whole texts through the tokenizers library, word by word.

The byte-level vocabularies meant here ignore case, drop white space and never join
characters across it, so a text's ids are the ids of its words in a row.  Words repeat, and the
library is slow, so each Python worker remembers the ids of the words it has
met.  The result equals encoding the text in one piece.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardflow.llm.common import worker_object

#: Latin letters with plain marks after them: two tokens of the pre-tokenizer at least.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:|$%&*#]*)")


class WordMemo(dict[str, bytes]):
    """Words and their ids; a word that is looked up for the first time is encoded then."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize
        # The characters that stand for the bytes of a letter in the vocabulary.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: spelled(chr(i))[0][0] for i in range(0xDF, 0x100)}

    def __missing__(self, word: str) -> bytes:
        match = PLAIN_WORD.fullmatch(word)
        letters, marks = match.groups() if match else ("", word)
        if not letters:
            ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        elif marks or not letters.islower():
            ids = self[letters.lower()] + self[marks]
        else:  # small letters need no normalising and are one pre-token, so they go straight to the model
            ids = array("I", [token.id for token in self.tokenize(letters if letters.isascii() else letters.translate(self.letters))]).tobytes()
        self[word] = ids
        return ids


class WordIds:
    """Encodes texts with the vocabulary file at ``path``."""

    def __init__(self, path: str, most_words: int = 900_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words  # in memory; beyond it the memo starts afresh
        self.known = WordMemo(self.tokenizer)

    def words(self, text: str) -> list[str]:
        """The text's words, of small letters where that is quick; only special tokens would differ by case."""
        if text.isascii():
            small = text.lower()
            text = text if any(token in small for token in self.special) else small
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self.known) > self.most_words:
            self.known = WordMemo(self.tokenizer)
        return [b"".join(map(self.known.__getitem__, self.words(text or ""))) for text in texts]


def word_ids(path: str) -> WordIds:
    """This worker's encoder for the vocabulary file at ``path``."""
    return worker_object(f"word_ids {path}", lambda: WordIds(path))
