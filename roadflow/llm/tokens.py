"""Token ids of texts, with the encoding of each distinct word kept for the next time it occurs."""

from __future__ import annotations

import unicodedata

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from roadflow.llm.worker_memory import keep

CACHED_WORDS = 1_000_000
ENCODE_AT_ONCE = 512


class WordEncoder:
    """Encodes texts with a lower-casing word vocabulary, one that marks the ends of words.

    Such a tokenizer gives a text the ids of its white-space separated words one after the
    other, so each distinct word is encoded once and then looked up: natural text repeats
    its words, and a look-up costs a hundredth of an encoding.  Words made of letters go
    through the vocabulary's model many at a time without its normalising steps, which leave
    them as they are; all others take the tokenizer's full path.  A word's ids are kept as
    the bytes of little-endian unsigned 32-bit numbers.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix or self.tokenizer.normalizer.normalize_str("A") != "a":
            raise ValueError(f"{tokenizer_file} is not a lower-casing vocabulary with marked word ends")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.letters_only = Tokenizer(self.tokenizer.model)  # both use one copy of the vocabulary
        bytes_of_words = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=False)
        self.letters_only.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_of_words])
        self.ids: dict[bytes, bytes] = {}

    def texts_ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, without special tokens added around it."""
        split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
        words = set().union(*split)
        new = words.difference(self.ids)  # unlike "-" with a view of the keys, this doesn't walk all of them
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids, new = {}, words
        self._learn(new)
        known = self.ids
        return [b"".join([known[w] for w in some]) for some in split]

    def _learn(self, new: set[bytes]) -> None:
        words = list(new)
        letters, marks = [], []  # two lists of texts, not a list of pairs: millions of pairs would slow garbage collection
        for word in words:
            text = word.decode("utf-8", "replace")
            mark = text[-1] if text[-1] in ",." and len(text) > 1 else ""
            lower = _plain_letters(text[: len(text) - len(mark)])
            letters.append(lower or text)
            marks.append(mark if lower else "")
        runs = {run for run in letters if run.encode() not in self.ids}
        plain = [r for r in runs if r.isalpha() and r == r.lower() and unicodedata.is_normalized("NFC", r)]
        self._encode_letters(plain)
        for run in runs.difference(plain) | {m for m in ",." if m.encode() not in self.ids}:
            code = self.tokenizer.encode(run, add_special_tokens=False)
            self.ids[run.encode()] = np.array(code.ids, dtype="<u4").tobytes()
        for word, run, mark in zip(words, letters, marks):
            self.ids[word] = self.ids[run.encode()] + (self.ids[mark.encode()] if mark else b"")

    def _encode_letters(self, runs: list[str]) -> None:
        for i in range(0, len(runs), ENCODE_AT_ONCE):
            some = runs[i : i + ENCODE_AT_ONCE]
            ids = np.array(self.letters_only.encode(" ".join(some), add_special_tokens=False).ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            packed, start = ids.tobytes(), 0
            for run, end in zip(some, ends, strict=True):
                self.ids[run.encode()] = packed[start:end]
                start = end


def _plain_letters(text: str) -> str:
    """``text`` in lower case if it holds letters only, else an empty text.

    The tokenizer always cuts between letters and a comma or full stop, so these parts can be
    encoded apart, and "road," costs nothing once "road" is known.
    """
    if not text.isascii():
        if "Σ" in text:  # its lower case depends on its place in the word
            return ""
        text = unicodedata.normalize("NFC", text)
    text = text.lower()
    return text if text.isalpha() else ""


def encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder for a vocabulary, with the words it knows, until the process turns to other work."""
    return keep(("encoder", tokenizer_file), lambda: WordEncoder(tokenizer_file))
