"""Token ids of whole texts for vocabularies that mark word ends and drop white space.

Texts are cut at ASCII white space, where no token reaches across, and every
distinct word of a task is encoded once.  New words of Latin letters, digits and
ASCII signs are encoded together by a fast byte-pair encoder built from the
same file; all others go to the tokenizer's own library.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

from starmart.llm.packing import byte_characters
from starmart.llm.token_counts import byte_balanced, load_tokenizer

_REMEMBERED_WORDS = 1_000_000
# Letters that have one lower-case form each, within the same two blocks.
_LETTERS = "a-zß-öø-ſ"
_PLAIN = re.compile("[\x01\x21-\x7eÀ-ÖØ-öø-įı-ſ]+")
# How the vocabulary cuts a word in lower case before it joins characters.
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\x01{_LETTERS}0-9]+")
# Stand-ins for the end of a part and of a word; neither occurs in plain words.
_PART_END, _WORD_END = "\x00", "\x01"


@lru_cache(maxsize=2)
def _marked_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-pair encoder for marked words, and the vocabulary's id of each of its ranks.

    Ranks follow the ids, which follow the order of the merges.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    value = byte_characters()
    marked = {}
    for token, number in vocabulary.items():
        text = token.removesuffix("</w>")
        # Added tokens such as <|endoftext|> are no results of merges.
        if text and not re.fullmatch(r"<\|\w+\|>", text):
            marked[bytes(value[c] for c in text) + _PART_END.encode() * (text != token)] = number
    # Single bytes and their marked forms come before all merges.
    first = [bytes([b]) for b in range(256)]
    first += [c + b"\x00" for c in first if c + b"\x00" in marked]
    merged = sorted(marked.keys() - set(first), key=marked.__getitem__)
    order = first + merged
    encoding = tiktoken.Encoding(
        path, pat_str=r"\x01|[^\x00\x01]+\x00", mergeable_ranks={t: k for k, t in enumerate(order)}, special_tokens={}
    )
    return encoding, np.array([marked.get(t, 0) for t in order], "<u2")


class WordIds:
    """Encodes texts to little-endian unsigned 16-bit ids, remembering those of every word.

    It forgets all words when it holds too many, so its memory is bounded.
    """

    def __init__(self, path: str):
        self._known: dict[bytes, bytes] = {}
        self._tokenizer = load_tokenizer(path)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        self._encoding, self._ids = _marked_encoding(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _is_plain(self, text: str) -> bool:
        return bool(_PLAIN.fullmatch(text)) and not ("<" in text and any(a in text for a in self._added))

    def _learn_plain(self, words: list[bytes], joined: str) -> None:
        marked = _PARTS.sub(r"\g<0>" + _PART_END, joined.lower() + _WORD_END)
        ranks = self._encoding.encode_to_numpy(marked)
        ids = self._ids[ranks].tobytes()
        ends = 2 * np.flatnonzero(ranks == 1)
        begins = np.append(0, ends[:-1] + 2)
        parts = map(ids.__getitem__, map(slice, begins.tolist(), ends.tolist()))
        self._known.update(zip(words, parts, strict=True))

    def _learn(self, words: list[bytes]) -> None:
        joined = _WORD_END.encode().join(words).decode("utf-8", "replace")
        if self._is_plain(joined) and joined.count(_WORD_END) == len(words) - 1:
            self._learn_plain(words, joined)
            return
        texts = {word: word.decode("utf-8", "replace") for word in words}
        plain = [w for w, text in texts.items() if _WORD_END not in text and self._is_plain(text)]
        if plain:
            self._learn_plain(plain, _WORD_END.join(texts.pop(w) for w in plain))
        for group in byte_balanced(texts):
            encoded = self._tokenizer.encode_batch_fast([texts[w] for w in group], add_special_tokens=False)
            self._known.update(zip(group, (np.array(e.ids, "<u2").tobytes() for e in encoded), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of whole texts; a few megabytes of text at once are encoded fastest."""
        words = [text.split() for text in texts]
        distinct = set().union(*words)
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED_WORDS:
            self._known.clear()
            new = distinct
        if new:
            self._learn(list(new))
        return [b"".join(map(self._known.__getitem__, own)) for own in words]
