"""Whole texts to token ids, encoding each distinct piece of text once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.shared import kept_in_worker

#: Documents to encode at a time; the more there are, the more often a word is looked up for several of them at once.
ENCODED_DOCUMENTS = 2000
#: Words that are encoded in one text.
JOINED_WORDS = 500


def _library_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """The ids that the `tokenizers` library gives, without special tokens; their strings are ordinary text."""
    tokenizer = _library_tokenizer(definition)

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode


def word_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Gives what ``library_encoder`` gives for each word of letters with a space before it.

    Many words are encoded as one text, as a call of the library costs more than
    a word.  Only a word's first token holds its space, or only its last one
    the vocabulary's word end, so the ids can be told apart again.
    """
    tokenizer, encode = _library_tokenizer(definition), library_encoder(definition)
    end = getattr(tokenizer.model, "end_of_word_suffix", None)
    marked = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        marked[number] = token.endswith(end) if end else token.startswith("\u0120")  # a space in byte-level vocabularies

    def run(words: list[str]) -> list[bytes]:
        found = []
        for start in range(0, len(words), JOINED_WORDS):
            some = words[start:start + JOINED_WORDS]
            ids = encode([" " + " ".join(some)])[0]
            at = np.flatnonzero(marked[np.frombuffer(ids, np.uint32)])
            bounds = (4 * (np.append(0, at + 1) if end else np.append(at, len(ids) // 4))).tolist()
            if len(bounds) == len(some) + 1:
                found += [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            else:  # some letter becomes more than letters in lower case
                found += encode([" " + word for word in some])
        return found

    return run


def shared_encoder(definition: str) -> "TextEncoder":
    """The encoder of a `tokenizers` vocabulary that all tasks of a Python worker share."""
    return kept_in_worker(("tokenizers", definition), lambda: TextEncoder(
        library_encoder(definition), encode_words=word_encoder(definition)))


class TextEncoder:
    """Gives what ``encode`` gives for whole texts, several times faster where words repeat.

    For vocabularies whose tokens never reach across the start of a white space
    run.  A text may then be cut before any single space or line break that
    stands between other characters.  Pieces are encoded once and looked up from
    then on; texts with other white space are encoded whole.  Punctuation after a
    letter or digit always starts a token too, so it is encoded apart.  Arrow cuts
    the texts and puts the ids together, so Python sees each distinct piece of a
    call only once.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 1_000_000,
                 encode_words: Callable[[list[str]], list[bytes]] | None = None):
        self.encode, self.limit = encode, limit
        self.encode_words = encode_words or (lambda words: encode([" " + word for word in words]))
        self.pieces: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text (null: empty) as unsigned 32-bit integers."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()), "")
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        firsts, each = cut.offsets.to_numpy()[:-1], cut.values.dictionary_encode()
        heads, places = cut.values.take(pa.array(firsts)).to_pylist(), each.indices.to_numpy().copy()
        places[firsts] = len(each.dictionary)  # the head of a text has no space before it
        ids = pa.array([*self._known(each.dictionary.to_numpy(zero_copy_only=False).tolist()), b""], pa.large_binary()).take(pa.array(places))
        odd = np.logical_or.reduceat(ids.is_null().to_numpy(zero_copy_only=False), firsts)
        ends, data = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2] or b"")
        bounds, out = ends[cut.offsets.to_numpy()].tolist(), []
        for i, (head, first) in enumerate(zip(heads, self.encode(heads))):
            if odd[i] or not head or head[-1].isspace():
                out.append(self.encode([texts[i].as_py()])[0])
            else:
                out.append(first + data[bounds[i]:bounds[i + 1]])
        return out

    def _known(self, pieces: list[str]) -> list[bytes | None]:
        """The ids of each distinct piece with a space before it; none for parts of a longer white space run."""
        if len(self.pieces) > self.limit:
            self.pieces = {}
        found = list(map(self.pieces.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        words, others, ended = {}, {}, []
        for piece in map(pieces.__getitem__, missing):
            if piece.isalpha():
                words[piece] = None
                continue
            inner = piece[1:] if piece[:1] == "\n" else piece
            if inner and inner.strip() == inner:
                stem = piece.rstrip(".,;:!?")
                if stem != piece and stem and stem[-1].isalnum():
                    ended.append((piece, stem, piece[len(stem):]))
                else:
                    stem = piece
                if stem not in self.pieces:
                    (words if stem.isalpha() else others)[stem] = None
        self.pieces.update(zip(words, self.encode_words(list(words))))
        self.pieces.update(zip(others, self.encode([p if p[0] == "\n" else " " + p for p in others])))
        tails = list({tail for _, _, tail in ended})
        after = dict(zip(tails, self.encode(tails)))
        self.pieces.update([(piece, self.pieces[stem] + after[tail]) for piece, stem, tail in ended])
        for i in missing:
            found[i] = self.pieces.get(pieces[i])
        return found
