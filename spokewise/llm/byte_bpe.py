"""Byte-level BPE encoding by prefix, and decoding.

Every prefix of a text has exactly one valid last token: the one that forms a
valid pair with the last token of the prefix before it. Storing that token for
each prefix gives the encoding of the whole text by walking back from its end,
lets bytes be appended without encoding anything again, and limits the work
after an edit to its neighbourhood.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from spokewise.llm.text_hashing import text_blocks

# How texts are cut before merging: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = float("inf")
# A word with the space before it, or white space that belongs to no word: SPLIT never
# joins two of these, so their encodings can be put together.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(rf" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
CACHED_WORDS = 250_000
CACHED_PAIRS = 500_000
CACHED_LENGTH = 200  # characters of the longest word that is remembered
DECODED_IDS = 1 << 18


def read_ranks(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file's content; by default ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Vocabulary:
    """Tokens by rank, and which of them may stand next to each other."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int32)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.longest = max(map(len, self.ranks))
        # Every ending of a token; those that are tokens themselves have their rank.
        self.endings = {token[i:]: -1 for token in self.ranks for i in range(len(token))} | self.ranks
        self.valid: dict[int, bool] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Merge the neighbours with the lowest rank while any can be merged
        and more than ``until`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """What stands at one edge of a token while it is merged, smallest first,
        each with the rank of the merge that takes it up."""
        found = self._edges.get((token, right))
        if found is None:
            data = self.tokens[token]
            found = [(data, NEVER)]
            parts = self.merge(data, until=2)
            if len(parts) == 2:
                part = parts[1] if right else parts[0]
                inner = self.edge(self.ranks[part], right)
                found = [*inner[:-1], (part, token), *found]
            self._edges[token, right] = found
        return found

    def check(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens gives back these two.

        It does unless, at some moment, what stands on either side of the
        boundary merges across it before it is taken up on its own side.
        ``before`` is -1 at the start, where the token alone must come back.
        """
        if before < 0:
            return len(self.merge(self.tokens[token])) == 1
        left, right = self.edge(before, True), self.edge(token, False)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1


class PrefixEncoding:
    """The encoding of some bytes, kept as the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def turn_into(self, data: bytes) -> None:
        """Encode ``data`` instead, keeping the tokens of the prefix it shares."""
        shared = len(os.path.commonprefix((self.data, data)))
        self.data = data[:shared]
        del self.last[shared + 1:]
        self.append(data[shared:])

    def append(self, more: bytes) -> None:
        begun, self.data = len(self.data), self.data + more
        data, last, vocabulary = self.data, self.last, self.vocabulary
        find, valid = vocabulary.endings.__getitem__, vocabulary.valid
        for end in range(begun + 1, len(data) + 1):
            start = end - 1
            while True:
                token = find(data[start:end])
                if token >= 0:
                    pair = (last[start] << 24) + token
                    try:
                        fits = valid[pair]
                    except KeyError:
                        if len(valid) >= CACHED_PAIRS:
                            valid.clear()
                        fits = valid[pair] = vocabulary.check(last[start], token)
                    if fits:
                        last.append(token)
                        break
                start -= 1

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``.

        What follows is encoded again only until as many prefixes in a row end
        as before as the longest token has bytes; from there on nothing changes.
        """
        tail, before = self.data[stop:], self.last[stop + 1:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(new)
        agreed = 0
        for i in range(len(tail)):
            if agreed > self.vocabulary.longest:
                self.data += tail[i:]
                self.last += before[i:]
                return
            self.append(tail[i:i + 1])
            agreed = agreed + 1 if self.last[-1] == before[i] else 0

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class TextEncoder:
    """Encodes texts by their words; recent words are remembered, in bounded number and length."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as int32 bytes."""
        words = [WORDS.findall(text) for text in texts]
        new = set(chain.from_iterable(words)).difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = dict(islice(self.words.items(), len(self.words) // 2, None))
            new = set(chain.from_iterable(words)).difference(self.words)
        self.learn(new)
        coded = [b"".join(map(self.words.__getitem__, found)) for found in words]
        for word in [word for word in new if len(word) > CACHED_LENGTH]:
            del self.words[word]
        return coded

    def learn(self, words: set[str]) -> None:
        """Encode words in alphabetical order: each shares a prefix with the last."""
        ranks, encoding = self.vocabulary.ranks, PrefixEncoding(self.vocabulary)
        cut = {word: [word.encode()] if word[1:].isalpha() and (word[0] == " " or word[0].isalpha())
               else [piece.encode() for piece in SPLIT.findall(word)] for word in words}
        pieces = {}
        for piece in sorted(set(chain.from_iterable(cut.values()))):
            if piece in ranks:
                ids = [ranks[piece]]
            else:
                encoding.turn_into(piece)
                ids = encoding.tokens()
            pieces[piece] = array("i", ids).tobytes()
        for word, found in cut.items():
            self.words[word] = b"".join([pieces[piece] for piece in found])


@lru_cache(maxsize=1)
def text_encoder(ranks: bytes) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TextEncoder(Vocabulary(ranks))


def encode_texts(texts: pa.Array, encoder: TextEncoder) -> pa.ListArray:
    found = []
    for row, _, offsets in text_blocks(texts):
        found += encoder.encode([text or "" for text in texts.slice(row, len(offsets) - 1).to_pylist()])
    bounds = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def decode_ids(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    tokens, values = vocabulary.tokens, lists.flatten().to_numpy(zero_copy_only=False)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    bounds, parts, size, row = [np.zeros(1, np.int32)], [], 0, 0
    while row < len(lists):  # a limited number of ids at a time
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + DECODED_IDS, "right")) - 1)
        part = values[offsets[row]:offsets[stop]]
        ends = np.concatenate([[0], np.cumsum(vocabulary.sizes[part])])
        bounds.append((size + ends[offsets[row + 1:stop + 1] - offsets[row]]).astype(np.int32))
        parts.append(b"".join(map(tokens.__getitem__, part.tolist())))
        size, row = size + len(parts[-1]), stop
    return pa.Array.from_buffers(pa.binary(), len(lists), [
        None, pa.py_buffer(np.concatenate(bounds)), pa.py_buffer(b"".join(parts))])


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of each whole text as ``array<int>``; null counts as empty: no ids.

    ``ranks`` is a rank file's content. Strings that look like special tokens
    are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encode_texts(texts, text_encoder(ranks))

    return encoded(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that each array of token ids stands for; null gives no bytes."""
    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield decode_ids(lists, text_encoder(ranks).vocabulary)

    return decoded(ids)


def encode_and_decode(text: Column | str, ranks: bytes) -> Column:
    """``ids`` of each text and the bytes they are ``decoded`` to, in one pass."""
    @F.arrow_udf("ids array<int>, decoded binary")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(ranks)
        for texts in batches:
            ids = encode_texts(texts, encoder)
            yield pa.StructArray.from_arrays([ids, decode_ids(ids, encoder.vocabulary)], ["ids", "decoded"])
            pa.default_memory_pool().release_unused()

    return coded(text)
