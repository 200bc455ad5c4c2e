"""Byte-pair encoding of whole texts by walking the prefixes of distinct words.

The encoding of a word's prefix is known from its last token alone: the token
before it is the last token of the shorter prefix that remains.  So distinct
words are laid out as a trie (their sorted order is its depth-first order), each
node holds the last token of its prefix, and prefixes shared by several words are
encoded once.  A token may follow another when merging their texts from scratch
would never join symbols across the border; this is read from the rank at which
each token's outer symbols disappear.

Text normalisation and the split into words come from the vocabulary file's own
settings; texts of common characters are split here in the same way.  Encodings of words
are remembered in a table of bounded size per Python worker.

Null counts as the empty text, which has no tokens.  Strings of special tokens in
a text become those tokens.  Repeated rows are encoded alike.  Other columns of
the input are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.byte_letters import BYTE_LETTERS, LETTERS

NEVER = 1 << 60
REMEMBERED = 250_000
MARK = "\0"
COMMON = re.compile(rf"[\n -~{LETTERS}]*")
# How the library cuts lower-case texts of common characters into words.
WORDS = re.compile(rf"[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\s0-9{LETTERS}]+")


class WordEncoder:
    """Encodes and decodes texts with the vocabulary file ``settings`` (the JSON text of a word-end BPE model)."""

    def __init__(self, settings: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(settings)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        content = json.loads(settings)
        model = content["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = {i: t for t, i in {**self.ids, **self.special}.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        # For each token, the symbols that stood at its left and right border, and the rank at which they merged.
        self.left = {i: [(i, NEVER)] for i in self.ids.values()}
        self.right = {i: [(i, NEVER)] for i in self.ids.values()}
        for rank, (a, b) in enumerate(pairs):
            a, b, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.left[whole] += [(x, min(until, rank)) for x, until in self.left[a]]
            self.right[whole] += [(x, min(until, rank)) for x, until in self.right[b]]
        self.longest = max(len(t.removesuffix(self.end)) for t in self.ids)
        self.known: dict[str, tuple[str, str]] = {}
        self.older: dict[str, tuple[str, str]] = {}
        self.borders: dict[tuple[int, int], bool] = {}

    def _may_follow(self, a: int, b: int) -> bool:
        known = self.borders.get((a, b))
        if known is None:
            known = all((rank := self.ranks.get((x, y), NEVER)) >= gone_x or rank > gone_y
                        for x, gone_x in self.right[a] for y, gone_y in self.left[b])
            self.borders[a, b] = known
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The token ids of every distinct word."""
        out: dict[str, list[int]] = {}
        states: list[tuple[int, int]] = [(-1, 0)]  # per prefix of the current path: its last token and that token's length
        before = ""
        for word in sorted(set(words)):
            shared = 0
            for x, y in zip(before[:-1], word[:-1]):  # the last letter also carries the word end, so it is never shared
                if x != y:
                    break
                shared += 1
            del states[shared + 1:]
            for stop in range(shared + 1, len(word) + 1):
                last = stop == len(word)
                for start in range(max(0, stop - self.longest), stop):
                    token = self.ids.get(word[start:stop] + self.end if last else word[start:stop])
                    if token is not None and (start == 0 or self._may_follow(states[start][0], token)):
                        states.append((token, stop - start))
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for {word[stop - 1]!r}")
            tokens, at = [], len(word)
            while at:
                token, length = states[at]
                tokens.append(token)
                at -= length
            out[word] = tokens[::-1]
            before = word
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: the tokens as listed in the vocabulary, joined by spaces."""
        return " ".join(self.names[i] for i in ids)

    def _words(self, text: str) -> list[str]:
        """The normalised words of ``text``; those that the library found are marked and in its byte letters."""
        if COMMON.fullmatch(text) and not self.special_pattern.search(text):
            return WORDS.findall(text.lower())
        return [MARK + word for part in self.special_pattern.split(text) if part for word in (
            [part] if part in self.special else [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))])]

    def _learn(self, words: set[str]) -> None:
        """Remember ``words``; when the memory is full, forget what was not used since it was last full."""
        if len(self.known) > REMEMBERED:
            self.known, self.older, self.borders = {}, self.known, {}
        fresh = {}
        for word in words - self.known.keys():
            if (known := self.older.pop(word, None)) is not None:
                self.known[word] = known
            elif word[1:] in self.special and word[0] == MARK:
                self.known[word] = (str(self.special[word[1:]]), word[1:])
            else:
                fresh[word] = word[1:] if word[0] == MARK else charmap_decode(word.encode(), "strict", BYTE_LETTERS)[0]
        encoded = self.encode_words(fresh.values())
        self.known.update((word, (" ".join(map(str, encoded[letters])), self.decode(encoded[letters]))) for word, letters in fresh.items())

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text the number of tokens, their ids joined by spaces, and the decoded text."""
        split = list(map(self._words, texts))
        self._learn(set(chain.from_iterable(split)))
        for words in split:
            ids, decoded = map(" ".join, zip(*map(self.known.__getitem__, words))) if words else ("", "")
            yield ids.count(" ") + 1 if ids else 0, ids, decoded


_encoders: dict[str, WordEncoder] = {}


def encoder_for(settings: str) -> WordEncoder:
    """The encoder of this Python worker for ``settings``."""
    key = hashlib.sha256(settings.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(settings)
    return _encoders[key]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` (joined by spaces) and ``decoded`` text.

    ``vocabulary`` is the path of the vocabulary file on the machine that plans the job.
    """
    with open(vocabulary, encoding="utf-8") as file:
        settings = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(settings)
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                rows = list(encoder.encode_texts([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([r[i] for r in rows], kind)
                                       for i, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids string, decoded string")
