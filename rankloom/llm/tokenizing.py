"""Token ids of whole texts, with every distinct word of a block encoded once and many remembered."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered by one encoder, and the characters they may have together (some 20 MB in all).
REMEMBERED_WORDS, REMEMBERED_BYTES = 400_000, 1 << 23
#: Bytes of text encoded at once; a longer text is encoded by itself.
BLOCK_BYTES = 1 << 20
#: Unicode white space, as the tokenizers' split patterns know it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters after a blank, a line feed or nothing, and ASCII punctuation other than the apostrophe behind them.
WORD_WITH_MARKS = r"^([ \n]?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]+)$"
#: Stands wherever a text or word is cut.
CUT = "\0"

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never continue past white space after a word.

    A text is cut before every blank and line feed, and each word, with the white
    space before it, is encoded by itself.  The words' ids are kept in flat
    arrays, so a full table takes little memory; it then keeps only the words that were
    met again after they had been encoded.

    ``encode_words`` gives the ids of each of a list of such words.  ``space`` lists the
    characters that a run of white space may have; a run belongs to the word
    after it.  ``marks_apart`` says that punctuation behind Latin letters never
    shares a token with them.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[list[int]]], space: str = SPACE, marks_apart: bool = True
    ) -> None:
        self.encode_words = encode_words
        self.run_before_word = re.compile(f"[{space}]*[^{space}]+|[{space}]+$")
        self.ends_in_space = f"[{space}]$"
        self.marks_apart = marks_apart
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.met_again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keep the words met again since the last time, unless they alone fill half the table."""
        kept = np.flatnonzero(self.met_again)
        words = self.words.take(pa.array(kept))
        if len(words) > REMEMBERED_WORDS // 2 or words.nbytes > REMEMBERED_BYTES // 2:
            self._forget()
            return
        sizes = self.ends[kept + 1] - self.ends[kept]
        self.words, self.ids = words, self.ids[ranges(self.ends[kept], sizes)]
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.met_again = np.zeros(len(kept), bool)

    def _ids_of_new(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, one after the other, and how many each has."""
        parts, count = words, np.ones(len(words), np.int64)
        if self.marks_apart and not pc.any(pc.match_substring(words, CUT)).as_py():
            split = pc.split_pattern(pc.replace_substring_regex(words, WORD_WITH_MARKS, f"\\1{CUT}\\2"), CUT)
            parts, count = split.flatten(), pc.list_value_length(split).to_numpy()
        coded = parts.dictionary_encode()
        lengths: list[int] = []

        def measured() -> Iterator[list[int]]:
            for ids in self.encode_words(coded.dictionary.to_pylist()):
                lengths.append(len(ids))
                yield ids

        flat = np.fromiter(chain.from_iterable(measured()), np.uint32)
        sizes = np.array(lengths, np.int64)
        part = coded.indices.to_numpy()
        flat = flat[ranges((np.cumsum(sizes) - sizes)[part], sizes[part])]
        return flat, np.add.reduceat(sizes[part], np.cumsum(count) - count)

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where the table has each of the distinct ``words``; unknown ones are encoded and added."""
        found = pc.index_in(words, value_set=self.words)
        if len(self.words) + found.null_count > REMEMBERED_WORDS or self.words.nbytes > REMEMBERED_BYTES:
            self.met_again[found.drop_null().to_numpy()] = True
            self._forget_rare()
            found = pc.index_in(words, value_set=self.words)
        unknown = found.is_null().to_numpy(zero_copy_only=False)
        places = np.where(unknown, len(self.words) + np.cumsum(unknown) - 1, found.fill_null(0).to_numpy())
        self.met_again[places[~unknown]] = True
        if found.null_count:
            new = words.filter(found.is_null())
            ids, sizes = self._ids_of_new(new)
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
        return places

    def encode_block(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` and where each text's ids end."""
        cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{CUT} "), "\n", f"{CUT}\n")
        split = pc.split_pattern(cut, CUT)
        lengths = pc.list_value_length(split).to_numpy()
        coded = split.flatten().dictionary_encode()
        words, unit = coded.dictionary, coded.indices.to_numpy()
        last = np.cumsum(lengths)
        # A word before the cut that ends in white space belongs to a longer run, and so to the next word.
        in_run = pc.match_substring_regex(words, self.ends_in_space).to_numpy(zero_copy_only=False)[unit]
        in_run[last - 1] = False
        odd = np.unique(np.searchsorted(last, np.flatnonzero(in_run), "right"))
        odd = np.union1d(odd, np.flatnonzero(pc.match_substring(texts, CUT).to_numpy(zero_copy_only=False)))
        if odd.size:
            pieces = [self.run_before_word.findall(text) for text in texts.take(pa.array(odd)).to_pylist()]
            own = pa.array([word for text in pieces for word in text], pa.string())
            keep = np.ones(len(texts), bool)
            keep[odd] = False
            flat = pa.concat_arrays([words.take(coded.indices.filter(pa.array(np.repeat(keep, lengths)))), own])
            order = np.concatenate([np.flatnonzero(keep), odd])
            lengths = np.concatenate([lengths[keep], [len(text) for text in pieces]]).astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            back = np.argsort(order)
            coded = flat.dictionary_encode()
            words, unit = coded.dictionary, coded.indices.to_numpy()
            unit = unit[ranges(starts[back], lengths[back])]
            last = np.cumsum(lengths[back])
        place = self._places(words)[unit]
        sizes = self.ends[place + 1] - self.ends[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.ends[place], sizes)], ends[last]

    def encode(self, texts: pa.StringArray, end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text and ``end_id``, as unsigned 32-bit integers."""
        for block in text_blocks(texts):
            ids, ends = self.encode_block(block)
            yield from np.split(np.insert(ids, ends, end_id), ends[:-1] + np.arange(1, len(ends)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every range, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def text_blocks(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """Cut an array of texts into blocks of about ``BLOCK_BYTES``."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        if start < stop:
            yield texts.slice(start, stop - start)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file, so that later tasks know the words of earlier ones.

    The ids are those of the plain library call on the whole text; a marker such as
    ``<|endoftext|>`` in a text gives its own id.
    """
    tokenizer = Tokenizer.from_str(definition)

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        return (found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False))

    return WordEncoder(encode_words)


def read_definition(path: str) -> str:
    """The text of a tokenizer file, small enough to be sent to every task."""
    with open(path, encoding="utf-8") as file:
        return file.read()
